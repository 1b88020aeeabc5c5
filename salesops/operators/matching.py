"""Matching hand-typed market names to the market list."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_name(text: str) -> str:
    """`text` without case, accents and outer white space; white space and hyphens as single spaces."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return re.sub(r"[\s-]+", " ", "".join(c for c in folded if not unicodedata.combining(c))).strip()


def match_markets(leads: DataFrame, markets: DataFrame) -> DataFrame:
    """Each lead's market in the list, and whether its text is that name ('exact'), means it
    ('mended') or has no single market ('none').

    A text without a comma is compared with the names up to their comma. Only distinct texts are
    normalised and matched; the leads are joined to the outcome.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    full = markets.select(F.lit(True).alias("comma"), F.col("submarket_c").alias("name"), F.col("submarket_c").alias("text"))
    short = markets.select(F.lit(False), "submarket_c", F.substring_index("submarket_c", ",", 1))
    listed = full.union(short).withColumn("key", plain("text")).drop("text")
    typed = leads.select("submarket_c").distinct().select(
        "submarket_c", F.contains("submarket_c", F.lit(",")).alias("comma"), plain("submarket_c").alias("key"))
    found = (typed.where("key <> ''").join(listed, ["comma", "key"]).groupBy("submarket_c")
             .agg(F.count_distinct("name").alias("n"), F.max("name").alias("one"),
                  F.bool_or(F.col("name") == F.col("submarket_c")).alias("same")))
    market = F.when(F.col("same"), F.col("_text")).when(F.col("n") == 1, F.col("one"))
    found = found.withColumnRenamed("submarket_c", "_text").select("_text", market.alias("market"), "same")
    return leads.join(found, F.col("submarket_c") == F.col("_text"), "left").select(
        "id", "submarket_c", "market",
        F.when(F.col("market").isNull(), "none").when(F.col("same"), "exact").otherwise("mended").alias("match"))
