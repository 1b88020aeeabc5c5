"""A training corpus from raw documents: ranked, cleaned of repeats, mixed by source and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import lines, minhash, mixing, packing, quality
from salesops.llm.storage import corpus_table, stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts; it is learned from all labelled ones among them."""
    return quality.accepted(docs, quality.learn(docs, corpus_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; one of which nothing is left goes.

    A text that was empty or null before stays; n_chars follows the text.
    """
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)}
    return lines.cut_repeated_lines(docs).where("n_removed = 0 or text <> ''").select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80% alike: the one with the smallest doc_id.

    Of rows that share a doc_id one stays, the same in every run; rows without a doc_id all stay.
    """
    kept = minhash.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    rows = docs.join(kept, "doc_id", "left_semi").select("doc_id", F.struct(*docs.columns).alias("row"))
    one = rows.groupBy("doc_id").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    return one.select("row.*").union(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    A document that the mix takes in part goes by the nearest whole number; one without words stays once.
    """
    times = mixing.mix(docs).groupBy("doc_id").agg(
        F.coalesce(F.round(F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))), F.lit(1)).cast("int").alias("times"))
    times = times.select(F.col("doc_id").alias("of"), "times").where("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (rows.join(times, F.col("row.doc_id").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences to train on, a row for each piece of a document in them."""
    return packing.pack(docs)


STAGES = [
    ("quality", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take `documents` through all stages; each reads what the one before it has written."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
