"""What each of several filters removes, in every order that they could be applied in."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.storage import corpus_table, stored

_SPACES = "\t\n\x0b\x0c\r"


def text_filters(text: Column) -> dict[str, Column]:
    """The failure conditions that look at one text: short, repetitive, shouting, marked up."""
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_steps(n: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders of `n` filters, and the step that removes a document, by order and by the set of filters it fails.

    A min-plus product: a filter's position in the order, plus 0 if the document fails it and
    infinity if not; the least sum is the step. A document that fails nothing has step n.
    Sets are bit masks; filter k has bit k.
    """
    orders = list(permutations(range(n)))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    free = np.where(fails == 1, 0, n)
    return orders, np.minimum((positions[:, None, :] + free[None]).min(axis=2), n)


def interactions(counts: DataFrame, names: str) -> DataFrame:
    """For each part, order of filters and step: what is removed there, and what else that filter fails.

    `counts` has part, mask (the set of filters failed), docs, good and toxic (numbers of documents).
    `names` has a letter per filter, the one of bit 0 first. See `audit` for the result's columns.
    """
    n = len(names)
    orders, steps = removal_steps(n)
    order, mask = np.indices(steps.shape)
    order, mask, steps = order.ravel(), mask.ravel(), steps.ravel()
    letters = np.array(orders)
    failed = np.arange(1 << n)[:, None] >> np.arange(n) & 1

    def scatter(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        have = np.zeros((3, 1 << n), np.int64)
        for k, c in enumerate(("docs", "good", "toxic")):
            np.add.at(have[k], np.asarray(rows.column("mask")), np.asarray(rows.column(c)))
        # Documents removed at each step of each order; those that pass everything are in the last column.
        removed = np.zeros((3, len(orders), n + 1), np.int64)
        for k in range(3):
            np.add.at(removed[k], (order, steps), have[k][mask])
        docs = removed[0, :, :n]
        failing = (have[0] @ failed)[letters]
        shapley = np.zeros(n, np.int64)
        np.add.at(shapley, letters, docs)
        out = {
            "kept": have[0].sum() - docs.cumsum(axis=1), "removed": docs, "redundant": failing - docs,
            "unique_fails": have[0][1 << letters], "good_lost": removed[1, :, :n], "toxic_lost": removed[2, :, :n],
            "shapley": shapley[letters],
        }
        size = letters.size
        return pa.table({
            "part": pa.array([key[0].as_py()] * size, pa.string()),
            "filter_order": np.repeat(["".join(names[k] for k in o) for o in orders], n),
            "step": pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
            **{c: pa.array(x.ravel(), pa.int64()) for c, x in out.items()}})

    return counts.groupBy("part").applyInArrow(
        scatter, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters share the work of cleaning `docs`, for each language and each order of the filters.

    A document fails A with under 200 words, B if under half of them are distinct, C if over 3%
    of its characters are A-Z, D if it holds any of #$%&*|, and E if a document with a smaller
    doc_id has the same text. Returns part (lang, '' if null), filter_order, step (from 1; its filter
    is that letter) and numbers of documents: kept after the step, removed by it, redundant
    (fail its filter but are gone already), unique_fails (fail this filter alone), good_lost and toxic_lost
    (removed here, and labelled quality 1 or toxic 1), shapley (removed by the filter, summed
    over all orders). An empty table has no parts.

    `docs` has doc_id, text and lang; a null text is empty. Rows with the same doc_id don't make
    each other fail E, nor do rows without one, which never fail it. Repeated labels count if any says 1.
    """
    text = F.coalesce("text", F.lit(""))
    tests = text_filters(text)
    mask = sum((F.when(test, 1 << k).otherwise(0) for k, test in enumerate(tests.values())), F.lit(0))
    flags = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
                               F.unhex(F.sha2(text, 256)).alias("text_hash")), "flags")
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(source) == 1).cast("int")), F.lit(0)).alias(name)
          for source, name in (("quality", "good"), ("toxic", "toxic"))))
    kinds = ["text_hash", "part", "mask", "good", "toxic"]
    rows = flags.where("doc_id is not null").join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies of a text become one row per kind before they meet, with the first document among them.
    copies = rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n")).groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    first = copies.groupBy("text_hash").agg(F.min("first.doc_id").alias("first_id"))
    unique = F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    repeats = 1 << len(tests)
    split = copies.join(first, "text_hash").select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("mask"), unique.alias("n")),
        F.struct((F.col("mask") + repeats).alias("mask"), (F.col("n") - unique).alias("n")))))
    without = flags.where("doc_id is null").select("part", F.lit(0).alias("good"), F.lit(0).alias("toxic"), "mask",
                                                   F.lit(1).cast("long").alias("n"))
    counts = split.unionByName(without).groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")))
    return interactions(counts, "".join(tests) + "E")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over `documents` and their `labels`."""
    return audit(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
