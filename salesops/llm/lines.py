"""Removal of passages that repeat, found as overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm.storage import corpus_table

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """One row for each run of three lines that aren't all blank: where it begins, and a 128-bit hash of it."""
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.trim(line))
    starts = F.when(F.size("lines") >= WINDOW, F.sequence(F.lit(0), F.size("lines") - WINDOW))

    def window(i):
        parts = [F.get("lines", i + k) for k in range(WINDOW)]
        return F.struct(i.alias("line"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"),
                        (F.length(F.concat(*parts)) > 0).alias("filled"))

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), lines.alias("lines"))
    return (rows.select("doc_id", "version", F.explode(F.transform(starts, window)).alias("w"))
            .where("w.filled").select("doc_id", "version", "w.line", "w.h1", "w.h2"))


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut every later occurrence of a run of three lines out of the texts; the first one stays.

    Occurrences are ordered by doc_id and line. Lines are compared without the spaces at
    their ends. Overlapping occurrences are merged, so a longer passage goes as a whole; of a
    run that overlaps its own first occurrence, only the lines beyond that go. Rows that are
    equal in doc_id and text are one document and all keep what it keeps.

    Returns for every row of `docs`: row (a struct of all its columns), text without the removed
    lines, n_lines and n_removed (long). A null text stays null, with no lines; texts of fewer
    than three lines stay as they are.
    """
    windows = _windows(docs)
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min(F.struct("doc_id", "version", "line")).alias("first"),
                     F.max(F.struct("doc_id", "version", "line")).alias("last"))
                .where("first <> last").select("h1", "h2", "first"))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    # Within the first occurrence's own document, its lines stay.
    begin = F.when(own, F.greatest("line", F.col("first.line") + WINDOW)).otherwise(F.col("line"))
    later = (windows.join(repeated, ["h1", "h2"]).withColumn("begin", begin).withColumn("end", F.col("line") + WINDOW - 1)
             .where("begin <= end").select("doc_id", "version", F.explode(F.sequence("begin", "end")).alias("line")))
    covered = (later.groupBy("doc_id", "version").agg(F.collect_set("line").alias("covered"))
               .select(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"), "covered"))

    joined = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("version")).join(
        covered, F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version")), "left")
    lines = F.split("row.text", "\n", -1)
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.concat_ws("\n", F.transform(left, lambda i: F.get("lines", i))))
    return joined.withColumn("lines", lines).select(
        "row", text.alias("text"), F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.coalesce(F.size("covered"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All `documents`, each passage of three or more lines kept where it occurs first."""
    return cut_repeated_lines(corpus_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_removed", "text")
