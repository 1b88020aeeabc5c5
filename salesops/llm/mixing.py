"""Mixing sources to target weights along a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesops.llm.storage import corpus_table, stored

#: Words in a block. The schedule has as many places as the mix has blocks.
BLOCK = 256
#: Places of the schedule that are ranked together.
STRETCH = 4096
#: Documents of a source that are put in order together, about.
BATCH = 2_000
WEIGHTS = (5, 2, 1)
GOLDEN = 0.6180339887498949


def _targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Each source's number and target: `share` of all words by weight, at most `most` times its own.

    What sources at their limit leave goes to the others by weight. That is one level of words
    per unit of weight; a source takes part in setting it if its limit lies above that level.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.col("source_no") - 1, F.lit(len(WEIGHTS))) + 1)
    rows = (sizes.withColumn("source_no", F.row_number().over(order)).withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size")))
    full = W.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    total, weights = rows.agg(share * F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(total or 0.0) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))) / (
        F.lit(weights or 0) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    rows = rows.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(W.partitionBy()))
    return rows.withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit")).drop("level")


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The slots of each source in order: source_no, rank from 0, slot.

    Slot i holds the point i times the golden ratio modulo 1. A source owns an interval as long
    as its share of the mix; points and intervals meet in equal cells, so no table is crossed.
    """
    cells = 4096
    upto = F.sum("target").over(W.orderBy("source_no")) / F.sum("target").over(W.partitionBy())
    owned = (targets.where("target > 0").withColumn("upto", upto)
             .withColumn("from", F.coalesce(F.lag("upto").over(W.orderBy("source_no")), F.lit(0.0)))
             .withColumn("upto", F.when(F.lead("source_no").over(W.orderBy("source_no")).isNull(), 2.0).otherwise(F.col("upto"))))
    owned = owned.select("source_no", "from", "upto", F.explode(F.sequence(
        F.floor(F.col("from") * cells), F.least(F.floor(F.col("upto") * cells), F.lit(cells - 1)))).alias("cell"))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    placed = (points.join(owned, "cell").where("point >= from and point < upto")
              .select("source_no", "slot", F.floor(F.col("slot") / STRETCH).alias("stretch")))
    before = placed.groupBy("source_no", "stretch").count().withColumn("before", F.coalesce(F.sum("count").over(
        W.partitionBy("source_no").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    rank = F.col("before") + F.row_number().over(W.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    return placed.join(before.drop("count"), ["source_no", "stretch"]).select("source_no", rank.alias("rank"), "slot")


def mix(docs: DataFrame, share: float = 1.5, most: int = 2, block: int = BLOCK) -> DataFrame:
    """How many words of each document a mix takes that has `share` times the words of `docs`.

    Every source's documents, in the order of a hash, are one stream of words cut into blocks of
    `block` words. The schedule gives each source its slots; slot by slot it takes its blocks, from
    the start again once all are taken, each at most `most` times. It stops at its target, within
    a block if need be; blocks that it still lacks when the schedule ends follow after it. So every
    source, however small, has its target to the nearest word.

    `docs` has doc_id, source and text. Returns for every row doc_id, source, size (its words),
    source_size, target (of its source, in words), taken (words that the mix takes, repeats
    counted) and slots: for each time that it is taken, the slot of the block where it begins. Read in the order
    of their slots, the documents make up the mix, with every source near its share all along. A null or empty text has size 0 and
    nothing taken; a null source is a source like others. Results depend on the rows alone.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = stored(_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")), share, most), "targets")
    slots = math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / block)

    own = targets.select(F.col("source").alias("of_source"), "source_no", "source_size", "target",
                         F.ceil(F.col("docs") / BATCH).alias("batches"))
    rows = (sized.join(own, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("place", F.xxhash64("doc_id", F.lit("mix"))).withColumn("batch", F.pmod("place", "batches")))
    batches = rows.groupBy("source_no", "batch").agg(F.sum("size").alias("words")).withColumn("start", F.coalesce(
        F.sum("words").over(W.partitionBy("source_no").orderBy("batch").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    inside = W.partitionBy("source_no", "batch").orderBy("place", "doc_id", "size")
    rows = rows.join(batches.drop("words"), ["source_no", "batch"]).withColumn(
        "start", F.col("start") + F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
    goal = F.round("target").cast("long")
    schedule, times = stored(_schedule(targets, slots), "schedule"), []
    for k in range(most):
        begin = F.col("start") + k * F.col("source_size")
        times.append(F.greatest(F.lit(0), F.least("size", goal - begin)))
        rank = F.when(times[-1] > 0, F.floor(begin / block))
        rows = rows.withColumn("rank", rank).join(schedule, ["source_no", "rank"], "left").withColumn(
            f"slot{k}", F.coalesce("slot", slots + F.col("rank"))).drop("slot", "rank")
    return rows.select("doc_id", "source", "size", "source_size", "target", sum(times).cast("long").alias("taken"),
                       F.array_compact(F.array(*[f"slot{k}" for k in range(most)])).alias("slots"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the size of `documents` takes of each."""
    return mix(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", F.col("target").cast("double"), "taken", "source", "slots")
