"""Connected components of a graph given as a table of links, and groups of documents made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.llm.storage import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Each node's links, moved to the smallest node that it knows."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between nodes of any sortable type: each linked node and its component's smallest.

    Every step hangs all larger neighbours of a node, then all smaller ones, onto the smallest
    node in sight. The number of steps grows with the logarithm of a component's width, and no
    node's neighbours are ever brought together: minima are taken before the shuffle.
    Returns columns node, component. Links to a null or to the node itself are left out.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = state
        both = now.union(now.select("b", "a"))
        large = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _toward_smallest(large)
        now = stored(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(small.select("a", "m")).distinct(), "components")


def grouped(rows: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` (doc_id, set_id and more) with the group of their set: component_id and kept.

    `sets` has each set_id once, with the smallest doc_id that has it; `links` (a, b) join sets.
    component_id is the smallest doc_id of the group, and kept marks the row that has it. A row
    without set_id is a group of its own; in a group without any doc_id, component_id is null and
    all rows are kept.
    """
    named = sets.select("set_id", F.col("doc_id").alias("least")).join(
        components(links).withColumnRenamed("node", "set_id"), "set_id")
    named = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    group = F.coalesce("component_id", "least", "doc_id")
    return (rows.join(sets.select("set_id", F.col("doc_id").alias("least")), "set_id", "left")
            .join(named.select("set_id", "component_id"), "set_id", "left")
            .withColumns({"component_id": group, "kept": F.coalesce(F.col("doc_id") == group, group.isNull())})
            .drop("set_id", "least"))
