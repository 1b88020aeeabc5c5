"""Calls of one rep that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.operators.ordered import range_slices, running_sums_within


def timed_calls(tasks: DataFrame) -> DataFrame:
    """Tasks with a rep, a time and a length, from `call_start` to `call_end` in whole seconds; those of no length are left out."""
    minutes = F.col("call_minutes")
    finite = (minutes > 0) & ~F.isnan(minutes) & (minutes < float("inf"))
    rows = tasks.where(F.col("owner_id").isNotNull() & F.col("activity_timestamp").isNotNull() & finite)
    seconds = F.floor(minutes * 60 + 0.5).cast("long")
    return rows.withColumn("_seconds", seconds).where("_seconds > 0").select(
        "task_id", "owner_id", F.col("activity_timestamp").alias("call_start"),
        F.expr("timestampadd(SECOND, _seconds, activity_timestamp)").alias("call_end"))


def overlapping_calls(tasks: DataFrame, slices: int | None = None) -> DataFrame:
    """Every call during which its rep was on other calls too, with the number of those.

    No pairs are formed. All starts and ends of a rep's calls are put in order, ends first at equal times. The
    calls that overlap one are those that start before it ends, less those that end before it starts,
    less itself: two running counts. The ordered events are cut into slices of similar size, so a rep with
    most of the calls is counted by many tasks.
    """
    calls = timed_calls(tasks)
    events = calls.select("task_id", "owner_id", "call_start", "call_end", F.explode(F.array(F.lit(0), F.lit(1))).alias("starts"))
    events = events.withColumn("at", F.when(F.col("starts") == 1, F.col("call_start")).otherwise(F.col("call_end")))
    order = ["at", "starts", "task_id"]
    counted = running_sums_within(range_slices(events, ["owner_id", *order], slices), ["owner_id"], order,
                                  {"started": F.col("starts"), "ended": 1 - F.col("starts")})
    share = F.when(F.col("starts") == 1, -F.col("ended")).otherwise(F.col("started"))
    return (counted.groupBy("task_id", "owner_id", "call_start", "call_end").agg((F.sum(share) - 1).alias("overlaps"))
            .where("overlaps > 0"))
