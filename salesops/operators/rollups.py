"""Rep productivity views: leaderboards, team rollups, outcome mix, hourly rates, rolling
contacts, work sessions and approximate distributions.

Everything aggregates tasks first; windows only ever run over aggregated rows (reps of a
month, outcomes of a rep, days of a rep), whose number is bounded by reps, outcomes and
calendar days rather than by the number of tasks. Work sessions, which need the task order
itself, use the balanced ordered operations of `salesops.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.dates import month_start, utc_date
from salesops.functions.flags import count_where
from salesops.operators import ordered
from salesops.operators.joins import inner_lookup

# Rank error allowed for the approximate percentiles is 1 / PERCENTILE_ACCURACY of the rows.
PERCENTILE_ACCURACY = 10_000
# Base-2 logarithm of the registers of a distinct-count sketch.
DISTINCT_LG_K = 14


def _is_true(name: str):
    return F.col(name) == F.lit(True)


def contact_leaderboard(tasks: DataFrame, top: int = 10) -> DataFrame:
    """Each month's `top` reps by successful contacts (ties to the smaller owner id)."""
    per_rep = (tasks.where(_is_true("contact_flag") & F.col("owner_id").isNotNull()
                           & F.col("activity_timestamp").isNotNull())
                    .groupBy(month_start("activity_timestamp").alias("month"), "owner_id")
                    .agg(F.count(F.lit(1)).alias("contacts")))
    order = Window.partitionBy("month").orderBy(F.col("contacts").desc(), F.col("owner_id").asc())
    ranked = per_rep.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "owner_id", "contacts")


def managed_reps(personnel: DataFrame) -> DataFrame:
    return personnel.where(F.col("manager").isNotNull()).select("user_id", "manager", "sales_rep")


def manager_rollup(tasks: DataFrame, personnel: DataFrame) -> DataFrame:
    """Per manager: distinct reps with tasks, tasks, contacts, attempts and talk minutes."""
    rows = inner_lookup(tasks, managed_reps(personnel), "owner_id", "user_id")
    per_rep = rows.groupBy("manager", "owner_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        count_where(_is_true("contact_flag")).alias("contacts"),
        count_where(_is_true("call_attempt_flag")).alias("attempts"),
        F.sum("call_minutes").alias("talk_minutes"))
    return per_rep.groupBy("manager").agg(
        F.count(F.lit(1)).alias("reps"),
        F.sum("tasks").cast("long").alias("tasks"),
        F.sum("contacts").cast("long").alias("contacts"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("talk_minutes").alias("talk_minutes"))


def activity_rollup(tasks: DataFrame, personnel: DataFrame) -> DataFrame:
    """Tasks and contacts per (manager, rep name), per manager and in total, in one table."""
    rows = inner_lookup(tasks, managed_reps(personnel), "owner_id", "user_id")
    per_rep = rows.groupBy("manager", "sales_rep").agg(
        F.count(F.lit(1)).alias("tasks"), count_where(_is_true("contact_flag")).alias("contacts"))
    rolled = per_rep.rollup("manager", "sales_rep").agg(
        F.sum("tasks").cast("long").alias("tasks"), F.sum("contacts").cast("long").alias("contacts"),
        F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, F.lit("rep"))
              .when(F.col("_level") == 1, F.lit("manager"))
              .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "manager", "sales_rep", "tasks", "contacts")


def disposition_mix(tasks: DataFrame) -> DataFrame:
    """Per owner and exact disposition text: tasks and their share of the owner's tasks."""
    per = tasks.groupBy("owner_id", "call_disposition").agg(F.count(F.lit(1)).alias("tasks"))
    total = F.sum("tasks").over(Window.partitionBy("owner_id"))
    return per.withColumn("share", F.col("tasks") / total)


def hourly_contact_rate(tasks: DataFrame) -> DataFrame:
    """Per UTC hour of day: dial attempts, contacts and contacts per attempt."""
    per_hour = (tasks.where(F.col("activity_timestamp").isNotNull())
                     .groupBy(F.hour("activity_timestamp").cast("int").alias("hour"))
                     .agg(count_where(_is_true("call_attempt_flag")).alias("attempts"),
                          count_where(_is_true("contact_flag")).alias("contacts")))
    rate = F.when(F.col("attempts") > 0, F.col("contacts") / F.col("attempts"))
    return per_hour.withColumn("contact_rate", rate)


def rolling_contacts(tasks: DataFrame, days: int = 7) -> DataFrame:
    """Per owner and active day: contacts that day and over it and the `days - 1` days before."""
    per_day = (tasks.where(F.col("owner_id").isNotNull() & F.col("activity_timestamp").isNotNull())
                    .groupBy("owner_id", utc_date("activity_timestamp").alias("day"))
                    .agg(count_where(_is_true("contact_flag")).alias("contacts_day")))
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("owner_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return per_day.withColumn("contacts_7d", F.sum("contacts_day").over(trailing).cast("long"))


def call_sessions(tasks: DataFrame, gap_minutes: int = 30, slices: int | None = None) -> DataFrame:
    """Each owner's work sessions: runs of tasks with no break longer than `gap_minutes`.

    Tasks are ordered by time (ties by task id); a task more than the gap after the previous
    one starts a session. The ordering runs over balanced slices of the owners' timelines, so an
    owner with most of the tasks is still split across many tasks of the job.
    """
    base = (tasks.where(F.col("owner_id").isNotNull() & F.col("activity_timestamp").isNotNull())
                 .select("owner_id", "activity_timestamp", "task_id"))
    group, order = ["owner_id"], ["activity_timestamp", "task_id"]
    sliced = ordered.range_slices(base, group + order, slices)
    with_prev = ordered.previous_within(sliced, group, order, "activity_timestamp", "_prev")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.col("_prev").isNull() | (F.col("activity_timestamp") > F.col("_prev") + gap)
    with_start = ordered.running_max_within(
        with_prev, group, order, F.when(starts, F.col("activity_timestamp")), "session_start")
    return (with_start.groupBy("owner_id", "session_start")
                      .agg(F.max("activity_timestamp").alias("session_end"),
                           F.count(F.lit(1)).alias("tasks")))


def distinct_leads_touched(tasks: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per owner and month: approximate number of distinct leads worked.

    A sketch counts exactly until it holds more leads than it has room for, so small groups
    have no error and large ones well under 5%.
    """
    return (tasks.where(F.col("activity_timestamp").isNotNull())
                 .groupBy("owner_id", month_start("activity_timestamp").alias("month"))
                 .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("who_id", lg_k)), F.lit(0)).alias("approx_leads")))


def talk_time_quantiles(tasks: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per owner: number of calls with talk time, and approximate median and 90th percentile."""
    q = F.percentile_approx("call_minutes", [0.5, 0.9], accuracy)
    per = (tasks.where(F.col("call_minutes").isNotNull())
                .groupBy("owner_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return per.select("owner_id", "n", F.col("_q")[0].alias("p50_minutes"),
                      F.col("_q")[1].alias("p90_minutes"))
