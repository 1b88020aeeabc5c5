"""Dials that should not have been made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hours of the applicant's day between which dials may be made: from the first on, until the second.
DAY_HOURS = (8, 21)
NO_CALLS = "Do Not Call"


def call_rule_breaks(tasks: DataFrame, leads: DataFrame, matched: DataFrame, markets: DataFrame) -> DataFrame:
    """A row per dial and rule that it broke: 'do_not_call' or 'night'.

    A dial breaks the first if any rep had noted earlier that the applicant wants no calls, and the second if it
    was night where the applicant lives. `matched` gives each lead's market (id, market); without one
    the local time is unknown and no dial is at night. What matters of a lead is put together first,
    so the tasks are joined once.
    """
    asked = tasks.where(F.col("call_disposition") == NO_CALLS).groupBy("who_id").agg(F.min("activity_timestamp").alias("asked_at"))
    zones = markets.select(F.col("submarket_c").alias("market"), "time_zone")
    known = (leads.select("id").join(matched.select("id", "market"), "id", "left").join(zones, "market", "left")
             .join(asked.withColumnRenamed("who_id", "id"), "id", "left").select(F.col("id").alias("who_id"), "time_zone", "asked_at"))
    dials = tasks.where(F.col("call_attempt_flag") & (F.col("subject") != "Inbound Call") & F.col("activity_timestamp").isNotNull())
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("activity_timestamp"))
    rows = dials.join(known, "who_id").withColumn("local_time", local)
    hour = F.hour("local_time")
    rules = F.array(F.when(F.col("asked_at") < F.col("activity_timestamp"), "do_not_call"),
                    F.when((hour < DAY_HOURS[0]) | (hour >= DAY_HOURS[1]), "night"))
    return rows.withColumn("rule", F.explode(rules)).where("rule is not null").select(
        "task_id", "rule", "owner_id", "who_id", "local_time")
