"""Distinct leads that a team worked in any period, from daily sketches instead of the tasks.

A daily summary is a theta sketch of the leads that a team worked on one day. Sketches can be united and
subtracted, so a few rows a day answer any period. Tasks that arrive late add a further row to
their day. Sketches are exact up to 2**20 leads; beyond that, the standard error of a united sketch is 0.1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import date_literal, utc_date

#: Binary logarithm of the number of leads that a sketch tells apart exactly.
PRECISION = 20


def daily_summaries(tasks: DataFrame, personnel: DataFrame) -> DataFrame:
    """Per team and UTC day of activity, a sketch of the leads worked: team, day, worked."""
    reps = personnel.where("team is not null").select(F.col("user_id").alias("owner_id"), "team")
    pairs = (tasks.where(F.col("who_id").isNotNull() & F.col("activity_timestamp").isNotNull())
             .select("owner_id", "who_id", utc_date("activity_timestamp").alias("day")).distinct())
    return pairs.join(reps, "owner_id").groupBy("team", "day").agg(F.theta_sketch_agg("who_id", PRECISION).alias("worked"))


def leads_worked(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Per team: distinct leads worked from `first_day` to `last_day`, and those of them not worked before."""
    first, last = date_literal(first_day), date_literal(last_day)
    day = F.col("day")
    per_team = summaries.where(day <= last).groupBy("team").agg(
        F.theta_union_agg(F.when(day >= first, F.col("worked")), PRECISION).alias("now"),
        F.theta_union_agg(F.when(day < first, F.col("worked")), PRECISION).alias("before"),
        F.bool_or(day >= first).alias("worked"))
    leads = F.theta_sketch_estimate("now")
    new = F.theta_sketch_estimate(F.theta_difference("now", "before"))
    return per_team.where("worked").select("team", leads.alias("leads"), F.least(new, leads).alias("new_leads"))
