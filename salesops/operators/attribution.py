"""Crediting delivered leads to the reps whose contacts led to them.

Each attribution first reduces the contacts to one row per lead (first touch) or per lead, day
and rep (last and linear touch) with map-side aggregation, so a lead with thousands of contacts
is combined before it is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesops.functions.dates import utc_date


def contacts(tasks: DataFrame) -> DataFrame:
    """Successful contacts with a timestamp and a lead id."""
    return tasks.where((F.col("contact_flag") == F.lit(True))
                       & F.col("activity_timestamp").isNotNull()
                       & F.col("who_id").isNotNull())


def delivered_leads(leads: DataFrame) -> DataFrame:
    return (leads.where(F.col("first_delivery_date_c").isNotNull())
                 .select(F.col("id"), F.col("first_delivery_date_c").alias("fd")))


def first_touch(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per delivered lead with a contact: the owner and time of its earliest contact.

    Earliest by activity time, ties to the smaller task id; contacts after delivery count.
    """
    earliest = (contacts(tasks)
                .groupBy("who_id")
                .agg(F.min(F.struct("activity_timestamp", "task_id", "owner_id")).alias("_first")))
    joined = delivered_leads(leads).join(earliest, F.col("id") == F.col("who_id"), "inner")
    return joined.select("id", F.col("_first.owner_id").alias("owner_id"),
                         F.col("_first.activity_timestamp").alias("first_touch_at"))


def _qualifying_by_day(tasks: DataFrame, leads: DataFrame, agg) -> DataFrame:
    """Contacts reduced per lead and UTC day by `agg`, joined to delivered leads, and kept when
    the day is on or before the lead's first delivery."""
    per_day = (contacts(tasks)
               .withColumn("_day", utc_date("activity_timestamp"))
               .groupBy("who_id", "_day", *agg[0]).agg(*agg[1]))
    joined = delivered_leads(leads).join(per_day, F.col("id") == F.col("who_id"), "inner")
    return joined.where(F.col("_day") <= F.col("fd"))


def last_touch(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per delivered lead: the owner and time of its latest contact dated on or before delivery.

    Latest by activity time, ties to the larger task id.
    """
    latest = F.max(F.struct("activity_timestamp", "task_id", "owner_id")).alias("_last")
    rows = _qualifying_by_day(tasks, leads, ([], [latest]))
    per_lead = rows.groupBy("id").agg(F.max("_last").alias("_last"))
    return per_lead.select("id", F.col("_last.owner_id").alias("owner_id"),
                           F.col("_last.activity_timestamp").alias("last_touch_at"))


def linear_touch(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per owner: credit for delivered leads, shared in proportion to contacts before delivery.

    A lead with k qualifying contacts gives 1/k of a credit per contact. `tasks` must hold one
    row per task, since contacts are counted.
    """
    n = F.count(F.lit(1)).alias("_n")
    rows = _qualifying_by_day(tasks, leads, (["owner_id"], [n]))
    per_owner = rows.groupBy("id", "owner_id").agg(F.sum("_n").alias("_n"))
    # Rows per lead are its distinct contacting owners, so this window stays small.
    shared = per_owner.withColumn("_k", F.sum("_n").over(Window.partitionBy("id")))
    return (shared.groupBy("owner_id")
                  .agg(F.sum(F.col("_n") / F.col("_k")).alias("credit"),
                       F.count(F.lit(1)).alias("leads")))
