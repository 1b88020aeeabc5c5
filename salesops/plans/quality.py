"""Audits of the raw tables, lead validation and the lead change merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesops.config import DEFAULT_AS_OF
from salesops.operators import changes as chg
from salesops.operators import quality
from salesops.plans import common
from salesops.sources import require_unique_key


def late_task_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(common.tasks(spark, data_dir, ["activity_timestamp", "loaded_at"]))


def task_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.replayed_tasks(common.raw_tasks(spark, data_dir))


def task_quality_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    tasks = common.tasks(spark, data_dir, ["owner_id", "who_id", "activity_timestamp",
                                           "five_9_wrap_time_c", "call_disposition"])
    return quality.task_quality_counts(tasks, common.leads(spark, data_dir),
                                       common.personnel(spark, data_dir), as_of)


def rep_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_collisions(common.personnel(spark, data_dir))


def leads_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule breaks of the lead snapshot; stops first if a lead id is null or repeats."""
    leads = common.leads(spark, data_dir)
    require_unique_key(leads, "id", "leads")
    return quality.lead_rule_breaks(leads)


def lead_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return chg.change_audit(common.lead_changes(spark, data_dir), common.leads(spark, data_dir))


def lead_changes_apply(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The current lead table from the snapshot and the changes loaded by `cutoff`."""
    leads = common.leads(spark, data_dir)
    return chg.apply_changes(leads, common.lead_changes(spark, data_dir), cutoff)
