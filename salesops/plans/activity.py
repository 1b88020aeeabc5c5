"""Rep activity, quota and productivity queries over tasks, leads and personnel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.config import ActivityConfig
from salesops.operators import activity as act
from salesops.operators import quota
from salesops.operators import reports
from salesops.plans import common
from salesops.session import checkpoint_root

log = logging.getLogger(__name__)


def _tasks_with_lead(spark, data_dir, columns=None, task_columns=None) -> DataFrame:
    tasks = common.tasks(spark, data_dir, task_columns)
    return act.with_lead(tasks, common.leads(spark, data_dir), columns)


def recency_bucket(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return act.recency_bucket(common.tasks(spark, data_dir, ["activity_timestamp"]), as_of).select("task_id", "task_age")


def disposition_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.disposition_class(common.tasks(spark, data_dir, ["call_disposition"])).select("task_id", "dispo_contact")


def rollout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.rollout_flag(common.tasks(spark, data_dir, ["activity_timestamp"])).select("task_id", "pool_rolled_out")


def pool_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tasks_with_lead(spark, data_dir, ["experiment_tag_c"], ["task_id", "who_id"])
    return act.pool_membership(rows).select("task_id", "pooled_task")


def early_assignment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tasks_with_lead(spark, data_dir, ["ownership_assigned_date_c", "orientation_date_c"],
                            ["task_id", "who_id"])
    return act.early_assignment_flag(rows).select("task_id", "less_than_10_day_apprv")


def owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.owner_workload(common.tasks(spark, data_dir, ["owner_id"]))


def _per_rep(df: DataFrame, measures: dict) -> DataFrame:
    return act.rep_aggregate(df, ["owner_id"], measures)


def _log_rejected(per_rep: DataFrame, what: str) -> DataFrame:
    """Log the sum of the column `rejected`, and return the other columns.

    The rows, one per rep, are kept in the shared checkpoint folder, so the tasks are read once for both.
    """
    checkpoint_root(per_rep.sparkSession)
    rows = per_rep.checkpoint(eager=True)
    log.info("%s rejected as invalid: %d", what, rows.agg(F.sum("rejected")).first()[0] or 0)
    return rows.drop("rejected")


def talk_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_rep(common.tasks(spark, data_dir, ["owner_id", "call_minutes"]), act.talk_time_measures())


def wrap_time_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-call work per rep; each run logs how many wrap times of all tasks it rejected."""
    tasks = common.tasks(spark, data_dir, ["owner_id", "five_9_wrap_time_c"])
    return _log_rejected(_per_rep(tasks, {**act.wrap_time_measures(), "rejected": act.rejected_wrap_times()}), "wrap times")


def contact_attempt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_rep(common.tasks(spark, data_dir, ["owner_id", "contact_flag", "call_attempt_flag"]),
                    act.contact_attempt_measures())


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity per rep; max is unaffected by replayed rows, so none are removed."""
    return _per_rep(common.raw_tasks(spark, data_dir), act.last_activity_measures())


def lead_reach_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads touched per rep, and those of them with a first delivery.

    Distinct counts are unaffected by replays, so the raw tasks are reduced straight to
    distinct (owner, lead) pairs before the lead join.
    """
    pairs = common.raw_tasks(spark, data_dir).select("owner_id", "who_id").distinct()
    rows = act.with_lead(pairs, common.leads(spark, data_dir), ["first_delivery_date_c"],
                         spread_by="owner_id")
    return act.rep_aggregate(rows, ["owner_id"], {}, reach=True).select(
        "owner_id", "lead_count", "distinct_fd")


def milestone_lag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tasks_with_lead(spark, data_dir, ["orientation_date_c", "application_date_c"],
                            ["task_id", "owner_id", "who_id", "activity_timestamp", "call_disposition"])
    return _per_rep(rows, act.milestone_lag_measures())


def lead_tier_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of lead tiers per rep; each run logs for how many tasks it rejected the lead's tier."""
    rows = _tasks_with_lead(spark, data_dir, ["lead_tier_c"], ["task_id", "owner_id", "who_id"])
    return _log_rejected(_per_rep(rows, {**act.lead_tier_measures(), "rejected": act.rejected_lead_tiers()}), "lead tiers")


def pooled_task_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tasks_with_lead(spark, data_dir, ["experiment_tag_c", "orientation_date_c"],
                            ["task_id", "owner_id", "who_id", "activity_timestamp", "call_disposition"])
    return _per_rep(rows, act.pooled_split_measures())


def quota_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.quota_sequence(common.tasks(spark, data_dir, quota.QUOTA_COLUMNS))


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = common.tasks(spark, data_dir, quota.QUOTA_COLUMNS)
    labelled = quota.quota_attainment(tasks, quota.quota_sequence(tasks))
    return labelled.select("task_id", "Quota_Leads")


def rep_monthly_quota_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.monthly_quota_summary(common.tasks(spark, data_dir, quota.QUOTA_COLUMNS))


def quota_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed months in which late contacts changed a rep's position against the quota."""
    return quota.quota_restatement(common.tasks(spark, data_dir, [*quota.QUOTA_COLUMNS, "loaded_at"]))


def rep_activity_report(spark: SparkSession, data_dir: str, as_of=None,
                        config: ActivityConfig | None = None) -> DataFrame:
    """The rep activity report; stops first if lead or personnel keys are not unique."""
    leads = common.leads(spark, data_dir, checked=True)
    personnel = common.personnel(spark, data_dir, checked=True)
    return reports.rep_activity_report(common.raw_tasks(spark, data_dir), leads, personnel, as_of, config)
