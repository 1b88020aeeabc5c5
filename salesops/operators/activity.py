"""Rep activity operators: per-task flags and per-group measures.

Task flags are projections over one enriched task row. Measures are `Column` builders, so that a
report computes all of them in a single aggregation; `rep_measures` applies a chosen set per
rep. Flags are TRUE or NULL and conditional counts NULL when nothing matches (see
`salesops.functions.flags`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.config import ActivityConfig
from salesops.functions.dates import days_between, resolve_as_of, ts_literal, utc_date
from salesops.functions.flags import count_or_null, true_or_null
from salesops.functions.parsing import (rejected_wrap_time, rejected_whole_number, whole_number,
                                        wrap_time_minutes)
from salesops.operators.joins import left_lookup

# Lead columns carried onto tasks, renamed so they cannot collide with task columns.
LEAD_ON_TASK = {
    "id": "lead_id",
    "experiment_tag_c": "lead_experiment_tag_c",
    "orientation_date_c": "lead_orientation_date_c",
    "application_date_c": "lead_application_date_c",
    "ownership_assigned_date_c": "lead_ownership_assigned_date_c",
    "first_delivery_date_c": "lead_first_delivery_date_c",
    "lead_tier_c": "lead_tier_c",
    "submarket_c": "lead_submarket_c",
    "holdout_group": "lead_holdout_group",
}


def lead_attributes(leads: DataFrame, columns=None) -> DataFrame:
    """Lead columns renamed for joining onto tasks; `lead_id` is the key."""
    wanted = columns or list(LEAD_ON_TASK)
    if "id" not in wanted:
        wanted = ["id", *wanted]
    return leads.select(*[F.col(c).alias(LEAD_ON_TASK[c]) for c in wanted])


def with_lead(tasks: DataFrame, leads: DataFrame, columns=None, spread_by: str = "task_id") -> DataFrame:
    """Each task with its lead's attributes (`lead_*`) and `lead_id`, null when no lead has its
    who_id. Tasks without a who_id are spread over the join by `spread_by`."""
    return left_lookup(tasks, lead_attributes(leads, columns), "who_id", "lead_id",
                       keep_key=True, spread_by=spread_by)


# ----------------------------------------------------------------------------- task flags

def recency_bucket_col(as_of=None, config: ActivityConfig | None = None) -> Column:
    """Smallest edge N with activity at or after as_of - N days; the overflow value otherwise."""
    config = config or ActivityConfig()
    now = resolve_as_of(as_of)
    ts = F.col("activity_timestamp")
    expr = None
    for edge in config.recency_edges:
        cond = ts >= ts_literal(now - dt.timedelta(days=edge))
        expr = F.when(cond, F.lit(edge)) if expr is None else expr.when(cond, F.lit(edge))
    return expr.otherwise(F.lit(config.recency_overflow)).cast("long")


def recency_bucket(tasks: DataFrame, as_of=None, config: ActivityConfig | None = None) -> DataFrame:
    """Add `task_age`, the recency band of the activity relative to `as_of`."""
    return tasks.withColumn("task_age", recency_bucket_col(as_of, config))


def disposition_class_col(config: ActivityConfig | None = None) -> Column:
    config = config or ActivityConfig()
    d = F.col("call_disposition")
    return (F.when(d.isin(list(config.contacted)), F.lit("Contacted"))
             .when(d.isin(list(config.no_contact)), F.lit("No_Contact")))


def disposition_class(tasks: DataFrame, config: ActivityConfig | None = None) -> DataFrame:
    """Add `dispo_contact`: 'Contacted', 'No_Contact' or NULL, by exact disposition text."""
    return tasks.withColumn("dispo_contact", disposition_class_col(config))


def rollout_flag_col(rollout=None) -> Column:
    since = ts_literal(rollout or ActivityConfig().rollout)
    return true_or_null(F.col("activity_timestamp") >= since)


def rollout_flag(tasks: DataFrame, rollout=None) -> DataFrame:
    """Add `pool_rolled_out`: TRUE for activity at or after the rollout, else NULL."""
    return tasks.withColumn("pool_rolled_out", rollout_flag_col(rollout))


def is_pooled(pool_tags=None) -> Column:
    """The task's lead carries a pool tag (needs `lead_experiment_tag_c`); null without a lead."""
    tags = list(pool_tags or ActivityConfig().pool_tags)
    return F.col("lead_experiment_tag_c").isin(tags)


def pool_membership(tasks_with_lead: DataFrame, pool_tags=None) -> DataFrame:
    """Add `pooled_task`: TRUE if the task's lead has a pool tag, else NULL."""
    return tasks_with_lead.withColumn("pooled_task", true_or_null(is_pooled(pool_tags)))


def early_assignment_col(days: int = 10) -> Column:
    gap = days_between("lead_ownership_assigned_date_c", "lead_orientation_date_c")
    return true_or_null(gap < F.lit(days))


def early_assignment_flag(tasks_with_lead: DataFrame, days: int = 10) -> DataFrame:
    """Add `less_than_10_day_apprv`: TRUE if the lead was assigned under `days` after orientation."""
    return tasks_with_lead.withColumn("less_than_10_day_apprv", early_assignment_col(days))


# ----------------------------------------------------------------------------- measures

@dataclass(frozen=True)
class Measure:
    """An aggregate and how two partial results of it combine ('sum' or 'max')."""

    expr: Column
    merge: str = "sum"

    def combined(self, name: str) -> Column:
        return F.max(name) if self.merge == "max" else F.sum(name)


def _has_disposition() -> Column:
    return F.col("call_disposition").isNotNull()


def _days_from(milestone: str) -> Column:
    """Signed days from a lead milestone to a dispositioned activity."""
    return days_between(F.when(_has_disposition(), F.col("activity_timestamp")), milestone)


def talk_time_measures(config: ActivityConfig | None = None) -> dict[str, Measure]:
    config = config or ActivityConfig()
    minutes = F.col("call_minutes")
    return {
        "sum_talk_time": Measure(F.sum(minutes)),
        "calls_over_7Sec": Measure(count_or_null(minutes > F.lit(config.min_call_minutes))),
    }


def rejected_wrap_times() -> Measure:
    """Wrap times that are present but no HH:MM:SS, and so add nothing."""
    return Measure(F.count_if(rejected_wrap_time(F.col("five_9_wrap_time_c"))))


def rejected_lead_tiers() -> Measure:
    """Tasks whose lead has a tier that is present but no whole number, and so adds nothing."""
    tier = F.col("lead_tier_c")
    return Measure(F.count_if(rejected_whole_number(tier) & (F.trim(tier) != "")))


def wrap_time_measures() -> dict[str, Measure]:
    return {"sum_wrap_min": Measure(F.sum(wrap_time_minutes(F.col("five_9_wrap_time_c"))))}


def contact_attempt_measures() -> dict[str, Measure]:
    return {
        "tasks": Measure(F.count("task_id")),
        "contact_count": Measure(count_or_null(F.col("contact_flag") == F.lit(True))),
        "attempt_count": Measure(count_or_null(F.col("call_attempt_flag") == F.lit(True))),
    }


def last_activity_measures() -> dict[str, Measure]:
    return {"max_date": Measure(F.max("activity_timestamp"), "max")}


def milestone_lag_measures() -> dict[str, Measure]:
    return {
        "task_days_frm_ori": Measure(F.sum(_days_from("lead_orientation_date_c"))),
        "task_days_frm_applied": Measure(F.sum(_days_from("lead_application_date_c"))),
    }


def lead_tier_measures() -> dict[str, Measure]:
    return {"sum_lead_tier": Measure(F.sum(whole_number(F.col("lead_tier_c"))))}


def pooled_split_measures(config: ActivityConfig | None = None) -> dict[str, Measure]:
    config = config or ActivityConfig()
    pooled = is_pooled(config.pool_tags)
    gap = _days_from("lead_orientation_date_c")
    days = F.lit(config.pooled_split_days)
    return {
        "pooled_leads": Measure(count_or_null(pooled)),
        "pooled_and_less_than_10_day_apprv_count": Measure(count_or_null(pooled & (gap < days))),
        "pooled_and_grtr_or_equal_than_10_day_apprv_count": Measure(count_or_null(pooled & (gap >= days))),
    }


def rep_aggregate(df: DataFrame, keys: list[str], measures: dict[str, Measure],
                  reach: bool = False) -> DataFrame:
    """Aggregate `measures` by `keys`; with `reach`, add `lead_count` and `distinct_fd`.

    The two distinct-lead counts are taken from a first level grouped by the keys and
    `who_id`, where every other measure is partially aggregated too; the second level groups
    by the keys and combines. Both levels aggregate map-side before shuffling, so a lead or a
    rep holding most rows is combined early, and no row is expanded once per distinct
    aggregate as a plan with two COUNT(DISTINCT) would do.
    """
    if not reach:
        return df.groupBy(*keys).agg(*[m.expr.alias(n) for n, m in measures.items()])
    delivered = F.col("lead_first_delivery_date_c").isNotNull() & F.col("lead_id").isNotNull()
    level1 = df.groupBy(*keys, "who_id").agg(
        *[m.expr.alias(n) for n, m in measures.items()],
        F.max(delivered).alias("_delivered"),
    )
    return level1.groupBy(*keys).agg(
        *[m.combined(n).alias(n) for n, m in measures.items()],
        F.count("who_id").alias("lead_count"),
        F.count(F.when(F.col("_delivered"), F.lit(1))).alias("distinct_fd"),
    )


def owner_workload(tasks: DataFrame) -> DataFrame:
    """Each non-null owner's all-time number of tasks (`owner_id`, `total_tasks`)."""
    return (tasks.where(F.col("owner_id").isNotNull())
                 .groupBy("owner_id").agg(F.count(F.lit(1)).alias("total_tasks")))


def task_month(ts: str = "activity_timestamp") -> Column:
    return F.trunc(utc_date(ts), "month")
