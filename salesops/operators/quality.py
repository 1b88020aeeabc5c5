"""Data-quality audits of the task, lead and personnel tables, and lead validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.config import ActivityConfig
from salesops.functions.dates import resolve_as_of, ts_literal, utc_date
from salesops.functions.flags import count_where
from salesops.functions.parsing import rejected_whole_number, rejected_wrap_time
from salesops.operators import funnel as fun


def late_arrivals(tasks: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Per UTC arrival day: tasks arrived, those more than the allowance late, worst delay."""
    rows = tasks.where(F.col("activity_timestamp").isNotNull() & F.col("loaded_at").isNotNull())
    allowance = F.make_dt_interval(F.lit(0), F.lit(allowance_hours))
    late = F.col("loaded_at") > F.col("activity_timestamp") + allowance
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("activity_timestamp"), F.col("loaded_at")) / F.lit(3.6e9)
    return rows.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("arrived"),
        count_where(late).alias("late"),
        F.max(F.when(late, delay_hours)).alias("max_delay_hours"))


def replayed_tasks(raw_tasks: DataFrame) -> DataFrame:
    """Task ids occurring in more than one row, with their number of rows and whether the rows
    are identical in every column (nulls equal).

    Equal rows are counted before the shuffle, so a task sent many times is a few rows by then;
    the table is read once.
    """
    versions = raw_tasks.groupBy(*raw_tasks.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("task_id").agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("_versions"))
                    .where(F.col("copies") > 1)
                    .select("task_id", "copies", (F.col("_versions") == 1).alias("identical")))


QUALITY_RULES = ["null_owner", "unknown_owner", "null_who", "unknown_lead", "null_timestamp",
                 "future_timestamp", "invalid_wrap", "unknown_disposition"]


def task_quality_counts(tasks: DataFrame, leads: DataFrame, personnel: DataFrame, as_of=None,
                        config: ActivityConfig | None = None) -> DataFrame:
    """Tasks breaking each data-quality rule; one row per rule, all rules always present.

    Row-level rules are counted in one pass. Unknown owners and leads are found by reducing the
    tasks to counts per owner and per lead first, so each key meets its table once.
    """
    config = config or ActivityConfig()
    now = resolve_as_of(as_of)
    known = list(config.contacted) + list(config.no_contact)
    d = F.col("call_disposition")
    row_rules = tasks.agg(
        count_where(F.col("owner_id").isNull()).alias("null_owner"),
        count_where(F.col("who_id").isNull()).alias("null_who"),
        count_where(F.col("activity_timestamp").isNull()).alias("null_timestamp"),
        count_where(F.col("activity_timestamp") > ts_literal(now)).alias("future_timestamp"),
        count_where(rejected_wrap_time(F.col("five_9_wrap_time_c"))).alias("invalid_wrap"),
        count_where(d.isNotNull() & ~d.isin(known)).alias("unknown_disposition"))
    per_owner = (tasks.where(F.col("owner_id").isNotNull())
                      .groupBy("owner_id").agg(F.count(F.lit(1)).alias("_n")))
    users = personnel.select(F.col("user_id").alias("owner_id"))
    unknown_owner = (per_owner.join(users, "owner_id", "left_anti")
                              .agg(F.sum("_n").alias("unknown_owner")))
    per_lead = (tasks.where(F.col("who_id").isNotNull())
                     .groupBy("who_id").agg(F.count(F.lit(1)).alias("_n")))
    unknown_lead = (per_lead.join(leads.select(F.col("id").alias("who_id")), "who_id", "left_anti")
                            .agg(F.sum("_n").alias("unknown_lead")))
    row_names = [r for r in QUALITY_RULES if r not in ("unknown_owner", "unknown_lead")]
    stacked = (row_rules.unpivot([], [F.col(r) for r in row_names], "rule", "tasks")
                        .unionByName(unknown_owner.unpivot([], ["unknown_owner"], "rule", "tasks"))
                        .unionByName(unknown_lead.unpivot([], ["unknown_lead"], "rule", "tasks")))
    return stacked.select("rule", F.coalesce(F.col("tasks"), F.lit(0)).cast("long").alias("tasks"))


def name_collisions(personnel: DataFrame) -> DataFrame:
    """Rep display names held by several users once case and outer white space are ignored."""
    key = F.lower(F.regexp_replace(F.col("sales_rep"), r"(?U)^\s+|\s+$", ""))
    per = personnel.groupBy(key.alias("name_key")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("sales_rep").alias("exact_variants"))
    return per.where(F.col("users") >= 2)


# Milestones in funnel order, for the gap rule.
MILESTONE_ORDER = [fun.APP, fun.BGC_START, fun.BGC_PASS, fun.ORI, fun.ACT, fun.FD]


def lead_rule_checks() -> dict:
    """Rule name -> condition that breaks it; a comparison with a null side breaks nothing."""
    c = F.col
    gap = None
    for i, m in enumerate(MILESTONE_ORDER[:-1]):
        later = None
        for n in MILESTONE_ORDER[i + 1:]:
            later = c(n).isNotNull() if later is None else later | c(n).isNotNull()
        term = c(m).isNull() & later
        gap = term if gap is None else gap | term
    return {
        "created_missing": c("created_date").isNull(),
        "applied_before_created": c(fun.APP) < utc_date("created_date"),
        "bgc_pass_before_start": c(fun.BGC_PASS) < c(fun.BGC_START),
        "activated_before_oriented": c(fun.ACT) < c(fun.ORI),
        "delivery_before_activation": c(fun.FD) < c(fun.ACT),
        "milestone_gap": gap,
        "tier_not_integer": rejected_whole_number(c("lead_tier_c")),
    }


def lead_rule_breaks(leads: DataFrame) -> DataFrame:
    """One row per lead and broken rule: id, rule. Leads breaking no rule have no row."""
    flags = [F.when(cond, F.lit(name)) for name, cond in lead_rule_checks().items()]
    return leads.select("id", F.explode(F.array_compact(F.array(*flags))).alias("rule"))
