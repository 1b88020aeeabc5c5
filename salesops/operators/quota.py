"""Monthly contact quotas: numbering eligible contacts and labelling tasks against the quota."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.config import ActivityConfig
from salesops.functions.dates import date_literal, ts_literal
from salesops.operators.activity import task_month
from salesops.operators.ordered import number_within

# What the numbering reads of a task.
QUOTA_COLUMNS = ["owner_id", "activity_timestamp", "contact_flag"]


def eligible_contacts(tasks: DataFrame, config: ActivityConfig | None = None) -> DataFrame:
    """Tasks that count toward a quota: a successful contact at or after the rollout."""
    config = config or ActivityConfig()
    return tasks.where((F.col("contact_flag") == F.lit(True))
                       & (F.col("activity_timestamp") >= ts_literal(config.rollout)))


def quota_sequence(tasks: DataFrame, config: ActivityConfig | None = None,
                   slices: int | None = None) -> DataFrame:
    """Number each owner's eligible contacts within a calendar month, 1..n with no gaps.

    Order is by activity time, ties broken by task id; a null owner is numbered as one owner.
    Returns task_id, owner_id, task_month, task_count. The numbering is balanced across tasks
    even when one owner holds most contacts (see `salesops.operators.ordered`).
    """
    eligible = (eligible_contacts(tasks, config)
                .select("task_id", "owner_id", task_month().alias("task_month"), "activity_timestamp"))
    numbered = number_within(eligible, ["owner_id", "task_month"], ["activity_timestamp", "task_id"],
                             "task_count", slices)
    return numbered.select("task_id", "owner_id", "task_month", "task_count")


def quota_for_month(month: Column, config: ActivityConfig | None = None) -> Column:
    """The month's quota from the schedule; null for months before its first entry."""
    config = config or ActivityConfig()
    expr = None
    for start, quota in sorted(config.quota_schedule, reverse=True):
        cond = month >= date_literal(start)
        expr = F.when(cond, F.lit(quota)) if expr is None else expr.when(cond, F.lit(quota))
    return expr.cast("long")


def quota_label(count: Column, quota: Column) -> Column:
    """'Quota_lead' below the quota, 'Passed_Quota_lead' from it on; the quota-th is passed."""
    return (F.when(count < quota, F.lit("Quota_lead"))
             .when(count >= quota, F.lit("Passed_Quota_lead")))


def quota_attainment(tasks: DataFrame, numbered: DataFrame,
                     config: ActivityConfig | None = None) -> DataFrame:
    """Add `Quota_Leads` to every task: its label against its month's quota, or null if the
    task is not numbered by `quota_sequence` or its month has no quota."""
    seq = numbered.select(F.col("task_id").alias("_q_task_id"), "task_month", "task_count")
    joined = tasks.join(seq, tasks["task_id"] == seq["_q_task_id"], "left").drop("_q_task_id")
    label = quota_label(F.col("task_count"), quota_for_month(F.col("task_month"), config))
    return joined.withColumn("Quota_Leads", label).drop("task_month", "task_count")


def monthly_quota_summary(tasks: DataFrame, config: ActivityConfig | None = None) -> DataFrame:
    """Per owner and month since rollout: eligible contacts, quota, inside and beyond it.

    Numbers run 1..n without gaps, so the contacts numbered below the quota are exactly
    min(n, quota - 1): the summary needs counts only, not the numbering itself.
    """
    counts = (eligible_contacts(tasks, config)
              .groupBy("owner_id", task_month().alias("task_month"))
              .agg(F.count(F.lit(1)).alias("contacts")))
    quota = quota_for_month(F.col("task_month"), config)
    under = F.least(F.col("contacts"), F.col("quota") - 1)
    return (counts.withColumn("quota", quota)
                  .withColumn("under_quota", under)
                  .withColumn("passed", F.col("contacts") - F.col("under_quota"))
                  .withColumn("attained", F.col("contacts") >= F.col("quota"))
                  .select("owner_id", "task_month", "contacts", "quota", "under_quota", "passed",
                          "attained"))


def quota_restatement(tasks: DataFrame, config: ActivityConfig | None = None) -> DataFrame:
    """Months, closed when the next one begins, to which contacts were added that arrived later.

    Per rep and month: contacts known at close and now, whether each number attains the quota,
    and how many of those known at close moved from inside to beyond it.
    """
    eligible = eligible_contacts(tasks, config).withColumn("task_month", task_month())
    close = F.add_months("task_month", 1).cast("timestamp_ntz")
    known = F.coalesce(F.col("loaded_at") < close, F.lit(False))
    group, order = ["owner_id", "task_month"], ["activity_timestamp", "task_id"]
    rows = eligible.select("task_id", *group, "activity_timestamp", known.alias("known"))
    late = rows.groupBy(*group).agg(F.count_if("known").alias("contacts_at_close"), F.count(F.lit(1)).alias("contacts_now"))
    now = number_within(rows, group, order, "now")
    then = number_within(rows.where("known"), group, order, "then").select(F.col("task_id").alias("_id"), "then")
    quota = quota_for_month(F.col("task_month"), config)
    moved = (now.join(then, F.col("task_id") == F.col("_id")).where((F.col("then") < quota) & (F.col("now") >= quota))
             .groupBy(F.col("owner_id").alias("_owner"), F.col("task_month").alias("_month")).agg(F.count(F.lit(1)).alias("moved")))
    joined = late.where("contacts_now > contacts_at_close").join(
        moved, F.col("owner_id").eqNullSafe(F.col("_owner")) & (F.col("task_month") == F.col("_month")), "left")
    return joined.select(*group, "contacts_at_close", "contacts_now", (F.col("contacts_at_close") >= quota).alias("attained_at_close"),
                         (F.col("contacts_now") >= quota).alias("attained_now"), F.coalesce("moved", F.lit(0)).alias("relabelled"))
