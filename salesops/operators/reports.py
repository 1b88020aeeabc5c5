"""The two end-to-end reports, composed from the activity, quota, funnel and contact operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.config import ActivityConfig, FunnelConfig
from salesops.functions.dates import resolve_as_of
from salesops.operators import activity as act
from salesops.operators import contacts as con
from salesops.operators import funnel as fun
from salesops.operators.joins import inner_lookup
from salesops.operators.quota import QUOTA_COLUMNS, quota_attainment, quota_sequence
from salesops.sources import distinct_tasks

REP_KEYS = ["manager", "sales_rep", "task_age", "task_experiment_tag_c", "task_lead_cohort_c",
            "call_disposition", "dispo_contact", "Quota_Leads", "pool_rolled_out", "pooled_task",
            "less_than_10_day_apprv"]

REP_MEASURES = ["total_tasks", "tasks", "sum_talk_time", "calls_over_7Sec", "sum_wrap_min",
                "contact_count", "attempt_count", "lead_count", "max_date", "task_days_frm_ori",
                "task_days_frm_applied", "sum_lead_tier", "pooled_leads",
                "pooled_and_less_than_10_day_apprv_count",
                "pooled_and_grtr_or_equal_than_10_day_apprv_count", "distinct_fd"]

TASK_COLUMNS = ["task_id", "owner_id", "who_id", "activity_timestamp", "contact_flag",
                "call_attempt_flag", "call_disposition", "call_minutes", "five_9_wrap_time_c",
                "experiment_tag_c", "lead_cohort_c"]


def rep_activity_rows(tasks: DataFrame, leads: DataFrame, personnel: DataFrame, as_of=None,
                      config: ActivityConfig | None = None, replays: bool = True) -> DataFrame:
    """Reported tasks with their eleven keys and the columns the measures read.

    Quota numbers and owner totals are taken over all tasks, before the report keeps only tasks
    of reps with a manager and with a disposition. Each of the three removes replayed tasks from
    the columns that it reads itself, unless `replays` says that there are none.
    """
    config = config or ActivityConfig()
    as_of = resolve_as_of(as_of)

    def once(columns: list[str]) -> DataFrame:
        return distinct_tasks(tasks, columns) if replays else tasks.select(*dict.fromkeys(["task_id", *columns]))

    numbered = quota_sequence(once(QUOTA_COLUMNS), config)
    labelled = quota_attainment(once(TASK_COLUMNS), numbered, config)
    reps = personnel.where(F.col("manager").isNotNull()).select("user_id", "manager", "sales_rep")
    # Owner totals matter only for reps with a manager, so they are attached to the reps.
    totals = act.owner_workload(once(["owner_id"]))
    reps = inner_lookup(totals, reps, "owner_id", "user_id")
    rows = inner_lookup(labelled.where(F.col("call_disposition").isNotNull()),
                        reps.withColumnRenamed("owner_id", "_rep"), "owner_id", "_rep")
    rows = act.with_lead(rows, leads)
    return rows.withColumns({
        "task_age": act.recency_bucket_col(as_of, config),
        "task_experiment_tag_c": F.col("experiment_tag_c"),
        "task_lead_cohort_c": F.col("lead_cohort_c"),
        "dispo_contact": act.disposition_class_col(config),
        "pool_rolled_out": act.rollout_flag_col(config.rollout),
        "pooled_task": F.when(act.is_pooled(config.pool_tags), F.lit(True)),
        "less_than_10_day_apprv": act.early_assignment_col(config.early_assignment_days),
    })


def rep_activity_report(tasks: DataFrame, leads: DataFrame, personnel: DataFrame, as_of=None,
                        config: ActivityConfig | None = None, replays: bool = True) -> DataFrame:
    """Per manager, rep and task profile: volume, recency, outcome, quota and pooled work.

    Rows of `tasks` with the same task_id must be exact copies; pass `replays` false if there are none.
    """
    config = config or ActivityConfig()
    rows = rep_activity_rows(tasks, leads, personnel, as_of, config, replays)
    measures = {
        "total_tasks": act.Measure(F.max("total_tasks"), "max"),
        **act.contact_attempt_measures(),
        **act.talk_time_measures(config),
        **act.wrap_time_measures(),
        **act.last_activity_measures(),
        **act.milestone_lag_measures(),
        **act.lead_tier_measures(),
        **act.pooled_split_measures(config),
    }
    out = act.rep_aggregate(rows, REP_KEYS, measures, reach=True)
    return out.select(*REP_KEYS, *REP_MEASURES).orderBy("manager", "sales_rep")


FUNNEL_KEYS = ["submarket_c", "stage_when_recieved", "stage_in_funnel", "created_date",
               "created_week", "Days_until_attempt", "Days_until_contact", "Application_date_c",
               "app_week", "start", "Day_between_Created_BGC_Pass", "pass",
               "Day_between_Created_Ori", "orientation_date_c", "Day_between_Created_Fd",
               "activation_date_c", "Day_between_Ori_Activation", "first_delivery_date_c",
               "first_outbound_contact_attempt_date", "first_contact_date", "lead_tier_c",
               "first_contacted_stage"]

FUNNEL_COLUMNS = ["submarket_c", "stage_when_recieved", "stage_in_funnel", "created_date",
                  "created_week", "Days_until_attempt", "Days_until_contact", "Application_date_c",
                  "app_week", "start", "Day_between_Created_BGC_Pass", "pass",
                  "Day_between_Created_Ori", "orientation_date_c", "Day_between_Created_Fd",
                  "activation_date_c", "Day_between_Ori_Activation", "first_delivery_date_c",
                  "first_outbound_contact_attempt_date", "first_contact_date", "lead_tier_c",
                  "c_flag_app_BGC", "c_flag_BGC_ori", "c_flag_ori_fd", "lead_count",
                  "first_contacted_stage", *con.DURING, *con.BEFORE]


def funnel_profile(leads: DataFrame) -> DataFrame:
    """The 22 key columns of the launch funnel for each lead, plus its id and milestones."""
    staged = fun.first_contact_stage(fun.stage_at_receipt(fun.funnel_stage(leads)))
    timed = fun.milestone_durations(fun.response_latency(staged))
    dated = fun.cohort_calendar(timed)
    return dated.withColumn("Application_date_c", F.col(fun.APP))


def launch_funnel_report(leads: DataFrame, tasks: DataFrame, markets: DataFrame, as_of=None,
                         config: FunnelConfig | None = None) -> DataFrame:
    """For recent treatment leads in the chosen markets: stage, speed and contact stages.

    Each kept lead is paired with each of its tasks, or once if it has none; pairs with the same
    22 keys are aggregated together, so `lead_count` counts pairs. `tasks` must hold one row per
    task. The tasks are reduced to lead-days before the join (`contacts.contact_days`).
    """
    config = config or FunnelConfig()
    kept = fun.trailing_weeks(fun.cohort_leads(leads, markets, config), as_of, config.weeks)
    profile = funnel_profile(kept)
    task_rows = tasks.select("who_id", "activity_date", "contact_flag")
    task_rows = task_rows.join(kept.select(F.col("id").alias("who_id")), "who_id", "left_semi")
    rows = con.leads_with_days(profile, con.contact_days(task_rows))
    m = con.lead_contact_measures()
    measures = [m[n].alias(n) for n in [*con.LAST_IN, "lead_count", *con.DURING, *con.BEFORE]]
    out = rows.groupBy(*FUNNEL_KEYS).agg(*measures)
    return (out.select(*FUNNEL_COLUMNS)
               .orderBy(F.col("created_date").desc(), F.col("Days_until_contact").desc(),
                        F.col("submarket_c").asc()))
