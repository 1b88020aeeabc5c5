"""The relational building blocks the reports are made of, each as a query over whole tables.

Every function here applies one primitive the way the reports use it (a left lookup that
keeps unmatched tasks, a conditional count that is NULL when nothing matches, a Sunday week,
an HH:MM:SS parse, ...) to the full task, lead or personnel table. They document the exact
semantics of each primitive, and each has a SQL statement beside it that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.config import DEFAULT_AS_OF, ActivityConfig
from salesops.functions import dates, flags, parsing
from salesops.operators.joins import left_lookup
from salesops.operators.ordered import number_within
from salesops.plans import common

_ACT = ActivityConfig()


def _tasks(spark, data_dir, columns):
    return common.tasks(spark, data_dir, columns)


# ----------------------------------------------------------------------------- scans

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw task table as loaded, every column and every row (replays included)."""
    return common.raw_tasks(spark, data_dir)


def named_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A named intermediate used twice: each rep's contacts and their share of all contacts."""
    contacts = _tasks(spark, data_dir, ["owner_id", "contact_flag"]).where(F.col("contact_flag")).alias("contacts")
    per_rep = contacts.groupBy("owner_id").agg(F.count(F.lit(1)).alias("contacts"))
    # The total is a scalar subquery: computed once and used as a value, with no join.
    total = contacts.agg(F.count(F.lit(1))).scalar()
    return per_rep.select("owner_id", "contacts", (F.col("contacts") / total).alias("share"))


# ----------------------------------------------------------------------------- projections and predicates

def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, computed and renamed task columns."""
    t = _tasks(spark, data_dir, ["owner_id", "call_minutes"])
    return t.select("task_id", F.col("owner_id").alias("rep_id"),
                    (F.col("call_minutes") * 60).alias("call_seconds"))


def project_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead column plus the creation day and the days from creation to application."""
    leads = common.leads(spark, data_dir)
    return leads.withColumns({
        "created_day": dates.utc_date("created_date"),
        "days_to_application": dates.days_between("application_date_c", "created_date"),
    })


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls after the pool rollout that lasted over seven seconds; a NULL comparison drops the row."""
    t = _tasks(spark, data_dir, ["owner_id", "activity_timestamp", "call_minutes"])
    cond = ((F.col("activity_timestamp") >= dates.ts_literal(_ACT.rollout))
            & (F.col("call_minutes") > F.lit(_ACT.min_call_minutes)))
    return t.where(cond).select("task_id", "owner_id", "call_minutes")


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that applied but have no first delivery."""
    leads = common.leads(spark, data_dir)
    return (leads.where(F.col("application_date_c").isNotNull() & F.col("first_delivery_date_c").isNull())
                 .select("id", "application_date_c"))


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose outcome is one of the contacted dispositions, matched exactly."""
    t = _tasks(spark, data_dir, ["owner_id", "call_disposition"])
    return t.where(F.col("call_disposition").isin(*_ACT.contacted)).select("task_id", "call_disposition")


def predicate_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """`= true` keeps NULL as NULL; IS TRUE reads NULL as false."""
    t = _tasks(spark, data_dir, ["contact_flag"])
    return t.select("task_id", "contact_flag", (F.col("contact_flag") == F.lit(True)).alias("equals_true"),
                    F.col("contact_flag").eqNullSafe(F.lit(True)).alias("is_true"))


def predicate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each task's day lies between its lead's application and orientation, both inclusive."""
    t = _tasks(spark, data_dir, ["who_id", "activity_date"])
    lead = common.leads(spark, data_dir).select(F.col("id").alias("lead_id"), "application_date_c",
                                                "orientation_date_c")
    joined = left_lookup(t, lead, "who_id", "lead_id", spread_by="task_id")
    return joined.select("task_id", F.col("activity_date").between(
        F.col("application_date_c"), F.col("orientation_date_c")).alias("between_application_and_orientation"))


def case_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead's application speed band; the first branch that holds wins."""
    leads = common.leads(spark, data_dir)
    days = dates.days_between("application_date_c", "created_date")
    band = (F.when(days.isNull(), F.lit("not applied"))
             .when(days <= 0, F.lit("same day"))
             .when(days <= 7, F.lit("first week"))
             .otherwise(F.lit("later")))
    return leads.select("id", band.alias("application_band"))


def case_true_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRUE for tasks tagged with a pool experiment, NULL otherwise, never false."""
    t = _tasks(spark, data_dir, ["experiment_tag_c"])
    return t.select("task_id", flags.true_or_null(F.col("experiment_tag_c").isin(*_ACT.pool_tags)).alias("pooled"))


# ----------------------------------------------------------------------------- joins

def _reps(spark, data_dir):
    return common.personnel(spark, data_dir).select("user_id", "sales_rep", "manager")


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task with its rep's name and its lead's market; unmatched and NULL keys survive."""
    t = _tasks(spark, data_dir, ["owner_id", "who_id"])
    with_rep = left_lookup(t, _reps(spark, data_dir).drop("manager"), "owner_id", "user_id", spread_by="task_id")
    lead = common.leads(spark, data_dir).select(F.col("id").alias("lead_id"), "submarket_c")
    return left_lookup(with_rep, lead, "who_id", "lead_id", spread_by="task_id").select(
        "task_id", "sales_rep", "submarket_c")


def join_left_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks of reps that have a manager: the not-null test on the right drops unmatched tasks."""
    t = _tasks(spark, data_dir, ["owner_id"])
    joined = left_lookup(t, _reps(spark, data_dir), "owner_id", "user_id", spread_by="task_id")
    return joined.where(F.col("manager").isNotNull()).select("task_id", "owner_id", "manager")


def join_left_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task with its rep's all-time number of tasks (tasks without a rep share one total)."""
    t = _tasks(spark, data_dir, ["owner_id"])
    totals = t.groupBy(F.col("owner_id").alias("_owner")).agg(F.count(F.lit(1)).alias("owner_tasks"))
    joined = t.join(totals, F.col("owner_id").eqNullSafe(F.col("_owner")), "left")
    return joined.select("task_id", "owner_id", "owner_tasks")


def _numbered_in_month(tasks: DataFrame, name: str) -> DataFrame:
    """`tasks` numbered within rep and calendar month by time, then task_id; a rep holding most
    of the rows is numbered by many tasks (see `salesops.operators.ordered`)."""
    with_month = tasks.withColumn("_month", dates.month_start("activity_timestamp"))
    return number_within(with_month, ["owner_id", "_month"], ["activity_timestamp", "task_id"], name).drop("_month")


def join_left_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task with the number of its contact within the rep's month; NULL for non-contacts."""
    t = _tasks(spark, data_dir, ["owner_id", "activity_timestamp", "contact_flag"])
    contacts = t.where(F.col("contact_flag") & F.col("activity_timestamp").isNotNull())
    ranked = _numbered_in_month(contacts, "contact_number").select(
        F.col("task_id").alias("_ranked_id"), "contact_number")
    return t.join(ranked, t["task_id"] == ranked["_ranked_id"], "left").select("task_id", "contact_number")


def join_left_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lead and task; a lead without tasks keeps one row with a NULL task."""
    leads = common.leads(spark, data_dir).select("id")
    t = _tasks(spark, data_dir, ["who_id"])
    # With the tasks on the left, adaptive execution can split a lead that has very many.
    worked = t.join(leads, t["who_id"] == leads["id"]).select("id", "task_id")
    idle = leads.join(t, leads["id"] == t["who_id"], "left_anti").select("id", F.lit(None).cast("string").alias("task_id"))
    return worked.union(idle)


def join_left_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads joined back to a per-lead contact count derived from leads and tasks."""
    leads = common.leads(spark, data_dir).select("id", "submarket_c")
    t = _tasks(spark, data_dir, ["who_id", "contact_flag"])
    per_lead = t.groupBy(F.col("who_id").alias("id")).agg(flags.count_or_null(F.col("contact_flag")).alias("contacts"))
    return leads.join(per_lead, "id", "left").select("id", "submarket_c", "contacts")


# ----------------------------------------------------------------------------- aggregations

def agg_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per rep and call outcome; NULL is a group on both keys."""
    t = _tasks(spark, data_dir, ["owner_id", "call_disposition"])
    return t.groupBy("owner_id", "call_disposition").agg(F.count(F.lit(1)).alias("tasks"))


def _per_rep(spark, data_dir, columns, *aggs):
    return _tasks(spark, data_dir, columns).groupBy("owner_id").agg(*aggs)


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: tasks (rows) and tasks with a lead (non-NULL who_id)."""
    return _per_rep(spark, data_dir, ["owner_id", "who_id"], F.count(F.lit(1)).alias("tasks"),
                    F.count("who_id").alias("tasks_with_lead"))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: summed call minutes, NULL when no call has minutes."""
    return _per_rep(spark, data_dir, ["owner_id", "call_minutes"], F.sum("call_minutes").alias("call_minutes"))


def agg_conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: successful contacts, NULL (not 0) when there are none."""
    return _per_rep(spark, data_dir, ["owner_id", "contact_flag"],
                    flags.count_or_null(F.col("contact_flag")).alias("contacts"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: exact number of distinct leads worked."""
    return _per_rep(spark, data_dir, ["owner_id", "who_id"], F.count_distinct("who_id").alias("leads"))


def agg_conditional_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: distinct leads reached, 0 when none."""
    return _per_rep(spark, data_dir, ["owner_id", "who_id", "contact_flag"],
                    F.count_distinct(F.when(F.col("contact_flag"), F.col("who_id"))).alias("leads_reached"))


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: latest task time and day."""
    return _per_rep(spark, data_dir, ["owner_id", "activity_timestamp", "activity_date"],
                    F.max("activity_timestamp").alias("latest_activity"),
                    F.max("activity_date").alias("latest_day"))


def agg_conditional_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: the latest day with a successful contact."""
    return _per_rep(spark, data_dir, ["owner_id", "activity_date", "contact_flag"],
                    F.max(F.when(F.col("contact_flag"), F.col("activity_date"))).alias("latest_contact_day"))


def agg_any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: TRUE if any task was a successful contact, else NULL."""
    return _per_rep(spark, data_dir, ["owner_id", "contact_flag"],
                    flags.any_true(F.col("contact_flag")).alias("any_contact"))


# ----------------------------------------------------------------------------- windows and sorts

def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task numbered within its rep and calendar month by time, ties broken by task_id."""
    t = _tasks(spark, data_dir, ["owner_id", "activity_timestamp"])
    return _numbered_in_month(t, "task_number").select("task_id", "task_number")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps ordered by contacts and tasks, most first, then by id; NULLs last when descending."""
    per_rep = _per_rep(spark, data_dir, ["owner_id", "contact_flag"], F.count(F.lit(1)).alias("tasks"),
                       flags.count_or_null(F.col("contact_flag")).alias("contacts"))
    return per_rep.orderBy(F.col("contacts").desc(), F.col("tasks").desc(), F.col("owner_id").asc())


# ----------------------------------------------------------------------------- scalar functions

def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """A date as its midnight timestamp and a timestamp as its date."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", dates.midnight("application_date_c").alias("application_at"),
                        dates.utc_date("created_date").alias("created_day"))


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead tier text as a 64-bit integer; text that is not a whole number gives NULL."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", "lead_tier_c", parsing.whole_number(F.col("lead_tier_c")).alias("tier"))


def date_literal_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each task's day is on or after the rollout date given as ISO text."""
    t = _tasks(spark, data_dir, ["activity_date"])
    rollout = _ACT.rollout.date().isoformat()
    return t.select("task_id", (F.col("activity_date") >= F.lit(rollout).cast("date")).alias("after_rollout"))


def trunc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's UTC activity day."""
    t = _tasks(spark, data_dir, ["activity_timestamp"])
    return t.select("task_id", dates.utc_date("activity_timestamp").alias("activity_day"))


def trunc_week_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Monday on or before each task's activity day."""
    t = _tasks(spark, data_dir, ["activity_timestamp"])
    return t.select("task_id", dates.monday_week("activity_timestamp").alias("activity_week"))


def trunc_week_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Sunday on or before each lead's creation day."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", dates.sunday_week("created_date").alias("created_sunday_week"))


def trunc_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day of each task's activity month."""
    t = _tasks(spark, data_dir, ["activity_timestamp"])
    return t.select("task_id", dates.month_start("activity_timestamp").alias("activity_month"))


def date_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed calendar days from creation to orientation."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", dates.days_between("orientation_date_c", "created_date").alias("days_to_orientation"))


def date_add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership start plus the 21-day hold, and orientation minus 10 days."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", dates.add_days("ownership_assigned_date_c", 21).alias("hold_ends"),
                        dates.add_days("orientation_date_c", -10).alias("ten_days_before_orientation"))


def date_sub_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The creation day moved back ten whole weeks."""
    leads = common.leads(spark, data_dir)
    return leads.select("id", F.date_sub(dates.utc_date("created_date"), 7 * 10).alias("ten_weeks_before"))


def timestamp_sub_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task time moved back two 24-hour days, staying zone-less."""
    t = _tasks(spark, data_dir, ["activity_timestamp"])
    return t.select("task_id", (F.col("activity_timestamp") - F.make_dt_interval(F.lit(2))).alias("two_days_before"))


def as_of_clock(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Task age in days against the run time, and whether it falls in the last seven days."""
    now = dates.resolve_as_of(as_of if as_of is not None else DEFAULT_AS_OF)
    t = _tasks(spark, data_dir, ["activity_timestamp"])
    return t.select("task_id",
                    F.datediff(dates.date_literal(now.date()), dates.utc_date("activity_timestamp")).cast("long").alias("age_days"),
                    (F.col("activity_timestamp") >= dates.ts_literal(now) - F.make_dt_interval(F.lit(7))).alias("last_seven_days"))


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each wrap-time text, and whether it has the eight characters of HH:MM:SS."""
    t = _tasks(spark, data_dir, ["five_9_wrap_time_c"])
    n = F.length("five_9_wrap_time_c")
    return t.select("task_id", n.alias("wrap_length"), (n == 8).alias("eight_characters"))


def time_of_day_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of each valid HH:MM:SS wrap time; NULL for anything else."""
    t = _tasks(spark, data_dir, ["five_9_wrap_time_c"])
    return t.select("task_id", parsing.wrap_time_seconds(F.col("five_9_wrap_time_c")).alias("wrap_seconds"))


def numeric_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap seconds divided by 60 as a fraction: 90 seconds are 1.5 minutes."""
    t = _tasks(spark, data_dir, ["five_9_wrap_time_c"])
    return t.select("task_id", (parsing.wrap_time_seconds(F.col("five_9_wrap_time_c")) / 60).alias("wrap_minutes"))
