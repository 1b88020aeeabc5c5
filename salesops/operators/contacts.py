"""Contacts against the funnel: in which stage, before which milestone, in which interval.

A contact is a task with `contact_flag` true. Its day `activity_date` is compared with the lead's
milestones; where the milestone is a timestamp (BGC pass) the day is taken as its midnight, so a
contact on the day of a pass counts as before the pass.

Per-contact results join each task to its lead. Per-lead results first reduce the tasks to one
row per lead and activity day (number of tasks, whether any was a contact): every flag depends
only on the day, so this loses nothing, and a lead with thousands of tasks reaches the join as at
most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import midnight
from salesops.functions.flags import any_true, true_or_null
from salesops.operators.funnel import APP, BGC_PASS, FD, ORI

MILESTONES = [APP, BGC_PASS, ORI, FD]

DURING = ["contacted_during_application", "contacted_during_BGC", "contacted_during_ori",
          "contacted_during_FD"]
BEFORE = ["contacted_before_BGC", "contacted_before_ori", "contacted_before_fd"]
LAST_IN = ["c_flag_app_BGC", "c_flag_BGC_ori", "c_flag_ori_fd"]


def _terms(contact: str):
    ok = F.col(contact) == F.lit(True)
    d = F.col("activity_date")
    t = midnight(d)
    return ok, d, t


def contact_stage_col(contact: str = "contact_flag") -> Column:
    """Stage of the lead on the contact day; null for non-contacts and unknown milestones."""
    ok, d, t = _terms(contact)
    return (F.when(ok & (t <= F.col(BGC_PASS)), F.lit("Application"))
             .when(ok & (d <= F.col(ORI)), F.lit("BGC"))
             .when(ok & (d <= F.col(FD)), F.lit("Orientation"))
             .when(ok & (d > F.col(FD)), F.lit("FD")))


def before_milestone_cols(contact: str = "contact_flag") -> dict[str, Column]:
    ok, d, t = _terms(contact)
    return {
        "contacted_before_BGC": true_or_null(ok & (t <= F.col(BGC_PASS))),
        "contacted_before_ori": true_or_null(ok & (d <= F.col(ORI))),
        "contacted_before_fd": true_or_null(ok & (d <= F.col(FD))),
    }


def during_stage_cols(contact: str = "contact_flag") -> dict[str, Column]:
    ok, d, t = _terms(contact)
    return {
        "contacted_during_application": true_or_null(ok & (t <= F.col(BGC_PASS)) & (d > F.col(APP))),
        "contacted_during_BGC": true_or_null(ok & (t > F.col(BGC_PASS)) & (d <= F.col(ORI))),
        "contacted_during_ori": true_or_null(ok & (d > F.col(ORI)) & (d <= F.col(FD))),
        "contacted_during_FD": true_or_null(ok & (d > F.col(FD))),
    }


def interval_day_cols(contact: str = "contact_flag") -> dict[str, Column]:
    """The contact day where it lies in a closed milestone interval, else null."""
    ok, d, t = _terms(contact)
    return {
        "c_flag_app_BGC": F.when(ok & t.between(midnight(APP), F.col(BGC_PASS)), d),
        "c_flag_BGC_ori": F.when(ok & t.between(F.col(BGC_PASS), midnight(ORI)), d),
        "c_flag_ori_fd": F.when(ok & t.between(midnight(ORI), midnight(FD)), d),
    }


def lead_milestones(leads: DataFrame) -> DataFrame:
    return leads.select("id", *MILESTONES)


def tasks_on_leads(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Tasks whose who_id is a lead id, with the lead's milestones (inner join)."""
    t = tasks.select("task_id", "who_id", "activity_date", "contact_flag")
    return t.join(lead_milestones(leads), t["who_id"] == F.col("id"), "inner").drop("who_id")


def contact_stage(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per task on a lead: task_id, id, contact_stage."""
    return tasks_on_leads(tasks, leads).select("task_id", "id", contact_stage_col().alias("contact_stage"))


def contact_before_milestone(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per task on a lead: whether a contact came before BGC pass, orientation and FD."""
    return tasks_on_leads(tasks, leads).select(
        "task_id", "id", *[c.alias(n) for n, c in before_milestone_cols().items()])


def contact_during_stage(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per task on a lead: which stage interval a contact fell in."""
    return tasks_on_leads(tasks, leads).select(
        "task_id", "id", *[c.alias(n) for n, c in during_stage_cols().items()])


def contact_days(tasks: DataFrame) -> DataFrame:
    """Tasks reduced to one row per lead and activity day: `n_tasks` and `any_contact`.

    Tasks without a who_id cannot meet a lead and are dropped here.
    """
    return (tasks.where(F.col("who_id").isNotNull())
                 .groupBy("who_id", "activity_date")
                 .agg(F.count(F.lit(1)).alias("n_tasks"),
                      F.max(F.col("contact_flag") == F.lit(True)).alias("any_contact")))


def leads_with_days(leads: DataFrame, days: DataFrame) -> DataFrame:
    """Every lead with its contact days; a lead without tasks keeps one row of nulls."""
    return leads.join(days, leads["id"] == days["who_id"], "left").drop("who_id")


def lead_contact_measures() -> dict[str, Column]:
    """Per-lead (or per-group) aggregates over lead-day rows from `leads_with_days`."""
    out = {n: F.max(c) for n, c in interval_day_cols("any_contact").items()}
    out["lead_count"] = F.sum(F.coalesce(F.col("n_tasks"), F.lit(1))).cast("long")
    for n, c in {**during_stage_cols("any_contact"), **before_milestone_cols("any_contact")}.items():
        out[n] = any_true(c)
    return out


def last_contact_in_interval(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead: the latest contact day in each closed milestone interval."""
    rows = leads_with_days(lead_milestones(leads), contact_days(tasks))
    m = lead_contact_measures()
    return rows.groupBy("id").agg(*[m[n].alias(n) for n in LAST_IN])


def contact_rollup(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead: its number of tasks (1 if none) and whether any contact set each flag."""
    rows = leads_with_days(lead_milestones(leads), contact_days(tasks))
    m = lead_contact_measures()
    return rows.groupBy("id").agg(*[m[n].alias(n) for n in ["lead_count", *DURING, *BEFORE]])
