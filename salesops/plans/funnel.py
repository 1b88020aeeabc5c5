"""Funnel and contact queries over the lead and task tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.config import FunnelConfig
from salesops.functions.dates import monday_week
from salesops.operators import contacts as con
from salesops.operators import funnel as fun
from salesops.operators import reports
from salesops.plans import common

# Task columns the contact operators read.
CONTACT_COLUMNS = ["who_id", "activity_date", "contact_flag"]


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment leads in the pre-launch markets: id, submarket_c."""
    leads = common.leads(spark, data_dir)
    return fun.cohort_leads(leads, common.markets(spark, data_dir)).select("id", "submarket_c")


def funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.funnel_stage(common.leads(spark, data_dir)).select("id", "stage_in_funnel")


def funnel_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.funnel_order(common.leads(spark, data_dir)).select("id", "funnel_order")


def stage_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.stage_at_receipt(common.leads(spark, data_dir)).select("id", "stage_when_recieved")


def cohort_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return (fun.cohort_calendar(common.leads(spark, data_dir))
               .select("id", "created_date", "created_week", "app_week", "start", "pass"))


def ownership_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.ownership_start(common.leads(spark, data_dir)).select("id", "ownership_date_fix")


def ownership_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return (fun.ownership_expiry(common.leads(spark, data_dir))
               .select("id", "ownership_expiration_date"))


def launch_stage_movement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many treatment leads of the pre-launch markets moved from which stage to which, week over week."""
    return fun.stage_movement(fun.cohort_leads(common.leads(spark, data_dir), common.markets(spark, data_dir)), as_of)


def first_contact_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return (fun.first_contact_stage(common.leads(spark, data_dir))
               .select("id", "first_contacted_stage"))


def response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return (fun.response_latency(common.leads(spark, data_dir))
               .select("id", "Days_until_attempt", "Days_until_contact"))


def milestone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fun.milestone_durations(common.leads(spark, data_dir)).select(
        "id", "Day_between_Created_BGC_Pass", "Day_between_Created_Ori", "Day_between_Created_Fd",
        "Day_between_Ori_Activation")


def trailing_weeks(spark: SparkSession, data_dir: str, as_of=None, weeks: int = 10) -> DataFrame:
    return fun.trailing_weeks(common.leads(spark, data_dir), as_of, weeks).select("id")


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment leads per pre-launch market, creation week and funnel stage."""
    leads = fun.cohort_leads(common.leads(spark, data_dir), common.markets(spark, data_dir))
    return (fun.funnel_stage(leads)
               .groupBy("submarket_c", monday_week("created_date").alias("created_week"),
                        "stage_in_funnel")
               .agg(F.count(F.lit(1)).alias("leads")))


def contact_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.contact_stage(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def contact_before_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.contact_before_milestone(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def contact_during_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.contact_during_stage(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def last_contact_in_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.last_contact_in_interval(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def contact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.contact_rollup(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def launch_funnel_report(spark: SparkSession, data_dir: str, as_of=None,
                         config: FunnelConfig | None = None) -> DataFrame:
    """The launch funnel report; stops first if lead ids are not unique and non-null."""
    leads = common.leads(spark, data_dir, checked=True)
    return reports.launch_funnel_report(leads, common.tasks(spark, data_dir, CONTACT_COLUMNS),
                                        common.markets(spark, data_dir), as_of, config)
