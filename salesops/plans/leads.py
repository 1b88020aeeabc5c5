"""Queries on leads over time: history, ownership, delivery curves and market names."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.functions.dates import resolve_as_of
from salesops.operators import assignment, compliance, forecast, history, matching
from salesops.plans import common
from salesops.session import checkpoint_root
from salesops.sources.sinks import write_partitioned

log = logging.getLogger(__name__)


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each field of each lead had, from when until when."""
    return history.lead_history(common.leads(spark, data_dir), common.lead_changes(spark, data_dir))


def write_lead_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the lead history at `path` by field, replacing an earlier run's."""
    write_partitioned(lead_history(spark, data_dir), path, "field")


def contact_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep: contacts with leads they owned at that moment, and with leads of others."""
    tasks = common.tasks(spark, data_dir, ["owner_id", "who_id", "activity_timestamp", "contact_flag"])
    return history.contact_ownership(tasks, common.leads(spark, data_dir), common.lead_changes(spark, data_dir))


def first_delivery_curve(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of leads delivered by each day after creation, per experiment arm."""
    return history.first_delivery_curve(common.leads(spark, data_dir), resolve_as_of(as_of))


def lead_market_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead with the market that its hand-typed market name means."""
    return matching.match_markets(common.leads(spark, data_dir), common.markets(spark, data_dir))


def market_weekly_forecast(spark: SparkSession, data_dir: str, as_of=None, tested: int = 8) -> DataFrame:
    """New leads expected per market in the week of `as_of` and the next three, from the weeks before.

    Each run logs how far off forecasts made in the `tested` latest weeks that can be judged were, beside
    those that repeat the last week.
    """
    today = resolve_as_of(as_of).date()
    monday = today - dt.timedelta(days=today.weekday())
    markets = common.markets(spark, data_dir)
    checkpoint_root(spark)
    weekly = forecast.weekly_leads(common.leads(spark, data_dir), lead_market_match(spark, data_dir)).where(
        F.col("week") < F.lit(monday.isoformat()).cast("date")).checkpoint(eager=True)
    past = [monday - dt.timedelta(weeks=k) for k in range(4, 4 + tested)]
    for r in forecast.forecast_errors(weekly, markets, past).orderBy("origin").collect():
        log.info("forecast of %s: squared error %.1f, repeating the last week %.1f", r.origin, r.error, r.error_of_repeating)
    return forecast.forecasts(weekly, markets, [monday]).drop("origin")


def lead_rep_assignment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Leads whose rep hold has expired, each with the active rep that it is handed to."""
    tasks = common.tasks(spark, data_dir, ["owner_id", "who_id", "activity_timestamp", "call_attempt_flag", "contact_flag"])
    return assignment.assign_leads(common.leads(spark, data_dir), tasks, common.personnel(spark, data_dir), resolve_as_of(as_of))


def call_rule_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dials made after the applicant asked for none, or at night where they live."""
    tasks = common.tasks(spark, data_dir, ["owner_id", "who_id", "subject", "activity_timestamp", "call_attempt_flag", "call_disposition"])
    return compliance.call_rule_breaks(tasks, common.leads(spark, data_dir), lead_market_match(spark, data_dir), common.markets(spark, data_dir))
