"""Attribution, rep productivity and market queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.config import ActivityConfig
from salesops.operators import activity as act
from salesops.operators import attribution as attr
from salesops.operators import market
from salesops.operators import notes
from salesops.operators import overlaps
from salesops.operators import rollups
from salesops.operators import sequences
from salesops.plans import common
from salesops.sources import load

CONTACT_COLUMNS = ["owner_id", "who_id", "activity_timestamp", "contact_flag"]
COUNT_COLUMNS = ["owner_id", "who_id", "activity_timestamp", "contact_flag", "call_attempt_flag",
                 "call_minutes"]


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest contact per delivered lead; min is unaffected by replays, so raw tasks are used."""
    return attr.first_touch(common.raw_tasks(spark, data_dir), common.leads(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.last_touch(common.raw_tasks(spark, data_dir), common.leads(spark, data_dir))


def linear_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.linear_touch(common.tasks(spark, data_dir, CONTACT_COLUMNS), common.leads(spark, data_dir))


def rep_contact_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.contact_leaderboard(common.tasks(spark, data_dir, CONTACT_COLUMNS))


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.manager_rollup(common.tasks(spark, data_dir, COUNT_COLUMNS),
                                  common.personnel(spark, data_dir))


def rep_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.activity_rollup(common.tasks(spark, data_dir, ["owner_id", "contact_flag"]),
                                   common.personnel(spark, data_dir))


def disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.disposition_mix(common.tasks(spark, data_dir, ["owner_id", "call_disposition"]))


def hourly_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_contact_rate(common.tasks(spark, data_dir, COUNT_COLUMNS))


def rep_rolling_7day_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rolling_contacts(common.tasks(spark, data_dir, CONTACT_COLUMNS))


def call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.call_sessions(common.tasks(spark, data_dir, ["owner_id", "activity_timestamp"]))


def rep_overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that a rep logged while on another call."""
    return overlaps.overlapping_calls(common.tasks(spark, data_dir, ["owner_id", "activity_timestamp", "call_minutes"]))


def call_note_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of notes that a rep pasted, over the notes of present and of archived tasks."""
    columns = ["task_id", "owner_id", "description"]
    both = common.raw_tasks(spark, data_dir).select(columns).union(load(spark, data_dir, "task_notes").select(columns))
    return notes.copied_notes(both.distinct())


def outcome_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of call outcomes common before a first delivery, and their share among other leads."""
    tasks = common.tasks(spark, data_dir, ["who_id", "activity_timestamp", "call_disposition"])
    return sequences.common_runs(sequences.lead_outcomes(tasks, common.leads(spark, data_dir)))


def distinct_leads_touched_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts are unaffected by replays, so raw tasks are used."""
    return rollups.distinct_leads_touched(common.raw_tasks(spark, data_dir))


def talk_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.talk_time_quantiles(common.tasks(spark, data_dir, ["owner_id", "call_minutes"]))


def pooled_vs_direct_performance(spark: SparkSession, data_dir: str,
                                 config: ActivityConfig | None = None) -> DataFrame:
    config = config or ActivityConfig()
    tasks = common.tasks(spark, data_dir, ["who_id", "contact_flag"])
    rows = act.with_lead(tasks, common.leads(spark, data_dir),
                         ["experiment_tag_c", "first_delivery_date_c"])
    return market.pooled_vs_direct(rows, config.pool_tags)


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_coverage(common.markets(spark, data_dir), common.leads(spark, data_dir),
                                  common.tasks(spark, data_dir, ["who_id", "owner_id"]))


def funnel_conversion_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.conversion_by_week(common.leads(spark, data_dir))


def funnel_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.week_over_week(common.leads(spark, data_dir))


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.holdout_lift(common.leads(spark, data_dir))


def holdout_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's lift over its holdout with the range that chance allows."""
    return market.lift_interval(market.holdout_lift(common.leads(spark, data_dir)))


def market_time_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.time_to_delivery(common.leads(spark, data_dir))


def ownership_expiry_backlog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return market.expiry_backlog(common.leads(spark, data_dir), as_of)


def uncontacted_leads(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    tasks = common.tasks(spark, data_dir, ["who_id", "contact_flag", "call_attempt_flag"])
    return market.uncontacted_leads(common.leads(spark, data_dir), tasks, as_of)


def contact_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.contact_delay_quantiles(common.leads(spark, data_dir))
