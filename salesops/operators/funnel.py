"""Lead-level funnel operators: stages, cohorts, durations and ownership dates.

Every operator takes a leads DataFrame and returns it with columns added (or rows kept), so they
chain without shuffles: all of them are projections or filters over one lead row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesops.config import FunnelConfig
from salesops.functions.dates import (add_days, date_literal, days_between, monday_week, resolve_as_of,
                                      trailing_weeks_cutoff, utc_date)

APP = "application_date_c"
BGC_START = "criminal_bgc_start_date_time_c"
BGC_PASS = "criminal_bgc_passed_date_time_c"
ORI = "orientation_date_c"
ACT = "activation_date_c"
FD = "first_delivery_date_c"

# Furthest milestone reached, checked from the last milestone back (label, rank).
FURTHEST_STAGE = (
    (FD, "FD", 6),
    (ACT, "Activated", 5),
    (ORI, "Oriented", 4),
    (BGC_PASS, "BGC_Pass", 3),
    (BGC_START, "BGC_Start", 2),
    (APP, "Applied", 1),
)

# Stage on the creation day: the first milestone dated on or before it. Orientation is tested
# before activation here, unlike the furthest-stage ladder.
STAGE_AT_RECEIPT = (
    (FD, "FD"),
    (ORI, "Orientation"),
    (ACT, "Activated"),
    (BGC_PASS, "BGC_Pass"),
    (BGC_START, "BGC_Start"),
    (APP, "Application"),
)

# Stage on the recorded first contact day: the first milestone on or before it.
FIRST_CONTACT_STAGE = (
    (FD, "FD"),
    (ORI, "Orientation"),
    (BGC_PASS, "BGC"),
    (APP, "Application"),
)


def _chain(branches, default=None) -> Column:
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def is_control(leads_holdout: Column) -> Column:
    return leads_holdout == F.lit("Control")


def funnel_stage_col() -> Column:
    branches = [(is_control(F.col("holdout_group")), F.lit("Control"))]
    branches += [(F.col(c).isNotNull(), F.lit(label)) for c, label, _ in FURTHEST_STAGE]
    return _chain(branches, F.lit("else"))


def funnel_order_col() -> Column:
    branches = [(is_control(F.col("holdout_group")), F.lit(0))]
    branches += [(F.col(c).isNotNull(), F.lit(rank)) for c, _, rank in FURTHEST_STAGE]
    return _chain(branches).cast("int")


def stage_at_receipt_col() -> Column:
    created = utc_date("created_date")
    return _chain([(utc_date(c) <= created, F.lit(label)) for c, label in STAGE_AT_RECEIPT],
                  F.lit("error"))


def first_contact_stage_col() -> Column:
    f = F.col("first_contact_date")
    branches = [(f >= utc_date(c), F.lit(label)) for c, label in FIRST_CONTACT_STAGE]
    branches.append((f.isNull(), F.lit("Not Contacted")))
    return _chain(branches, F.lit("error"))


def funnel_stage(leads: DataFrame) -> DataFrame:
    """Add `stage_in_funnel`: the furthest milestone reached, or 'Control' for the control arm."""
    return leads.withColumn("stage_in_funnel", funnel_stage_col())


def funnel_order(leads: DataFrame) -> DataFrame:
    """Add `funnel_order`: the numeric rank of the furthest milestone (0 for control)."""
    return leads.withColumn("funnel_order", funnel_order_col())


def stage_at_receipt(leads: DataFrame) -> DataFrame:
    """Add `stage_when_recieved`: the stage a lead was already in on its creation day."""
    return leads.withColumn("stage_when_recieved", stage_at_receipt_col())


def first_contact_stage(leads: DataFrame) -> DataFrame:
    """Add `first_contacted_stage`: the stage on the recorded first contact date."""
    return leads.withColumn("first_contacted_stage", first_contact_stage_col())


def cohort_calendar(leads: DataFrame) -> DataFrame:
    """Add the day and Monday-week cohorts of creation and application, and BGC days.

    `created_date` is replaced by its UTC date, as the reports show it; take the timestamp
    before calling this if it is still needed.
    """
    return leads.withColumns({
        "created_week": monday_week("created_date"),
        "app_week": monday_week(APP),
        "start": utc_date(BGC_START),
        "pass": utc_date(BGC_PASS),
    }).withColumn("created_date", utc_date("created_date"))


def response_latency(leads: DataFrame) -> DataFrame:
    """Add signed days from creation to the first dial and to the first contact."""
    created = utc_date("created_date")
    return leads.withColumns({
        "Days_until_attempt": days_between("first_outbound_contact_attempt_date", created),
        "Days_until_contact": days_between("first_contact_date", created),
    })


def milestone_durations(leads: DataFrame) -> DataFrame:
    """Add signed days from creation to BGC pass, orientation and FD, and orientation to activation."""
    created = utc_date("created_date")
    return leads.withColumns({
        "Day_between_Created_BGC_Pass": days_between(BGC_PASS, created),
        "Day_between_Created_Ori": days_between(ORI, created),
        "Day_between_Created_Fd": days_between(FD, created),
        "Day_between_Ori_Activation": days_between(ACT, ORI),
    })


def ownership_start_col() -> Column:
    return F.coalesce(F.col("ownership_assigned_date_c"), F.col("lead_received_date_c"))


def ownership_start(leads: DataFrame) -> DataFrame:
    """Add `ownership_date_fix`: the assignment date, or else the received date."""
    return leads.withColumn("ownership_date_fix", ownership_start_col())


def ownership_expiry_col(hold_days: int = 21, cap_days: int = 45) -> Column:
    start = ownership_start_col()
    app = F.col(APP)
    return F.when(start.isNotNull() & app.isNotNull(),
                  F.least(add_days(start, hold_days), add_days(app, cap_days)))


def ownership_expiry(leads: DataFrame, hold_days: int = 21, cap_days: int = 45) -> DataFrame:
    """Add `ownership_expiration_date`: ownership start + hold, capped at application + cap.

    Both bounds must be known; the date is not clamped to the ownership start.
    """
    return leads.withColumn("ownership_expiration_date", ownership_expiry_col(hold_days, cap_days))


def stage_movement(leads: DataFrame, as_of=None) -> DataFrame:
    """Per market and Monday week that is over: leads by their stage at the end of the week before and of this one.

    Leads created in the week come from 'new', and leads that stay where they are count as well. A
    milestone counts from the end of its week on, so leads are first added up by market and the weeks of
    creation and milestones; only these groups, not single leads, are followed from week to week.
    """
    today = resolve_as_of(as_of).date()
    last = today - dt.timedelta(days=(today.weekday() + 1) % 7 + 6)
    milestones = [c for c, _, _ in FURTHEST_STAGE]
    groups = leads.groupBy("submarket_c", "holdout_group", monday_week("created_date").alias("created"),
                           *[monday_week(c).alias(c) for c in milestones]).agg(F.count(F.lit(1)).alias("leads"))
    followed = groups.where(F.col("created") <= date_literal(last)).withColumn(
        "week", F.explode(F.sequence("created", date_literal(last), F.expr("INTERVAL 7 DAYS"))))

    def stage(reached_by: Column) -> Column:
        return _chain([(F.col(c) <= reached_by, F.lit(label)) for c, label, _ in FURTHEST_STAGE], F.lit("else"))

    before = F.when(F.col("created") == F.col("week"), "new").otherwise(stage(F.date_sub("week", 7)))
    return followed.groupBy("submarket_c", "week", before.alias("from_stage"), stage(F.col("week")).alias("to_stage")).agg(
        F.sum("leads").alias("leads"))


def trailing_weeks(leads: DataFrame, as_of=None, weeks: int = 10) -> DataFrame:
    """Keep leads whose Monday creation week starts at or after the Sunday week of `as_of`
    minus `weeks` weeks. There is no upper bound.

    The week test is rewritten as a bound on the raw creation timestamp, which Parquet can
    use to skip row groups.
    """
    cutoff = trailing_weeks_cutoff(resolve_as_of(as_of), weeks)
    bound = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    return leads.where(F.col("created_date") >= F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz"))


def market_names(markets: DataFrame, launch_phase: str = "prelaunch") -> DataFrame:
    """The markets of one launch phase, as a one-column DataFrame."""
    return markets.where(F.col("launch_phase") == F.lit(launch_phase)).select("submarket_c")


def cohort_filter(leads: DataFrame, markets: DataFrame | list | tuple,
                  arm: str = "Treatment") -> DataFrame:
    """Keep the leads of one experiment arm in the given markets; names match exactly.

    `markets` is a list of names or a one-column DataFrame of them (such as `market_names`).
    """
    kept = leads.where(F.col("holdout_group") == F.lit(arm))
    if isinstance(markets, (list, tuple)):
        return kept.where(F.col("submarket_c").isin(list(markets)))
    return kept.join(markets.select("submarket_c"), "submarket_c", "left_semi")


def cohort_leads(leads: DataFrame, markets: DataFrame, config: FunnelConfig | None = None) -> DataFrame:
    """`cohort_filter` with the markets of a FunnelConfig (its list, or its launch phase)."""
    config = config or FunnelConfig()
    chosen = config.markets if config.markets is not None else market_names(markets, config.launch_phase)
    return cohort_filter(leads, chosen, config.arm)

