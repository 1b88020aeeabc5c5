"""Market and cohort views of the funnel: coverage, conversion, week-over-week change,
holdout lift, time to delivery, expiring holds and leads nobody has reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import (date_literal, days_between, monday_week, resolve_as_of,
                                      ts_literal, utc_date)
from salesops.functions.flags import count_where
from salesops.operators import funnel as fun
from salesops.operators.rollups import PERCENTILE_ACCURACY


def _is_true(name: str):
    return F.col(name) == F.lit(True)


def market_coverage(markets: DataFrame, leads: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per market: leads, treatment leads, tasks on those leads and distinct reps working them.

    Tasks are first reduced to (lead, owner) counts, so the join to leads sees each lead once
    per rep rather than once per task.
    """
    lead_market = leads.select("id", "submarket_c", "holdout_group")
    lead_counts = lead_market.groupBy("submarket_c").agg(
        F.count(F.lit(1)).alias("leads"),
        count_where(F.col("holdout_group") == F.lit("Treatment")).alias("treatment_leads"))
    per_lead_rep = (tasks.where(F.col("who_id").isNotNull())
                         .groupBy("who_id", "owner_id").agg(F.count(F.lit(1)).alias("_n")))
    worked = per_lead_rep.join(lead_market, F.col("who_id") == F.col("id"), "inner")
    task_counts = worked.groupBy("submarket_c").agg(
        F.sum("_n").cast("long").alias("tasks"), F.count_distinct("owner_id").alias("reps"))
    out = (markets.select("submarket_c", "launch_phase")
                  .join(lead_counts, "submarket_c", "left")
                  .join(task_counts, "submarket_c", "left"))
    return out.select("submarket_c", "launch_phase",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["leads", "treatment_leads", "tasks", "reps"]])


MILESTONE_COUNTS = [
    ("applied", fun.APP), ("bgc_started", fun.BGC_START), ("bgc_passed", fun.BGC_PASS),
    ("oriented", fun.ORI), ("activated", fun.ACT), ("delivered", fun.FD),
]


def conversion_by_week(leads: DataFrame) -> DataFrame:
    """Per Monday creation week: leads, leads reaching each milestone, and the delivery rate."""
    per_week = leads.groupBy(monday_week("created_date").alias("created_week")).agg(
        F.count(F.lit(1)).alias("leads"),
        *[F.count(F.col(c)).alias(name) for name, c in MILESTONE_COUNTS])
    return per_week.withColumn("fd_rate", F.col("delivered") / F.col("leads"))


def week_over_week(leads: DataFrame) -> DataFrame:
    """Per market and creation week: new leads and deliveries, and the change from the week
    before (0 when that week had no lead)."""
    weekly = (leads.where(F.col("submarket_c").isNotNull())
                   .groupBy("submarket_c", monday_week("created_date").alias("created_week"))
                   .agg(F.count(F.lit(1)).alias("leads"),
                        F.count(F.col(fun.FD)).alias("delivered")))
    prior = weekly.select(F.col("submarket_c").alias("_m"),
                          F.date_add(F.col("created_week"), 7).alias("_w"),
                          F.col("leads").alias("leads_prev"), F.col("delivered").alias("delivered_prev"))
    joined = weekly.join(prior, (F.col("submarket_c") == F.col("_m")) & (F.col("created_week") == F.col("_w")),
                         "left")
    return joined.select(
        "submarket_c", "created_week", "leads", "delivered",
        F.coalesce("leads_prev", F.lit(0)).cast("long").alias("leads_prev"),
        F.coalesce("delivered_prev", F.lit(0)).cast("long").alias("delivered_prev"),
    ).withColumns({
        "leads_change": F.col("leads") - F.col("leads_prev"),
        "delivered_change": F.col("delivered") - F.col("delivered_prev"),
    })


def holdout_lift(leads: DataFrame, treatment: str = "Treatment", control: str = "Control") -> DataFrame:
    """Per market: delivery rate of the treatment arm against the control arm."""
    arm = F.col("holdout_group")
    delivered = F.col(fun.FD).isNotNull()
    per = (leads.where(F.col("submarket_c").isNotNull() & arm.isin(treatment, control))
                .groupBy("submarket_c").agg(
                    count_where(arm == F.lit(treatment)).alias("treatment_leads"),
                    count_where(arm == F.lit(control)).alias("control_leads"),
                    count_where((arm == F.lit(treatment)) & delivered).alias("_t_fd"),
                    count_where((arm == F.lit(control)) & delivered).alias("_c_fd")))
    t_rate = F.when(F.col("treatment_leads") > 0, F.col("_t_fd") / F.col("treatment_leads"))
    c_rate = F.when(F.col("control_leads") > 0, F.col("_c_fd") / F.col("control_leads"))
    return (per.withColumn("treatment_fd_rate", t_rate).withColumn("control_fd_rate", c_rate)
               .withColumn("lift", F.col("treatment_fd_rate") - F.col("control_fd_rate"))
               .drop("_t_fd", "_c_fd"))


def lift_interval(lifts: DataFrame, z: float = 1.96) -> DataFrame:
    """The range that holds each market's true lift with 95% confidence (`z` sets another level): low and high.

    Newcombe's interval for the difference of two shares, built from Wilson's for each arm, so that small
    arms get wide ranges instead of none. Takes the rows of `holdout_lift`; markets without leads in
    both arms are left out.
    """
    def wilson(rate: str, leads: str, side: int):
        p, n = F.col(rate), F.col(leads)
        middle, reach = p + z * z / (2 * n), z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        return (middle + side * reach) / (1 + z * z / n)

    treated, control = ("treatment_fd_rate", "treatment_leads"), ("control_fd_rate", "control_leads")

    def margin(side: int):
        return F.hypot(F.col(treated[0]) - wilson(*treated, side), F.col(control[0]) - wilson(*control, -side))

    return lifts.where("treatment_leads > 0 and control_leads > 0").select(
        "submarket_c", "treatment_leads", "control_leads", "lift",
        (F.col("lift") - margin(-1)).alias("low"), (F.col("lift") + margin(1)).alias("high"))


def time_to_delivery(leads: DataFrame) -> DataFrame:
    """Per market: delivered leads, and the lower median and maximum days from creation.

    The exact lower median (`percentile_disc`) keeps a count per distinct day value, so its
    memory is bounded by the range of day counts, not by the number of leads.
    """
    days = days_between(fun.FD, utc_date("created_date"))
    per = (leads.withColumn("_d", days).where(F.col("_d").isNotNull())
                .groupBy("submarket_c").agg(
                    F.count(F.lit(1)).alias("delivered_leads"),
                    F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _d)").alias("_median"),
                    F.max("_d").alias("max_days")))
    return per.select("submarket_c", "delivered_leads", F.col("_median").cast("long").alias("median_days"),
                      "max_days")


def expiry_backlog(leads: DataFrame, as_of=None, horizon_days: int = 7, hold_days: int = 21,
                   cap_days: int = 45) -> DataFrame:
    """Leads without a first delivery whose hold expires between the run date and the horizon."""
    today = resolve_as_of(as_of).date()
    expiry = fun.ownership_expiry_col(hold_days, cap_days)
    rows = leads.where(F.col(fun.FD).isNull()).withColumn("ownership_expiration_date", expiry)
    kept = rows.where(F.col("ownership_expiration_date").between(
        date_literal(today), date_literal(today + dt.timedelta(days=horizon_days))))
    return kept.select("id", "owner_id", "ownership_expiration_date",
                       days_between("ownership_expiration_date", date_literal(today)).alias("days_left"))


def uncontacted_leads(leads: DataFrame, tasks: DataFrame, as_of=None, min_age_hours: int = 72) -> DataFrame:
    """Leads older than `min_age_hours` with no first contact date and no successful contact
    task, with their number of dial attempts."""
    now = resolve_as_of(as_of)
    old = leads.where((F.col("created_date") <= ts_literal(now - dt.timedelta(hours=min_age_hours)))
                      & F.col("first_contact_date").isNull())
    per_lead = (tasks.where(F.col("who_id").isNotNull())
                     .groupBy("who_id")
                     .agg(F.max(_is_true("contact_flag")).alias("_reached"),
                          count_where(_is_true("call_attempt_flag")).alias("_attempts")))
    joined = old.join(per_lead, F.col("id") == F.col("who_id"), "left")
    return (joined.where(~F.coalesce(F.col("_reached"), F.lit(False)))
                  .select("id", "owner_id", "created_date",
                          F.coalesce(F.col("_attempts"), F.lit(0)).cast("long").alias("attempts")))


def contact_delay_quantiles(leads: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per market: leads with a first contact date, and approximate median and 90th percentile
    of days from creation to first contact."""
    days = days_between("first_contact_date", utc_date("created_date"))
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    per = (leads.withColumn("_d", days).where(F.col("_d").isNotNull())
                .groupBy("submarket_c").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return per.select("submarket_c", "n", F.col("_q")[0].cast("long").alias("p50_days"),
                      F.col("_q")[1].cast("long").alias("p90_days"))


def pooled_vs_direct(tasks_with_lead: DataFrame, pool_tags) -> DataFrame:
    """Work on pooled leads against all other work: tasks, contacts, leads and deliveries."""
    pooled = F.coalesce(F.col("lead_experiment_tag_c").isin(list(pool_tags)), F.lit(False))
    per_lead = (tasks_with_lead.withColumn("pooled", pooled)
                .groupBy("pooled", "who_id", "lead_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     count_where(_is_true("contact_flag")).alias("_c"),
                     F.max(F.col("lead_first_delivery_date_c").isNotNull()).alias("_fd")))
    return per_lead.groupBy("pooled").agg(
        F.sum("_n").cast("long").alias("tasks"),
        F.sum("_c").cast("long").alias("contacts"),
        F.count("lead_id").alias("leads"),
        count_where(F.col("lead_id").isNotNull() & F.col("_fd")).alias("delivered_leads"))
