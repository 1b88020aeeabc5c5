"""New leads that each market can expect in the coming weeks.

All markets together follow the straight line through their last weeks. A market has the share of it that it had
lately: each week counts less than the one after it. Shares of many weeks keep the noise of small
markets out of the forecast, and the common line carries growth that repeating old numbers would miss.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import monday_week

#: Weeks that the common line is drawn through.
TREND_WEEKS = 8
#: How much a week counts towards a market's share, against the week after it.
KEEP = 0.85


def weekly_leads(leads: DataFrame, matched: DataFrame) -> DataFrame:
    """Leads created per market and Monday week: market, week, leads. `matched` has id and market."""
    rows = leads.select("id", monday_week("created_date").alias("week")).join(matched.select("id", "market"), "id")
    return rows.where("market is not null").groupBy("market", "week").agg(F.count(F.lit(1)).alias("leads"))


def forecasts(weekly: DataFrame, markets: DataFrame, mondays: list[dt.date], ahead: int = 4) -> DataFrame:
    """For each market and each of `mondays`: leads expected in that week and the next ones, from earlier weeks alone.

    Returns origin (the Monday), submarket_c, week and forecast, which is 0 for a market without leads so far.
    """
    origins = F.array(*[F.lit(d.isoformat()).cast("date") for d in mondays])
    past = weekly.select("*", F.explode(F.filter(origins, lambda d: d > F.col("week"))).alias("origin"))
    past = past.withColumn("age", F.date_diff("origin", "week") / 7)
    levels = past.groupBy("origin", "market").agg(F.sum(F.col("leads") * F.pow(F.lit(KEEP), "age")).alias("level"))
    totals = past.groupBy("origin", "age").agg(F.sum("leads").cast("double").alias("n"))
    lately = F.col("age") <= TREND_WEEKS
    x, n = F.when(lately, -F.col("age")), F.when(lately, F.col("n"))
    line = totals.groupBy("origin").agg(
        F.coalesce(F.regr_slope(n, x), F.lit(0.0)).alias("slope"), F.coalesce(F.regr_intercept(n, x), F.avg(n), F.lit(0.0)).alias("base"),
        F.sum(F.col("n") * F.pow(F.lit(KEEP), "age")).alias("level_of_all"))
    rows = markets.select("submarket_c", F.explode(origins).alias("origin")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(ahead - 1))).alias("step"))
    rows = rows.join(levels.withColumnRenamed("market", "submarket_c"), ["origin", "submarket_c"], "left").join(line, "origin", "left")
    expected = F.greatest(F.col("base") + F.col("slope") * F.col("step"), F.lit(0.0)) * F.col("level") / F.col("level_of_all")
    return rows.select("origin", "submarket_c", F.date_add("origin", F.col("step") * 7).alias("week"),
                       F.coalesce(expected, F.lit(0.0)).alias("forecast"))


def forecast_errors(weekly: DataFrame, markets: DataFrame, mondays: list[dt.date], ahead: int = 4) -> DataFrame:
    """Squared errors of past forecasts, summed over all markets and weeks, beside those of repeating the last week.

    A row per Monday of `mondays`; the `ahead` weeks from it on must be over.
    """
    came = weekly.select(F.col("market").alias("submarket_c"), "week", "leads")
    last = came.select("submarket_c", F.date_add("week", 7).alias("origin"), F.col("leads").alias("repeated"))
    rows = forecasts(weekly, markets, mondays, ahead).join(came, ["submarket_c", "week"], "left").join(
        last, ["submarket_c", "origin"], "left").fillna(0, ["leads", "repeated"])
    return rows.groupBy("origin").agg(F.sum(F.pow(F.col("forecast") - F.col("leads"), 2)).alias("error"),
                                      F.sum(F.pow(F.col("repeated") - F.col("leads"), 2)).alias("error_of_repeating"))
