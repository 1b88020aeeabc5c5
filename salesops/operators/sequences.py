"""Runs of call outcomes that many delivered leads have in common."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import utc_date
from salesops.operators.ordered import number_within
from salesops.session import checkpoint_root


def lead_outcomes(tasks: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead's call outcomes, numbered in order of time: id, delivered, place (from 1), outcome.

    Outcomes on or after the day of the lead's first delivery don't count, nor do blank ones.
    """
    told = tasks.where(F.col("activity_timestamp").isNotNull() & F.col("call_disposition").rlike(r"\S"))
    day = F.col("first_delivery_date_c")
    rows = told.join(leads.select(F.col("id"), day), F.col("who_id") == F.col("id")).where(
        day.isNull() | (utc_date("activity_timestamp") < day))
    rows = rows.select("id", day.isNotNull().alias("delivered"), "activity_timestamp", "task_id", F.col("call_disposition").alias("outcome"))
    return number_within(rows, ["id"], ["activity_timestamp", "task_id"], "place").select("id", "delivered", "place", "outcome")


def common_runs(outcomes: DataFrame, share: float = 0.01, least: int = 2) -> DataFrame:
    """Runs of two or more outcomes found in at least `share` of the delivered leads, and in `least` of them.

    Runs grow by one outcome at a time. A run can only be common if the run without its last outcome
    and the one without its first are, so only places where both are common are looked at again; the
    work shrinks with each length and ends by itself. Places of a lead meet by (lead, place), so a lead
    with very many calls is spread over all tasks.
    """
    checkpoint_root(outcomes.sparkSession)
    outcomes = outcomes.checkpoint(eager=True)
    sizes = outcomes.select("id", "delivered").distinct().agg(F.count_if("delivered"), F.count_if(~F.col("delivered"))).first()
    wanted = max(least, math.ceil(share * sizes[0] - 1e-9))
    runs = outcomes.select("id", "delivered", "place", F.array("outcome").alias("outcomes"))
    found = None
    while True:
        after = runs.select("id", (F.col("place") - 1).alias("place"), F.element_at("outcomes", -1).alias("next"))
        longer = runs.join(after, ["id", "place"]).select(
            "id", "delivered", "place", F.concat("outcomes", F.array("next")).alias("outcomes"))
        counts = longer.select("id", "delivered", "outcomes").distinct().groupBy("outcomes").agg(
            F.count_if("delivered").alias("delivered"), F.count_if(~F.col("delivered")).alias("open"))
        common = counts.where(F.col("delivered") >= wanted).checkpoint(eager=True)
        found = common if found is None else found.union(common)
        if common.isEmpty():
            break
        runs = longer.join(common.select("outcomes"), "outcomes", "left_semi").checkpoint(eager=True)

    def of_all(kind: str, size: int):
        return (F.col(kind) / F.nullif(F.lit(size), F.lit(0))).alias(f"{kind}_share")

    return found.select("outcomes", "delivered", "open", of_all("delivered", sizes[0]), of_all("open", sizes[1]))
