"""Handing leads to reps so that as many as possible are likely to be reached.

How likely a rep reaches a lead depends on the lead's market alone. So leads are counted per market, the best
number of leads for each market and rep is worked out on that small table, and the leads are then
dealt out by it, whatever their number.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.functions.dates import date_literal, ts_literal
from salesops.operators.funnel import ownership_expiry
from salesops.operators.ordered import number_within


def best_shares(supply: np.ndarray, room: int, value: np.ndarray) -> np.ndarray:
    """How many leads of each market each rep gets, so that their total value is the largest possible.

    `value` has a row per market and a column per rep; a rep takes `room` leads at most, which is room for all.
    Leads are added along the cheapest path: to a rep with room, or to a full one that passes leads of another market
    on to a third rep. Every step moves as many leads as the path allows, so their
    number doesn't matter.
    """
    flow = np.zeros(value.shape, np.int64)
    free, reps = np.full(value.shape[1], room, np.int64), np.arange(value.shape[1])
    for market in range(len(supply)):
        left = int(supply[market])
        while left:
            cost, via, source = -value[market], np.full(len(reps), market), np.zeros(len(supply), int)
            while True:
                passed = np.where(flow > 0, cost + value, np.inf)
                giver = passed.argmin(axis=1)
                offers = passed.min(axis=1)[:, None] - value
                best = offers.argmin(axis=0)
                better = offers[best, reps] < cost - 1e-12
                if not better.any():
                    break
                cost = np.where(better, offers[best, reps], cost)
                via = np.where(better, best, via)
                source[best[better]] = giver[best[better]]
            rep = int(np.where(free > 0, cost, np.inf).argmin())
            moves, at = [], rep
            while via[at] != market:
                moves.append((via[at], source[via[at]], at))
                at = source[via[at]]
            n = min(left, int(free[rep]), *(int(flow[m, giver]) for m, giver, _ in moves))
            for m, giver, taker in moves:
                flow[m, giver] -= n
                flow[m, taker] += n
            flow[market, at] += n
            free[rep] -= n
            left -= n
    return flow


def assign_leads(leads: DataFrame, tasks: DataFrame, personnel: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each undelivered lead whose rep hold has expired by `as_of`, with the active rep that it goes to and the chance of a contact.

    The chance is the share of the rep's dials in the lead's market that reached someone, drawn towards the share
    of all reps where dials are few. No rep gets more leads than the others by more than rounding. Only numbers per market and
    rep reach the driver. Without active reps no lead is handed out.
    """
    spark = leads.sparkSession
    reps = personnel.where("is_active and title = 'Sales Representative'").select(F.col("user_id").alias("owner_id"))
    due = ownership_expiry(leads).where(
        (F.col("ownership_expiration_date") <= date_literal(as_of)) & F.col("first_delivery_date_c").isNull()).select("id", "submarket_c")
    dials = (tasks.where(F.col("call_attempt_flag") & (F.col("activity_timestamp") <= ts_literal(as_of)))
             .join(reps, "owner_id", "left_semi").join(leads.select(F.col("id").alias("who_id"), "submarket_c"), "who_id")
             .groupBy("owner_id", "submarket_c").agg(F.count(F.lit(1)).alias("n"), F.count_if("contact_flag").alias("c"))).collect()
    names = sorted(r.owner_id for r in reps.collect())
    waiting = sorted(due.groupBy("submarket_c").count().collect(), key=lambda r: (r.submarket_c is None, r.submarket_c))
    schema = "market string, first long, last long, rep_id string, chance double"
    parts = []
    if names and waiting:
        usual = sum(r.c for r in dials) / max(1, sum(r.n for r in dials))
        chance = np.full((len(waiting), len(names)), usual)
        row, column = {r.submarket_c: k for k, r in enumerate(waiting)}, {name: k for k, name in enumerate(names)}
        for r in dials:
            if r.submarket_c in row:
                chance[row[r.submarket_c], column[r.owner_id]] = (r.c + usual) / (r.n + 1)
        supply = np.array([r["count"] for r in waiting])
        shares = best_shares(supply, -(-int(supply.sum()) // len(names)), chance)
        ends = shares.cumsum(axis=1)
        parts = [(waiting[m].submarket_c, int(ends[m, r] - shares[m, r] + 1), int(ends[m, r]), names[r], float(chance[m, r]))
                 for m, r in zip(*np.nonzero(shares), strict=True)]
    dealt = spark.createDataFrame(parts, schema)
    placed = number_within(due, ["submarket_c"], ["id"], "place")
    own = F.col("submarket_c").eqNullSafe(F.col("market")) & F.col("place").between(F.col("first"), F.col("last"))
    return placed.join(dealt, own).select("id", "rep_id", "chance")
