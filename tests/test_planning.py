"""Forecasts, lead assignment, call rules and the rescoring queue."""

import datetime as dt
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from salesops.operators import assignment, compliance, forecast, matching
from salesops.plans import common, funnel, ingest, leads, propensity
from salesops.sources.schemas import MARKETS
from tests.test_boundary_cases import _lead, _leads, _task, _tasks, _values

D, T = dt.date, dt.datetime


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    markets = common.markets(spark, sf001)
    weekly = forecast.weekly_leads(common.leads(spark, sf001), leads.lead_market_match(spark, sf001))
    mondays = [D(2021, 1, 11) + dt.timedelta(weeks=k) for k in range(8)]
    errors = forecast.forecast_errors(weekly, markets, mondays).collect()
    assert len(errors) == 8 and sum(r.error for r in errors) < 0.8 * sum(r.error_of_repeating for r in errors)


def test_forecast_has_every_market_and_no_later_lead(spark, sf001):
    markets = common.markets(spark, sf001)
    weekly = forecast.weekly_leads(common.leads(spark, sf001), leads.lead_market_match(spark, sf001))
    rows = set(map(tuple, leads.market_weekly_forecast(spark, sf001, "2021-02-03").collect()))
    known = forecast.forecasts(weekly.where("week < date '2021-02-01'"), markets, [D(2021, 2, 1)]).drop("origin").collect()
    assert {(r[0], r[1]) for r in rows} == {(r[0], r[1]) for r in known} and len(rows) == 4 * markets.count()
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(sorted(rows), sorted(map(tuple, known)), strict=True))
    assert all(f >= 0 for _, _, f in rows) and any(f > 0 for _, _, f in rows)
    assert {r.forecast for r in forecast.forecasts(weekly.where("false"), markets, [D(2021, 2, 1)]).collect()} == {0.0}


def test_shares_are_the_best_possible():
    draw = np.random.default_rng(5)
    for _ in range(20):
        value = draw.integers(0, 20, (3, 4)) / 20
        supply = np.array([2, 1, 3])
        shares = assignment.best_shares(supply, 2, value)
        assert (shares.sum(axis=1) == supply).all() and (shares.sum(axis=0) <= 2).all()
        of = np.repeat(range(3), supply)
        best = max(value[of, [slot // 2 for slot in slots]].sum() for slots in permutations(range(8), 6))
        assert np.isclose((shares * value).sum(), best)


def test_expired_leads_go_evenly_to_active_reps(spark, sf001):
    got = leads.lead_rep_assignment(spark, sf001).collect()
    expiry = funnel.ownership_expiry(spark, sf001).withColumnRenamed("ownership_expiration_date", "until")
    open_ = common.leads(spark, sf001).where("first_delivery_date_c is null").select("id")
    due = {r.id for r in expiry.join(open_, "id").where("until <= date '2021-03-31'").collect()}
    reps = {r.user_id for r in common.personnel(spark, sf001).where("is_active and title = 'Sales Representative'").collect()}
    assert len(got) == len(due) and {r.id for r in got} == due and {r.rep_id for r in got} <= reps
    assert max(Counter(r.rep_id for r in got).values()) <= -(-len(due) // len(reps))
    assert all(0 <= r.chance <= 1 for r in got)


def test_rules_for_dials(spark):
    """Made-up dials around a wish not to be called and around the start and end of a day in Toronto, before and after the clock change."""
    markets = spark.createDataFrame([("London, ON", "ON", "CA", "America/Toronto", None, None)], MARKETS)
    leads_ = _leads(spark, _lead(id="A", submarket_c="london"), _lead(id="B", submarket_c="?"))
    asked = T(2021, 3, 10, 15)

    def dial(name, who, at, **kw):
        return _task(name, **{"who_id": who, "activity_timestamp": at, "call_attempt_flag": True, **kw})

    tasks = _tasks(
        spark, dial("asked", "A", asked, call_disposition="Do Not Call"), dial("same", "A", asked), dial("after", "A", asked + dt.timedelta(seconds=1)),
        dial("inbound", "A", T(2021, 3, 11, 15), subject="Inbound Call"), dial("mail", "A", T(2021, 3, 11, 15), call_attempt_flag=None),
        dial("early", "A", T(2021, 3, 1, 12, 59, 59)), dial("eight", "A", T(2021, 3, 1, 13)), dial("nine", "A", T(2021, 3, 2, 2)),
        dial("summer", "A", T(2021, 3, 20, 12)), dial("nowhere", "B", T(2021, 3, 1, 3)), dial("stranger", "X", T(2021, 3, 1, 3)))
    got = compliance.call_rule_breaks(tasks, leads_, matching.match_markets(leads_, markets), markets)
    assert sorted(_values(got, "task_id", "rule", "local_time")) == [
        ("after", "do_not_call", T(2021, 3, 10, 10, 0, 1)), ("early", "night", T(2021, 3, 1, 7, 59, 59)),
        ("nine", "night", T(2021, 3, 1, 21)), ("summer", "do_not_call", T(2021, 3, 20, 8))]


def test_rescoring_ranks_by_the_size_of_the_change(spark, sf001):
    rows = sorted(propensity.lead_rescore_queue(spark, sf001).collect(), key=lambda r: r.queue_rank)
    assert [r.queue_rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-abs(r.change), r.id))
    wanted = common.leads(spark, sf001).where("created_date < timestamp_ntz '2021-03-31 00:00:00' and "
                                              "(first_delivery_date_c is null or first_delivery_date_c > date '2021-03-31')")
    assert {r.id for r in rows} == {r.id for r in wanted.collect()}
    assert all(0 <= r.score <= 1 and 0 <= r.score_before <= 1 for r in rows)


def test_later_data_do_not_change_predictions(spark, sf001):
    """Whatever is dated after the day of the prediction is removed; the predicted deliveries stay the same."""
    from salesops.operators.propensity import market_calibration
    from salesops.plans.propensity import TASK_COLUMNS

    people, tasks = common.leads(spark, sf001), common.tasks(spark, sf001, TASK_COLUMNS)
    day = F.lit("2021-02-14").cast("date")
    dated = ["application_date_c", "criminal_bgc_start_date_time_c", "criminal_bgc_passed_date_time_c", "orientation_date_c",
             "activation_date_c", "first_delivery_date_c"]
    known = people.where(F.to_date("created_date") <= day).withColumns({c: F.when(F.to_date(c) <= day, F.col(c)) for c in dated})
    a = {r.submarket_c: r for r in market_calibration(people, tasks).collect()}
    b = {r.submarket_c: r for r in market_calibration(known, tasks.where(F.to_date("activity_timestamp") <= day)).collect()}
    assert a.keys() == b.keys() and sum(r.delivered for r in a.values()) > 0 == sum(r.delivered for r in b.values())
    assert all(abs(a[k].predicted - b[k].predicted) < 1e-6 and a[k].leads == b[k].leads for k in a)


def test_written_tables_hold_every_row(spark, odd, tmp_path):
    ingest.write_task_enrichment(spark, odd, str(tmp_path / "tasks"))
    written = spark.read.parquet(str(tmp_path / "tasks"))
    assert written.count() == ingest.task_enrichment(spark, odd).count() and "activity_month" in written.columns
    leads.write_lead_history(spark, odd, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == leads.lead_history(spark, odd).count()
