"""Attribution, rep productivity and market figures on made-up rows, each answer worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesops.operators import attribution, market, rollups
from salesops.operators.joins import inner_lookup
from tests.test_boundary_cases import _lead, _leads, _task, _tasks, _values

D, T = dt.date, dt.datetime


def _contact(task_id, who, owner, at, reached=True):
    return _task(task_id, who_id=who, owner_id=owner, activity_timestamp=at, contact_flag=reached)


@pytest.fixture
def touched(spark):
    """A lead delivered on 10 February with contacts on both sides of it, one delivered without any before, one open."""
    leads = _leads(spark, _lead(id="L1", first_delivery_date_c=D(2021, 2, 10)),
                   _lead(id="L2", first_delivery_date_c=D(2021, 2, 1)), _lead(id="L3"))
    tasks = _tasks(
        spark, _contact("T0", "L1", "X", T(2021, 2, 1), reached=False), _contact("T2", "L1", "B", T(2021, 2, 2, 9)),
        _contact("T1", "L1", "A", T(2021, 2, 2, 9)), _contact("T3", "L1", "A", T(2021, 2, 10, 23, 59)),
        _contact("T4", "L1", None, T(2021, 2, 10, 23, 59)), _contact("T5", "L1", "C", T(2021, 2, 11)),
        _contact("T6", "L2", "C", T(2021, 2, 2)), _contact("T7", "L3", "A", T(2021, 2, 2)), _contact("T8", "L1", "A", None))
    return tasks, leads


def test_first_and_last_touch(touched):
    first = _values(attribution.first_touch(*touched), "id", "owner_id", "first_touch_at")
    assert sorted(first) == [("L1", "A", T(2021, 2, 2, 9)), ("L2", "C", T(2021, 2, 2))]
    last = _values(attribution.last_touch(*touched), "id", "owner_id", "last_touch_at")
    assert last == [("L1", None, T(2021, 2, 10, 23, 59))]


def test_linear_touch_shares_one_credit_per_lead(touched):
    got = {r.owner_id: (r.credit, r.leads) for r in attribution.linear_touch(*touched).collect()}
    assert got == {"A": (0.5, 1), "B": (0.25, 1), None: (0.25, 1)}


def test_sessions_break_after_more_than_thirty_minutes(spark):
    day = T(2021, 2, 1)
    minutes = {"A": [0, 0, 30, 61, 1439], "B": [10]}
    rows = [_contact(f"{o}{n}", "L1", o, day + dt.timedelta(minutes=m)) for o, all_ in minutes.items() for n, m in enumerate(all_)]
    rows += [_contact("N1", "L1", None, day), _contact("N2", "L1", "A", None)]
    got = _values(rollups.call_sessions(_tasks(spark, *rows), slices=3), "owner_id", "session_start", "session_end", "tasks")
    assert sorted(got) == [
        ("A", day, day + dt.timedelta(minutes=30), 3), ("A", T(2021, 2, 1, 1, 1), T(2021, 2, 1, 1, 1), 1),
        ("A", T(2021, 2, 1, 23, 59), T(2021, 2, 1, 23, 59), 1), ("B", T(2021, 2, 1, 0, 10), T(2021, 2, 1, 0, 10), 1)]


def test_rolling_contacts_count_calendar_days(spark):
    days = [(1, True), (1, True), (1, False), (7, True), (8, False), (14, None)]
    rows = [_contact(f"T{n}", "L1", "A", T(2021, 2, day, 23), reached) for n, (day, reached) in enumerate(days)]
    got = _values(rollups.rolling_contacts(_tasks(spark, *rows)), "day", "contacts_day", "contacts_7d")
    assert sorted(got) == [(D(2021, 2, 1), 2, 2), (D(2021, 2, 7), 1, 3), (D(2021, 2, 8), 0, 1), (D(2021, 2, 14), 0, 0)]


def test_leaderboard_breaks_ties_by_rep_and_counts_months_apart(spark):
    rows = [_contact(f"{o}{n}", "L1", o, T(2021, 2, 1)) for o, k in (("B", 2), ("A", 2), ("C", 3), ("D", 1)) for n in range(k)]
    rows += [_contact("M", "L1", "D", T(2021, 3, 1)), _contact("N", "L1", None, T(2021, 3, 1))]
    got = _values(rollups.contact_leaderboard(_tasks(spark, *rows), top=3), "month", "rank", "owner_id", "contacts")
    assert sorted(got) == [(D(2021, 2, 1), 1, "C", 3), (D(2021, 2, 1), 2, "A", 2), (D(2021, 2, 1), 3, "B", 2), (D(2021, 3, 1), 1, "D", 1)]


def test_week_over_week_compares_with_the_week_seven_days_earlier(spark):
    created = [("M", 1, True), ("M", 7, False), ("M", 8, True), ("M", 22, False), ("m", 8, False), (None, 1, True)]
    leads = _leads(spark, *(_lead(id=f"L{n}", submarket_c=m, created_date=T(2021, 2, day, 23),
                                  first_delivery_date_c=D(2021, 3, 1) if done else None) for n, (m, day, done) in enumerate(created)))
    got = _values(market.week_over_week(leads), "submarket_c", "created_week", "leads", "delivered", "leads_prev",
                  "delivered_prev", "leads_change", "delivered_change")
    assert sorted(got) == [("M", D(2021, 2, 1), 2, 1, 0, 0, 2, 1), ("M", D(2021, 2, 8), 1, 1, 2, 1, -1, 0),
                           ("M", D(2021, 2, 22), 1, 0, 0, 0, 1, 0), ("m", D(2021, 2, 8), 1, 0, 0, 0, 1, 0)]


def test_lift_needs_both_arms(spark):
    arms = [("M", "Treatment", True), ("M", "Treatment", False), ("M", "Control", False), ("N", "Treatment", True),
            ("O", "treatment", True), ("O", None, True), (None, "Control", True)]
    leads = _leads(spark, *(_lead(id=f"L{n}", submarket_c=m, holdout_group=arm, first_delivery_date_c=D(2021, 3, 1) if done else None)
                            for n, (m, arm, done) in enumerate(arms)))
    got = _values(market.holdout_lift(leads), "submarket_c", "treatment_leads", "control_leads", "treatment_fd_rate",
                  "control_fd_rate", "lift")
    assert sorted(got) == [("M", 2, 1, 0.5, 0.0, 0.5), ("N", 1, 0, 1.0, None, None)]


def test_one_lead_with_most_tasks_is_split(spark):
    """Without broadcasts, the tasks of a lead that holds most of them are joined by several tasks of the job."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = spark.range(0, 200_000, numPartitions=8).select(
            F.sha2(F.col("id").cast("string"), 256).alias("task_id"),
            F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("who_id"))
        leads = spark.range(200_000).select(F.col("id").cast("string").alias("id")).union(spark.createDataFrame([("hot",)], "id string"))
        joined = inner_lookup(tasks, leads, "who_id", "id").groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("who_id") == "hot").alias("hot"), F.max("task_id"))
        hot = [r.hot for r in joined.collect() if r.hot]
        assert sum(hot) == 133_333 and len(hot) > 3 and max(hot) < 60_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
