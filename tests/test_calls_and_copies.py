"""Disagreeing copies, overlapping calls, outcome runs, lift ranges and team reach, on made-up rows and against plain Python."""

import datetime as dt
import logging
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesops.operators import ingest, market, overlaps, reach, sequences
from salesops.plans import activity, common
from salesops.plans import ingest as ingest_plans
from salesops.plans import reach as reach_plans
from salesops.sources import load
from salesops.sources.schemas import TASKS
from tests.test_boundary_cases import _lead, _leads, _task, _tasks, _values

D, T = dt.date, dt.datetime


def settled(rows):
    """The value that most distinct rows have, column by column."""
    by_task = defaultdict(set)
    for r in rows:
        by_task[r.task_id].add(tuple(r))
    out = set()
    for versions in by_task.values():
        row = []
        for k in range(len(TASKS)):
            votes = Counter(v[k] for v in versions if v[k] is not None)
            latest = {x: max(v[-1] or T.min for v in versions if v[k] == x) for x in votes}
            best = [x for x in votes if (votes[x], latest[x]) == max((votes[y], latest[y]) for y in votes)]
            row.append(min(best, key=lambda x: x.encode() if isinstance(x, str) else x) if best else None)
        out.add(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_settle_as_in_plain_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = ingest_plans.task_copy_resolution(spark, data).collect()
    assert len(got) == len({r.task_id for r in got})
    assert set(map(tuple, got)) == settled(load(spark, data, "task_exports").collect())


def test_votes_ties_and_resent_rows(spark):
    at = [T(2021, 2, 1, 9), T(2021, 2, 1, 10), None]
    rows = [_task("A", owner_id="u1", call_minutes=2.0, contact_flag=True, loaded_at=at[0]),
            _task("A", owner_id="u2", call_minutes=1.0, contact_flag=False, loaded_at=at[1]),
            _task("A", owner_id="u2", call_minutes=None, contact_flag=True, description="é", loaded_at=at[2]),
            _task("B", owner_id="u9", call_minutes=3.0), _task("B", owner_id="u8", call_minutes=3.0)]
    once = ingest.resolve_copies(ingest.task_versions(_tasks(spark, *rows)), TASKS)
    want = [("A", "u2", 1.0, True, "é", at[1]), ("B", "u8", 3.0, None, None, None)]
    columns = ["task_id", "owner_id", "call_minutes", "contact_flag", "description", "loaded_at"]
    assert sorted(_values(once, *columns)) == want
    # One version sent thousands of times still has one vote.
    again = ingest.resolve_copies(ingest.task_versions(_tasks(spark, *(rows + rows[:1] * 3000)[::-1])), TASKS)
    assert sorted(_values(again, *columns)) == want


def test_rejected_values_are_logged_over_all_tasks(spark, odd, caplog):
    tasks = common.tasks(spark, odd, ["five_9_wrap_time_c", "who_id"]).collect()
    tiers = {r.id: r.lead_tier_c for r in common.leads(spark, odd).collect()}

    def valid(text):
        parts = text.split(":")
        return len(text) == 8 and len(parts) == 3 and all(len(p) == 2 and p.isdigit() for p in parts) and (
            int(parts[0]) < 24 and int(parts[1]) < 60 and int(parts[2]) < 60)

    wraps = sum(bool(r.five_9_wrap_time_c) and not valid(r.five_9_wrap_time_c) for r in tasks)
    bad = [tiers.get(r.who_id) for r in tasks]
    tiers_rejected = sum(bool(t and t.strip()) and not t.strip().isdigit() for t in bad)
    with caplog.at_level(logging.INFO, "salesops.plans.activity"):
        activity.wrap_time_total(spark, odd)
        activity.lead_tier_total(spark, odd)
    assert wraps and tiers_rejected
    assert [r.message for r in caplog.records] == [
        f"wrap times rejected as invalid: {wraps}", f"lead tiers rejected as invalid: {tiers_rejected}"]


def test_overlaps_at_the_edges(spark):
    day = T(2021, 2, 1, 9)

    def call(name, start, minutes, owner="A"):
        return _task(name, owner_id=owner, activity_timestamp=day + dt.timedelta(seconds=start), call_minutes=minutes)

    rows = [call("a", 0, 1.0), call("b", 60, 1.0), call("c", 59, 2 / 60), call("d", 300, 1.0), call("e", 300, 1.0), call("f", 300, 1.0),
            call("g", 310, 0.005), call("h", 310, float("nan")), call("i", 310, -1.0), call("j", 0, 9.0, "B"), call("k", 0, 9.0, None)]
    for slices in (1, 5):
        got = dict(_values(overlaps.overlapping_calls(_tasks(spark, *rows), slices), "task_id", "overlaps"))
        assert got == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 2, "f": 2}


def test_runs_that_delivered_leads_share(spark):
    def calls(lead, *outcomes):
        return [_task(f"{lead}{k:02}", who_id=lead, activity_timestamp=T(2021, 2, 1 + k), call_disposition=o) for k, o in enumerate(outcomes)]

    leads = _leads(spark, _lead(id="A", first_delivery_date_c=D(2021, 2, 5)), _lead(id="B", first_delivery_date_c=D(2021, 3, 5)),
                   _lead(id="C"), _lead(id="D"))
    tasks = calls("A", "x", "y", "", "z", "late") + calls("B", "w", "x", "y", "z", "late") + calls("C", "x", "y", "x", "y") + calls("E", "x", "y")
    got = sequences.common_runs(sequences.lead_outcomes(_tasks(spark, *tasks), leads))
    assert sorted(_values(got, "outcomes", "delivered", "open", "delivered_share", "open_share")) == [
        (["x", "y"], 2, 1, 1.0, 1.0), (["x", "y", "z"], 2, 0, 1.0, 0.0), (["y", "z"], 2, 0, 1.0, 0.0)]


def test_lift_range_mirrors_when_arms_swap(spark, sf001):
    leads = common.leads(spark, sf001)
    rows = {r.submarket_c: r for r in market.lift_interval(market.holdout_lift(leads)).collect()}
    swapped = {r.submarket_c: r for r in market.lift_interval(market.holdout_lift(leads, "Control", "Treatment")).collect()}
    assert rows and rows.keys() == swapped.keys()
    for name, r in rows.items():
        s = swapped[name]
        assert r.low <= r.lift <= r.high and r.high > r.low
        assert (s.low, s.lift, s.high) == pytest.approx((-r.high, -r.lift, -r.low))


def exact_reach(tasks, personnel, first, last):
    team = {r.user_id: r.team for r in personnel.collect()}
    days = defaultdict(set)
    for r in tasks.select("owner_id", "who_id", "activity_timestamp").collect():
        if r.who_id and r.activity_timestamp and team.get(r.owner_id):
            days[team[r.owner_id], r.who_id].add(r.activity_timestamp.date())
    now = Counter(t for (t, _), d in days.items() if any(first <= x <= last for x in d))
    new = Counter(t for (t, _), d in days.items() if any(first <= x <= last for x in d) and min(d) >= first)
    return {(t, n, new[t]) for t, n in now.items()}


def test_any_period_from_daily_summaries(spark, sf001, tmp_path):
    tasks, personnel = common.raw_tasks(spark, sf001), common.personnel(spark, sf001)
    path = str(tmp_path / "summaries")
    late = F.pmod(F.xxhash64("task_id"), F.lit(3)) == 0
    reach_plans.add_to_summaries(tasks.where(~late), personnel, path)
    reach_plans.add_to_summaries(tasks.where(late), personnel, path)  # tasks that arrive later, for any day
    for first, last in ((D(2021, 3, 1), D(2021, 3, 31)), (D(2020, 12, 24), D(2020, 12, 24)), (D(2020, 1, 1), D(2022, 1, 1))):
        got = set(map(tuple, reach_plans.leads_worked(spark, path, first, last).collect()))
        assert got == exact_reach(tasks, personnel, first, last)


def test_first_period_has_only_new_leads(spark):
    reps = spark.createDataFrame([("u", "T"), ("v", None)], "user_id string, team string")
    tasks = _tasks(spark, _task("1", owner_id="u", who_id="L", activity_timestamp=T(2021, 3, 2)),
                   _task("2", owner_id="v", who_id="M", activity_timestamp=T(2021, 3, 2)), _task("3", owner_id="u", activity_timestamp=T(2021, 3, 2)))
    assert reach.leads_worked(reach.daily_summaries(tasks, reps), "2021-03-01", "2021-03-31").collect() == [("T", 1, 1)]
