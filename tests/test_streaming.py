"""Streaming jobs: the final table after a stop and restart, with input arriving out of order in
several files and replayed rows arriving in later batches, equals the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesops.functions.dates import ts_literal
from salesops.plans import common, quality
from salesops.sources import SchemaError
from salesops.streaming import alerts
from salesops.streaming import leads as lead_stream
from salesops.streaming import tasks as task_stream
from salesops.streaming.common import BATCH, compact_log, latest_base, read_log
from tests.compare import assert_same_frames
from tests.test_boundary_cases import _lead, _leads, _task, _tasks


def _chunks(df, key, parts=3):
    bucket = F.abs(F.xxhash64(key)) % parts
    return [df.where(bucket == i) for i in range(parts)]


def _last_batch(spark, folder, schema):
    return read_log(spark, folder, schema).agg(F.max(BATCH)).first()[0]


def _drop(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="stream-test-")


@pytest.fixture()
def task_arrivals(spark, sf001, workdir):
    """Task files that arrive in two runs: chunks b and a, then c together with replays of a."""
    raw = common.raw_tasks(spark, sf001)
    a, b, c = _chunks(raw, "task_id")
    landing = os.path.join(workdir, "landing")

    def first():
        _drop(b, landing, "b")
        _drop(a, landing, "a")

    def second():
        _drop(c.unionByName(a.limit(50)), landing, "c")

    return landing, first, second, raw


def test_daily_activity_restart(spark, workdir, task_arrivals):
    landing, first, second, raw = task_arrivals
    result, ck = os.path.join(workdir, "result"), os.path.join(workdir, "ck")
    first()
    task_stream.run_to_end(task_stream.start_daily_activity(spark, landing, result, ck, max_files_per_trigger=1))
    upto = _last_batch(spark, result, task_stream.DAILY_SCHEMA)
    before = task_stream.read_daily_activity(spark, result)
    compact_log(spark, result, task_stream.DAILY_SCHEMA, task_stream.DAILY_KEYS, upto)
    assert latest_base(spark, result) == upto
    assert_same_frames(task_stream.read_daily_activity(spark, result), before, ["owner_id", "activity_day"])
    second()
    task_stream.run_to_end(task_stream.start_daily_activity(spark, landing, result, ck, max_files_per_trigger=1))
    got = task_stream.read_daily_activity(spark, result)
    assert_same_frames(got, task_stream.daily_activity(raw), ["owner_id", "activity_day"])


def test_hourly_contacts_restart(spark, workdir, task_arrivals):
    landing, first, second, raw = task_arrivals
    result, late, ck = (os.path.join(workdir, n) for n in ("result", "late", "ck"))
    for arrive in (first, second):
        arrive()
        for q in task_stream.start_hourly_contacts(spark, landing, result, late, ck, max_files_per_trigger=1):
            task_stream.run_to_end(q)
    got = task_stream.read_hourly_contacts(spark, result)
    assert_same_frames(got, task_stream.hourly_contacts(raw), ["owner_id", "window_start"])
    late_rows = spark.read.parquet(late)
    assert late_rows.count() == late_rows.select("task_id").distinct().count()
    assert late_rows.count() == task_stream.late_tasks(raw).count()


def test_lead_merge_restart(spark, sf001, workdir):
    snapshot = common.leads(spark, sf001)
    changes = common.lead_changes(spark, sf001)
    a, b, c = _chunks(changes, "change_id")
    landing = os.path.join(workdir, "landing")
    log, rejected, ck = (os.path.join(workdir, n) for n in ("leads", "rejected", "ck"))

    def run():
        for q in lead_stream.start_lead_change_merge(spark, snapshot, landing, log, rejected, ck,
                                                     max_files_per_trigger=1):
            lead_stream.run_to_end(q)

    _drop(c, landing, "c")
    _drop(b, landing, "b")
    run()
    lead_stream.compact_leads(spark, snapshot, log, _last_batch(spark, log, lead_stream.LEADS))
    _drop(a.unionByName(c.limit(40)), landing, "a")
    run()
    got = lead_stream.read_leads(spark, snapshot, log)
    want = quality.lead_changes_apply(spark, sf001, cutoff=None)
    assert_same_frames(got, want, ["id"])
    side = spark.read.parquet(rejected)
    assert set(r.status for r in side.select("status").distinct().collect()) <= {"void", "unknown_lead"}


def test_stream_rejects_missing_column(spark, sf001, workdir):
    landing = os.path.join(workdir, "landing")
    common.raw_tasks(spark, sf001).drop("loaded_at").write.parquet(landing)
    with pytest.raises(SchemaError):
        task_stream.start_daily_activity(spark, landing, os.path.join(workdir, "r"), os.path.join(workdir, "ck"))


def test_closed_hours_emitted_once_with_final_counts(spark, sf001, workdir):
    """Tasks arrive in load-time order in four files over two runs, with the hourly log
    compacted between them; each hour is emitted once it is closed, with its final counts."""
    raw = common.raw_tasks(spark, sf001)
    secs = F.unix_timestamp(F.col("loaded_at").cast("timestamp"))
    cuts = raw.select(F.percentile_approx(secs, [0.25, 0.5, 0.75])).first()[0]
    landing = os.path.join(workdir, "landing")
    bounds = [None, *cuts, None]
    result, late, ck = (os.path.join(workdir, n) for n in ("result", "late", "ck"))
    for i in range(4):
        part = raw
        if bounds[i] is not None:
            part = part.where(secs > bounds[i])
        if bounds[i + 1] is not None:
            upper = secs <= bounds[i + 1]
            part = part.where(F.col("loaded_at").isNull() | upper if i == 0 else upper)
        _drop(part, landing, f"part{i}")
        if i in (1, 3):
            for q in task_stream.start_hourly_contacts(spark, landing, result, late, ck, max_files_per_trigger=1):
                task_stream.run_to_end(q)
        if i == 1:
            # Halfway, fold the hourly log so the closing step reads a compacted base.
            compact_log(spark, result, task_stream.HOURLY_SCHEMA, task_stream.HOURLY_KEYS,
                        _last_batch(spark, result, task_stream.HOURLY_SCHEMA))
    closed = task_stream.read_closed_hours(spark, result)
    keys = ["owner_id", "window_start"]
    assert closed.count() == closed.select(*keys).distinct().count() > 0
    final = task_stream.read_hourly_contacts(spark, result)
    emitted = closed.drop(BATCH)
    marks = emitted.select(F.col("owner_id").alias("_o"), F.col("window_start").alias("_w"))
    same_key = F.col("owner_id").eqNullSafe(F.col("_o")) & (F.col("window_start") == F.col("_w"))
    assert_same_frames(emitted, final.join(marks, same_key, "left_semi"), keys)
    clock = raw.agg(F.max("loaded_at")).first()[0]
    due = final.where(F.col("window_start") + F.expr("INTERVAL 49 HOURS") <= ts_literal(clock))
    assert due.count() == closed.count()


def _hour_task(name, at, loaded, reached=True, **kw):
    return _task(name, owner_id="U", activity_timestamp=at, loaded_at=loaded, contact_flag=reached, **kw)


def test_changed_hours_are_emitted_again_and_late_tasks_move_the_clock(spark, workdir):
    """Four made-up loads, each read by a run of its own: an hour, a late task that closes it, a task that changes it, a replay."""
    hour, day = dt.datetime(2021, 2, 1, 9), dt.timedelta(days=1)
    loads = [
        [_hour_task("a", hour, hour + day)],
        [_hour_task("late", hour - 9 * day, hour + 3 * day)],
        [_hour_task("b", hour, hour + day, None)],
        [_hour_task("b", hour, hour + day, None)],
    ]
    landing, result, late, ck = (os.path.join(workdir, n) for n in ("landing", "result", "late", "ck"))
    seen = []
    for n, rows in enumerate(loads):
        _drop(_tasks(spark, *rows), landing, f"load{n}")
        for q in task_stream.start_hourly_contacts(spark, landing, result, late, ck):
            task_stream.run_to_end(q)
        seen.append(sorted((r.window_start, r.tasks, r.contacts) for r in task_stream.read_closed_hours(spark, result).collect()))
    assert seen == [[], [(hour, 1, 1)], [(hour, 1, 1), (hour, 2, 1)], [(hour, 1, 1), (hour, 2, 1)]]
    assert [tuple(r) for r in task_stream.read_hourly_contacts(spark, result).collect()] == [("U", hour, 2, 1)]


def test_alerts_are_raised_once_and_withdrawn(spark, workdir):
    """Made-up leads and tasks in four loads, each read by a run of its own, with a contact that is known too late."""
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    start = dt.datetime(2021, 2, 1, 9)

    def contact(name, lead, at, loaded, reached=True):
        return _task(name, who_id=lead, activity_timestamp=at, loaded_at=loaded, contact_flag=reached)

    loads = [
        ([("A", start), ("B", start), ("C", start + 5 * day)], [contact("1", "B", start + day, start + day)]),
        ([("D", start)], [contact("2", "A", start + day + hour, start + day + hour), contact("3", "E", start - hour, start)]),
        ([("E", start)], [contact("4", "A", start + hour, start + 2 * day), contact("5", "D", None, start + 2 * day)]),
        ([("A", start)], [contact("4", "A", start + hour, start + 2 * day), contact("6", "D", start + hour, start + 2 * day, False)]),
    ]
    leads, tasks, result, ck = (os.path.join(workdir, n) for n in ("leads", "tasks", "result", "ck"))
    events = []
    for n, (new, made) in enumerate(loads):
        _drop(_leads(spark, *[_lead(id=i, owner_id="u", created_date=at) for i, at in new]), leads, f"load{n}")
        _drop(_tasks(spark, *made), tasks, f"load{n}")
        task_stream.run_to_end(alerts.start_alerts(spark, leads, tasks, result, ck))
        events.append(sorted((r.id, r.raised) for r in alerts.read_events(spark, result).collect()))
    assert events == [[("A", True)], [("A", True), ("D", True)]] + [[("A", False), ("A", True), ("D", True)]] * 2
    alerts.end_alerts(spark, result)
    assert sorted(r.id for r in alerts.read_alerts(spark, result).collect()) == ["C", "D"]


def test_alerts_in_many_batches_equal_one_pass(spark, sf0001, workdir):
    leads, tasks, result, ck = (os.path.join(workdir, n) for n in ("leads", "tasks", "result", "ck"))
    for n, (a, b) in enumerate(zip(_chunks(common.leads(spark, sf0001), "id"), _chunks(common.raw_tasks(spark, sf0001), "task_id")[::-1], strict=True)):
        _drop(a, leads, f"load{n}")
        _drop(b, tasks, f"load{n}")
        task_stream.run_to_end(alerts.start_alerts(spark, leads, tasks, result, ck, max_files_per_trigger=1))
    alerts.end_alerts(spark, result)
    assert_same_frames(alerts.read_alerts(spark, result), alerts.unreached_lead_alerts(spark, sf0001), ["id"])
    raised = alerts.read_events(spark, result).where("raised")
    assert raised.count() == raised.select("id").distinct().count()
