"""Task ingest: replays collapse, conflicts are set aside, reruns replace the output."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row

from salesops.operators import ingest
from salesops.plans.ingest import TASK_COLUMNS, ingest_tasks, task_enrichment
from salesops.sources import SchemaError, read_table
from salesops.sources.schemas import TASKS


def _task(task_id, **kw):
    base = dict.fromkeys(TASK_COLUMNS)
    base.update(task_id=task_id, subject="Call", **kw)
    return Row(**base)


@pytest.fixture()
def raw(spark):
    ts = dt.datetime(2021, 2, 3, 10, 0)
    rows = [
        _task("a", owner_id="u1", activity_timestamp=ts, call_minutes=1.5),
        _task("a", owner_id="u1", activity_timestamp=ts, call_minutes=1.5),   # exact replay
        _task("b", owner_id="u1", activity_timestamp=ts, call_minutes=2.0),
        _task("b", owner_id="u1", activity_timestamp=ts, call_minutes=2.5),   # conflict
        _task("c", owner_id=None, activity_timestamp=None),                    # nulls kept
        _task("c", owner_id=None, activity_timestamp=None),
        _task("d", owner_id=" U1 ", activity_timestamp=dt.datetime(2031, 1, 1)),  # future, untrimmed
    ]
    return spark.createDataFrame(rows, TASKS)


def test_clean_and_conflicts(raw):
    versions = ingest.task_versions(raw)
    clean = {r.task_id: r for r in ingest.clean_tasks(versions, TASK_COLUMNS).collect()}
    assert sorted(clean) == ["a", "c", "d"]
    assert clean["d"].owner_id == " U1 "
    assert clean["c"].activity_timestamp is None
    conflicts = ingest.conflicting_tasks(versions, TASK_COLUMNS).collect()
    assert sorted(r.call_minutes for r in conflicts) == [2.0, 2.5]
    counts = ingest.load_counts(versions).first().asDict()
    assert counts == {"rows_read": 7, "rows_replayed": 2, "tasks_written": 3,
                      "tasks_conflicting": 1, "rows_conflicting": 2}


def test_write_and_rerun(spark, raw):
    out = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(out, "raw")
    raw.write.parquet(src)
    first = ingest_tasks(spark, src, os.path.join(out, "clean"), os.path.join(out, "conflicts"))
    again = ingest_tasks(spark, src, os.path.join(out, "clean"), os.path.join(out, "conflicts"))
    assert first == again
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.count() == 3
    assert "activity_month" in clean.columns
    months = sorted(p for p in os.listdir(os.path.join(out, "clean")) if p.startswith("activity_month="))
    assert months == ["activity_month=2021-02-01", "activity_month=2031-01-01", "activity_month=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(os.path.join(out, "conflicts")).count() == 2


def test_missing_column_fails(spark, raw):
    out = tempfile.mkdtemp(prefix="ingest-")
    raw.drop("loaded_at").write.parquet(os.path.join(out, "raw"))
    with pytest.raises(SchemaError):
        read_table(spark, os.path.join(out, "raw"), "tasks")


def test_enrichment_keeps_every_task(spark, odd):
    df = task_enrichment(spark, odd)
    assert df.count() == df.select("task_id").distinct().count()


def test_hot_replayed_task(spark):
    """One task replayed thousands of times among many single tasks collapses to one row."""
    ts = dt.datetime(2021, 1, 5, 9, 30)
    hot = [_task("hot", owner_id="u9", activity_timestamp=ts)] * 3000
    rest = [_task(f"t{i}", owner_id=f"u{i % 7}", activity_timestamp=ts) for i in range(1500)]
    raw = spark.createDataFrame(hot + rest, TASKS).repartition(8)
    versions = ingest.task_versions(raw)
    assert ingest.clean_tasks(versions, TASK_COLUMNS).count() == 1501
    counts = ingest.load_counts(versions).first().asDict()
    assert counts["rows_read"] == 4500 and counts["rows_replayed"] == 2999
