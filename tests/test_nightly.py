"""The nightly run: reruns, other days, failures; and the shared working folder it needs."""

import datetime as dt
from types import SimpleNamespace

import pytest

from salesops import session
from salesops.config import ActivityConfig
from salesops.plans import nightly, quality
from salesops.streaming import tasks as task_stream
from tests.compare import assert_same_frames


def test_rerun_and_failed_run(spark, odd, tmp_path):
    out, day, before = str(tmp_path), dt.datetime(2021, 3, 31, 12), dt.datetime(2021, 3, 1, 12)
    counts = {r.table_name: r.rows for r in nightly.run_nightly(spark, odd, out, before).collect()}
    assert len(counts) == 10 and counts["tasks"] > 0 and counts["rejected_wrap_times"] > 0
    first = nightly.run_nightly(spark, odd, out, day).collect()
    assert nightly.run_nightly(spark, odd, out, day).collect() == first
    report = nightly.published(spark, out, "rep_activity_report", day)
    with pytest.raises(nightly.RejectedValues):
        nightly.run_nightly(spark, odd, out, day, ActivityConfig(strict=True))
    again = nightly.published(spark, out, "rep_activity_report", day)
    assert again.inputFiles() == report.inputFiles()
    assert nightly.published(spark, out, "rep_activity_report", before).count() == counts["rep_activity_report"]
    assert_same_frames(nightly.published(spark, out, "leads"), quality.lead_changes_apply(spark, odd, day), ["id"])
    with pytest.raises(FileNotFoundError):
        nightly.published(spark, out, "leads", dt.datetime(2020, 1, 1))


def test_a_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(get=lambda *_: None)
    spark = SimpleNamespace(conf=unset, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="yarn"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(spark)


def test_weeks_are_sums_of_days(spark, sf0001):
    weeks = {(r.owner_id, r.activity_week): (r.tasks, r.contacts) for r in task_stream.rep_weekly_activity_stream(spark, sf0001).collect()}
    sums: dict = {}
    for r in task_stream.rep_daily_activity_stream(spark, sf0001).collect():
        key = (r.owner_id, r.activity_day - dt.timedelta(days=r.activity_day.weekday()))
        old = sums.get(key, (0, 0))
        sums[key] = (old[0] + r.tasks, old[1] + r.contacts)
    assert weeks == sums


def test_only_leads_with_a_rejected_tier_go_to_the_tasks(spark):
    leads = spark.createDataFrame([("a", "gold"), ("b", "3"), ("c", " "), ("d", None), ("e", "1.5x")], "id string, lead_tier_c string")
    assert {r.id for r in nightly._leads_with_rejected_tier(leads).collect()} == {"a", "e"}
