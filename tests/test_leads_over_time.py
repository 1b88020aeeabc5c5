"""The lead change rules, lead history and what builds on it, on made-up rows worked out by hand."""

import datetime as dt
import math
import os

import pytest

from salesops.config import ActivityConfig
from salesops.operators import changes, history, matching, quota
from salesops.sources.schemas import LEAD_CHANGES
from salesops.streaming import leads as lead_stream
from tests.test_boundary_cases import _lead, _leads, _task, _tasks, _values

D, T = dt.date, dt.datetime
NOON = T(2021, 3, 1, 12)


def _changes(spark, *rows):
    return spark.createDataFrame([(n, lead, field, value, at, at, "ui") for n, (lead, field, value, at) in enumerate(rows, 1)],
                                 LEAD_CHANGES)


def at(hour, day=2):
    return T(2021, 3, day, hour)


def feed(spark):
    return _changes(
        spark,
        ("L1", "owner_id", "stale", T(2021, 2, 1)), ("L1", "owner_id", "new", at(1)), ("L1", "owner_id", "tie", at(1)),
        ("L1", "activation_date_c", "03/04/2021", at(1)), ("L1", "activation_date_c", "2021-13-01", at(2)),
        ("L1", "orientation_date_c", "2021-03-05", at(1)), ("L1", "holdout_group", None, at(1)),
        ("L1", "criminal_bgc_start_date_time_c", "2021-03-01T08:09:10Z", at(1)),
        ("L1", "criminal_bgc_passed_date_time_c", "2021-03-02 08:09:10", at(3)),
        ("L1", "no_such_field", "x", at(1)), ("NOPE", "owner_id", "x", at(1)), ("L2", "lead_tier_c", "old", NOON))


def snapshot(spark):
    return _leads(spark, _lead(id="L1", owner_id="old", last_modified_date=NOON), _lead(id="L2", lead_tier_c="2", last_modified_date=NOON))


FIELDS = ["id", "owner_id", "activation_date_c", "orientation_date_c", "holdout_group", "criminal_bgc_start_date_time_c",
          "criminal_bgc_passed_date_time_c", "lead_tier_c", "last_modified_date"]
MERGED = [("L1", "tie", D(2021, 3, 4), D(2021, 3, 5), None, T(2021, 3, 1, 8, 9, 10), T(2021, 3, 2, 8, 9, 10), None, at(3)),
          ("L2", None, None, None, "Treatment", None, None, "2", NOON)]


def test_change_rules_in_batch(spark):
    assert sorted(_values(changes.apply_changes(snapshot(spark), feed(spark).union(feed(spark))), *FIELDS)) == MERGED
    status = {r.change_id: r.status for r in changes.classify(feed(spark), snapshot(spark)).collect()}
    assert {k: v for k, v in status.items() if v != "usable"} == {1: "stale", 5: "void", 10: "void", 11: "unknown_lead", 12: "stale"}


def test_change_rules_in_a_stream(spark, tmp_path):
    landing, log, rejected, ck = (os.path.join(tmp_path, n) for n in ("landing", "log", "rejected", "ck"))
    feed(spark).union(feed(spark)).repartition(3).write.parquet(landing)
    snapshot(spark).write.parquet(f"{tmp_path}/leads")
    leads = spark.read.parquet(f"{tmp_path}/leads")
    for q in lead_stream.start_lead_change_merge(spark, leads, landing, log, rejected, ck, max_files_per_trigger=1):
        lead_stream.run_to_end(q)
    assert sorted(_values(lead_stream.read_leads(spark, leads, log), *FIELDS)) == MERGED
    assert sorted(r.change_id for r in spark.read.parquet(rejected).collect()) == [5, 10, 11]


def test_lead_history(spark):
    rows = history.lead_history(snapshot(spark), feed(spark), ["owner_id", "holdout_group"]).collect()
    got = sorted((r.id, r.field, r.valid_from, r.valid_to, r.value) for r in rows)
    assert got == [
        ("L1", "holdout_group", NOON, at(1), "Treatment"), ("L1", "holdout_group", at(1), None, None),
        ("L1", "owner_id", T(2021, 2, 1), NOON, "stale"), ("L1", "owner_id", NOON, at(1), "old"), ("L1", "owner_id", at(1), None, "tie"),
        ("L2", "holdout_group", NOON, None, "Treatment"), ("L2", "owner_id", NOON, None, None)]


def test_contact_ownership(spark):
    def contact(n, owner, when, lead="L1"):
        return _task(f"T{n}", owner_id=owner, who_id=lead, contact_flag=True, activity_timestamp=when)

    tasks = _tasks(spark, contact(1, "old", NOON), contact(2, "old", at(1)), contact(3, "old", T(2021, 1, 1)), contact(4, "tie", at(5)),
                   contact(5, "old", at(1), "L2"), contact(6, "old", at(1), "NOPE"), _task("T7", owner_id="old", who_id="L1"))
    got = history.contact_ownership(tasks, snapshot(spark), feed(spark))
    assert sorted(_values(got, "owner_id", "contacts", "own", "others", "unknown")) == [("old", 4, 1, 1, 2), ("tie", 1, 1, 0, 0)]


def test_first_delivery_curve(spark):
    day = T(2021, 3, 1)
    leads = _leads(spark, *[_lead(id=f"L{k}", created_date=day, first_delivery_date_c=d) for k, d in enumerate(
        [D(2021, 3, 3), D(2021, 3, 3), D(2021, 3, 6), D(2021, 2, 1), D(2021, 4, 1), None])],
        _lead(id="young", created_date=T(2021, 3, 9)), _lead(id="later", created_date=T(2021, 3, 12)))
    rows = _values(history.first_delivery_curve(leads, T(2021, 3, 10)), "day", "at_risk", "delivered", "share_delivered")
    want = [(0, 7, 1, 1 / 7), (2, 5, 2, 1 - 6 / 7 * 3 / 5), (5, 3, 1, 1 - 6 / 7 * 3 / 5 * 2 / 3)]
    assert [r[:3] for r in sorted(rows)] == [w[:3] for w in want]
    assert all(math.isclose(r[3], w[3]) for r, w in zip(sorted(rows), want, strict=True))


def test_market_names(spark):
    markets = spark.createDataFrame([("Trois-Rivières, QC",), ("London, ON",), ("London, KY",), ("Saint John, NB",)], "submarket_c string")
    names = ["Trois-Rivières, QC", " trois  rivieres ", "TROIS RIVIERES, QC", "London", "london, on", "Saint-John", "", None, "Paris"]
    leads = _leads(spark, *[_lead(id=str(k), submarket_c=n) for k, n in enumerate(names)])
    got = [r[1:] for r in sorted(_values(matching.match_markets(leads, markets), "id", "market", "match"))]
    trois = "Trois-Rivières, QC"
    assert got == [(trois, "exact"), (trois, "mended"), (trois, "mended"), (None, "none"), ("London, ON", "mended"),
                   ("Saint John, NB", "mended"), (None, "none"), (None, "none"), (None, "none")]


def test_quota_restatement(spark):
    """A quota of three: the second of four contacts arrives after the month has closed."""
    config = ActivityConfig(rollout=T(2021, 1, 1), quota_schedule=((D(2021, 1, 1), 3),))

    def contact(n, loaded, month=2, owner="U"):
        return _task(f"{owner}{month}{n}", owner_id=owner, contact_flag=True, activity_timestamp=T(2021, month, 1 + n), loaded_at=loaded)

    soon, late = T(2021, 2, 28), T(2021, 3, 1)
    tasks = _tasks(spark, contact(1, soon), contact(2, late), contact(3, soon), contact(4, None), contact(1, soon, owner="V"))
    got = _values(quota.quota_restatement(tasks, config), "owner_id", "task_month", "contacts_at_close", "contacts_now",
                  "attained_at_close", "attained_now", "relabelled")
    assert got == [("U", D(2021, 2, 1), 2, 4, False, True, 1)]


@pytest.mark.parametrize("text,number,rejected", [
    ("1000000000000000000", 10 ** 18, False), ("0000000000000000000002", 2, False), (" -7 ", -7, False),
    ("99999999999999999999", None, False), ("", None, True), ("1.0", None, True), (None, None, False)])
def test_whole_numbers_of_any_length(spark, text, number, rejected):
    from pyspark.sql import functions as F

    from salesops.functions.parsing import rejected_whole_number, whole_number
    row = spark.createDataFrame([(text,)], "t string").select(whole_number(F.col("t")), F.coalesce(rejected_whole_number(F.col("t")), F.lit(False)))
    assert tuple(row.first()) == (number, rejected)
