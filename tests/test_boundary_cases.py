"""Hand-worked boundary cases of the operators: each input is a few made-up rows and each
expected value was worked out by hand from the rule, so a misreading shared by a query and its
SQL statement still shows up here."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from salesops.config import ActivityConfig
from salesops.functions.dates import trailing_weeks_cutoff
from salesops.functions.parsing import whole_number, wrap_time_minutes
from salesops.operators import activity as act
from salesops.operators import contacts as con
from salesops.operators import funnel as fun
from salesops.operators import quota
from salesops.sources.schemas import LEADS, TASKS

D = dt.date
T = dt.datetime


def _lead(**kw):
    row = dict.fromkeys(LEADS.fieldNames())
    row.update({"id": "L1", "holdout_group": "Treatment", "created_date": T(2021, 2, 1, 10), **kw})
    return Row(**row)


def _task(task_id="T1", **kw):
    row = dict.fromkeys(TASKS.fieldNames())
    row.update({"task_id": task_id, "subject": "Call", **kw})
    return Row(**row)


def _leads(spark, *rows):
    return spark.createDataFrame(list(rows), LEADS)


def _tasks(spark, *rows):
    return spark.createDataFrame(list(rows), TASKS)


def _values(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_ladders_a_and_b(spark):
    """Oriented and activated before creation, no first delivery: the furthest-stage ladder
    tests activation first, the receipt ladder tests orientation first."""
    leads = _leads(spark, _lead(orientation_date_c=D(2021, 1, 20), activation_date_c=D(2021, 1, 25)))
    out = fun.stage_at_receipt(fun.funnel_stage(leads))
    assert _values(out, "stage_in_funnel", "stage_when_recieved") == [("Activated", "Orientation")]


def test_no_milestones(spark):
    leads = _leads(spark, _lead())
    out = fun.first_contact_stage(fun.stage_at_receipt(fun.funnel_order(fun.funnel_stage(leads))))
    assert _values(out, "stage_in_funnel", "funnel_order", "stage_when_recieved", "first_contacted_stage") == [
        ("else", None, "error", "Not Contacted")]


def test_ladders_c_and_d(spark):
    """A first contact on the orientation day, after the BGC pass and before first delivery."""
    lead = _lead(application_date_c=D(2021, 2, 1), criminal_bgc_passed_date_time_c=T(2021, 2, 5, 14),
                 orientation_date_c=D(2021, 2, 10), first_delivery_date_c=D(2021, 3, 1),
                 first_contact_date=D(2021, 2, 10))
    leads = _leads(spark, lead)
    tasks = _tasks(spark, _task(who_id="L1", activity_date=D(2021, 2, 10), contact_flag=True))
    assert _values(con.contact_stage(tasks, leads), "contact_stage") == [("BGC",)]
    assert _values(fun.first_contact_stage(leads), "first_contacted_stage") == [("Orientation",)]


def _flags(spark, lead, day):
    leads = _leads(spark, lead)
    tasks = _tasks(spark, _task(who_id="L1", activity_date=day, contact_flag=True))
    rows = con.leads_with_days(con.lead_milestones(leads), con.contact_days(tasks))
    m = con.lead_contact_measures()
    names = [*con.LAST_IN, *con.DURING]
    return rows.groupBy("id").agg(*[m[n].alias(n) for n in names]).collect()[0].asDict()


def test_application_day(spark):
    lead = _lead(application_date_c=D(2021, 2, 1), criminal_bgc_passed_date_time_c=T(2021, 2, 5, 14))
    got = _flags(spark, lead, D(2021, 2, 1))
    assert got["c_flag_app_BGC"] == D(2021, 2, 1)
    assert got["contacted_during_application"] is None


def test_pass_day(spark):
    lead = _lead(application_date_c=D(2021, 2, 1), criminal_bgc_passed_date_time_c=T(2021, 2, 5, 14),
                 orientation_date_c=D(2021, 2, 10))
    got = _flags(spark, lead, D(2021, 2, 5))
    assert got["contacted_during_application"] is True
    assert got["c_flag_BGC_ori"] is None


def test_midnight_pass(spark):
    lead = _lead(application_date_c=D(2021, 2, 1), criminal_bgc_passed_date_time_c=T(2021, 2, 5, 0),
                 orientation_date_c=D(2021, 2, 10))
    got = _flags(spark, lead, D(2021, 2, 5))
    assert got["c_flag_app_BGC"] == D(2021, 2, 5)
    assert got["c_flag_BGC_ori"] == D(2021, 2, 5)
    assert got["contacted_during_BGC"] is None


def test_stage_in_progress(spark):
    got = _flags(spark, _lead(application_date_c=D(2021, 2, 1)), D(2021, 2, 3))
    assert all(v is None for k, v in got.items() if k != "id")


@pytest.mark.parametrize("start, expiry", [
    (D(2021, 1, 10), D(2021, 1, 31)), (D(2021, 1, 25), D(2021, 2, 15)),
    (D(2021, 2, 1), D(2021, 2, 15)), (D(2021, 3, 1), D(2021, 2, 15)),
])
def test_expiry(spark, start, expiry):
    leads = _leads(spark, _lead(application_date_c=D(2021, 1, 1), ownership_assigned_date_c=start))
    assert _values(fun.ownership_expiry(leads), "ownership_expiration_date") == [(expiry,)]


def test_expiry_with_nulls(spark):
    leads = _leads(spark, _lead(id="A", ownership_assigned_date_c=D(2021, 1, 10)),
                   _lead(id="B", application_date_c=D(2021, 1, 1)))
    assert _values(fun.ownership_expiry(leads), "ownership_expiration_date") == [(None,), (None,)]


def test_quota_edge(spark):
    df = spark.createDataFrame([(D(2021, 1, 1), 299), (D(2021, 1, 1), 300), (D(2021, 2, 1), 599),
                                (D(2021, 2, 1), 600)], "m date, n long")
    label = quota.quota_label(F.col("n"), quota.quota_for_month(F.col("m")))
    assert [r[0] for r in df.select(label).collect()] == [
        "Quota_lead", "Passed_Quota_lead", "Quota_lead", "Passed_Quota_lead"]


def test_before_rollout(spark):
    tasks = _tasks(spark, _task(owner_id="U1", contact_flag=True, activity_timestamp=T(2021, 1, 17, 23, 59, 59)))
    numbered = quota.quota_sequence(tasks)
    assert numbered.count() == 0
    labelled = act.rollout_flag(quota.quota_attainment(tasks, numbered))
    assert _values(labelled, "Quota_Leads", "pool_rolled_out") == [(None, None)]


def test_recency(spark):
    now = T(2021, 3, 31, 12)
    times = [now - dt.timedelta(days=2), now - dt.timedelta(days=2, seconds=1), now - dt.timedelta(days=30),
             now - dt.timedelta(days=30, seconds=1), now + dt.timedelta(days=1), None]
    tasks = _tasks(spark, *[_task(f"T{i}", activity_timestamp=t) for i, t in enumerate(times)])
    got = dict(_values(act.recency_bucket(tasks, now), "task_id", "task_age"))
    assert [got[f"T{i}"] for i in range(6)] == [2, 7, 30, 31, 2, 31]


def test_disposition(spark):
    tasks = _tasks(spark, _task("A", call_disposition="Do Not Call"),
                   _task("B", call_disposition="Requested Callback"), _task("C", call_disposition="no answer"))
    got = dict(_values(act.disposition_class(tasks), "task_id", "dispo_contact"))
    assert got == {"A": "Contacted", "B": "No_Contact", "C": None}


@pytest.mark.parametrize("as_of, first_day", [
    (T(2021, 3, 27, 12), D(2021, 1, 11)), (T(2021, 3, 28, 12), D(2021, 1, 18)),
    (T(2021, 3, 31, 12), D(2021, 1, 18)),
])
def test_week_cutoff(spark, as_of, first_day):
    assert trailing_weeks_cutoff(as_of, 10) == first_day
    days = [first_day - dt.timedelta(days=1), first_day]
    leads = _leads(spark, *[_lead(id=str(d), created_date=T(d.year, d.month, d.day, 0)) for d in days])
    kept = [r.id for r in fun.trailing_weeks(leads, as_of, 10).collect()]
    assert kept == [str(first_day)]


def test_seven_seconds(spark):
    tasks = _tasks(spark, _task("A", owner_id="U1", call_minutes=0.116666),
                   _task("B", owner_id="U1", call_minutes=7 / 60))
    m = act.talk_time_measures(ActivityConfig())["calls_over_7Sec"].expr
    assert tasks.agg(m).first()[0] == 1


def test_wrap_time_and_tier(spark):
    df = spark.createDataFrame([("00:01:30", "2"), ("0:01:30", None), ("25:61:00", "x")], "w string, t string")
    got = [tuple(r) for r in df.select(wrap_time_minutes(F.col("w")), whole_number(F.col("t"))).collect()]
    assert got == [(1.5, 2), (None, None), (None, None)]


def _reps(spark):
    return spark.createDataFrame([("U1", "Rep 1", "Manager 1", "t", "rep", D(2020, 1, 1), None, True)],
                                 "user_id string, sales_rep string, manager string, team string, title string, "
                                 "hire_date date, termination_date date, is_active boolean")


def test_filter_order(spark):
    """Two eligible contacts of one owner in a month, the first without a disposition: only the
    second is reported, numbered 2, and the owner's total counts both."""
    from salesops.operators.reports import rep_activity_report
    tasks = _tasks(spark,
                   _task("T1", owner_id="U1", contact_flag=True, activity_timestamp=T(2021, 2, 2, 9)),
                   _task("T2", owner_id="U1", contact_flag=True, activity_timestamp=T(2021, 2, 3, 9),
                         call_disposition="Planned Action"))
    seq = dict(_values(quota.quota_sequence(tasks), "task_id", "task_count"))
    assert seq == {"T1": 1, "T2": 2}
    report = rep_activity_report(tasks, _leads(spark, _lead(id="L9")), _reps(spark), T(2021, 3, 31, 12))
    rows = report.collect()
    assert len(rows) == 1 and rows[0]["tasks"] == 1 and rows[0]["total_tasks"] == 2


def test_nothing_matches_and_unmatched_lead(spark):
    """A group with no contact and no first delivery; its task's who_id has no lead."""
    from salesops.operators.reports import rep_activity_report
    tasks = _tasks(spark, _task("T1", owner_id="U1", who_id="NOPE", contact_flag=False,
                                activity_timestamp=T(2021, 2, 2, 9), call_disposition="No Answer"))
    rows = rep_activity_report(tasks, _leads(spark, _lead(id="L9")), _reps(spark), T(2021, 3, 31, 12)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["contact_count"] is None and r["distinct_fd"] == 0
    assert r["lead_count"] == 1 and r["pooled_task"] is None


def test_pooled_split(spark):
    """Pooled tasks at -1, 9 and 10 days from orientation, and one whose lead has none."""
    from salesops.operators.reports import rep_activity_report
    ori = D(2021, 2, 10)
    leads = _leads(spark, _lead(id="L1", experiment_tag_c="standard_pool", orientation_date_c=ori),
                   _lead(id="L2", experiment_tag_c="standard_pool"))
    tasks = _tasks(spark, *[
        _task(f"T{i}", owner_id="U1", who_id="L1", call_disposition="No Answer",
              activity_timestamp=T(2021, 2, 10, 9) + dt.timedelta(days=d)) for i, d in enumerate([-1, 9, 10])
    ], _task("T9", owner_id="U1", who_id="L2", call_disposition="No Answer", activity_timestamp=T(2021, 2, 10, 9)))
    report = rep_activity_report(tasks, leads, _reps(spark), T(2021, 3, 31, 12))
    totals = report.agg(F.sum("pooled_leads"), F.sum("pooled_and_less_than_10_day_apprv_count"),
                        F.sum("pooled_and_grtr_or_equal_than_10_day_apprv_count")).first()
    assert tuple(totals) == (4, 2, 1)


def test_fan_out(spark):
    """Two leads with the same keys, one with three tasks and one with none: one row, count 4."""
    from salesops.operators.contacts import contact_days, lead_contact_measures, leads_with_days
    leads = _leads(spark, _lead(id="A"), _lead(id="B"))
    tasks = _tasks(spark, *[_task(f"T{i}", who_id="A", activity_date=D(2021, 2, 2 + i)) for i in range(3)])
    rows = leads_with_days(leads.select("id", "holdout_group"), contact_days(tasks))
    out = rows.groupBy("holdout_group").agg(lead_contact_measures()["lead_count"].alias("lead_count"))
    assert _values(out, "lead_count") == [(4,)]


def test_milestone_lags(spark):
    """Calls 3 days after and 2 days before orientation; one without an outcome doesn't count."""
    leads = _leads(spark, _lead(id="L1", orientation_date_c=D(2021, 2, 10), application_date_c=D(2021, 2, 1)), _lead(id="L2"))
    tasks = _tasks(spark, *[_task(f"T{d}", owner_id="U1", who_id="L1", call_disposition=o, activity_timestamp=T(2021, 2, d, 9))
                            for d, o in ((13, "Busy"), (8, ""), (20, None))],
                   _task("T0", owner_id="U2", who_id="L2", call_disposition="Busy", activity_timestamp=T(2021, 2, 8)))
    rows = act.with_lead(tasks, leads)
    m = act.milestone_lag_measures()
    got = rows.groupBy("owner_id").agg(*[m[c].expr.alias(c) for c in m])
    assert sorted(_values(got, "owner_id", *m)) == [("U1", 1, 19), ("U2", None, None)]


def test_labels_against_the_quota(spark):
    """A quota of two: the second and third contact of the month are beyond it, a call that reached nobody has no label."""
    config = ActivityConfig(rollout=T(2021, 1, 1), quota_schedule=((D(2021, 1, 1), 2),))
    tasks = _tasks(spark, *[_task(f"T{k}", owner_id="U1", contact_flag=k != 2, activity_timestamp=T(2021, 2, k)) for k in (1, 2, 3, 4)])
    got = quota.quota_attainment(tasks, quota.quota_sequence(tasks, config), config)
    assert sorted(_values(got, "task_id", "Quota_Leads")) == [
        ("T1", "Quota_lead"), ("T2", None), ("T3", "Passed_Quota_lead"), ("T4", "Passed_Quota_lead")]
