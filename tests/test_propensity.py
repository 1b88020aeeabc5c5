"""The first-delivery propensity model: held-out accuracy, planted signal and output shape."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from salesops.operators import propensity
from salesops.plans import common
from salesops.plans.propensity import lead_fd_propensity, lead_fd_propensity_auc
from salesops.sources.schemas import LEADS, TASKS


def test_holdout_auc_beats_chance(spark, sf001):
    assert lead_fd_propensity_auc(spark, sf001) > 0.65


def test_scores_each_open_lead_once(spark, sf001):
    scored = lead_fd_propensity(spark, sf001)
    wanted = common.leads(spark, sf001).where(
        "created_date <= timestamp_ntz '2021-03-31 12:00:00' "
        "and (first_delivery_date_c is null or first_delivery_date_c > date '2021-03-31')")
    assert sorted(r.id for r in scored.select("id").collect()) == sorted(r.id for r in wanted.select("id").collect())
    bad = scored.where((F.col("fd_probability") < 0) | (F.col("fd_probability") > 1)
                       | F.col("fd_probability").isNull())
    assert bad.count() == 0


def test_runs_on_odd_tables(spark, odd):
    assert lead_fd_propensity(spark, odd).count() >= 0


def _planted(spark, n=400):
    """Made-up leads: those whose applicants were reached early deliver, the others do not."""
    leads, tasks = [], []
    start = dt.datetime(2020, 11, 1, 9, 0)
    for i in range(n):
        created = start + dt.timedelta(hours=7 * i)
        good = i % 2 == 0
        lead = dict.fromkeys(LEADS.fieldNames())
        lead.update(id=f"L{i}", owner_id="u1", created_date=created, last_modified_date=created,
                    lead_tier_c=" 2" if i % 3 else "T3", lead_source="Web" if i % 5 else None,
                    holdout_group="Treatment",
                    first_delivery_date_c=(created + dt.timedelta(days=20)).date() if good else None)
        leads.append(Row(**lead))
        for k in range(4 if good else 1):
            task = dict.fromkeys(TASKS.fieldNames())
            task.update(task_id=f"T{i}-{k}", subject="Call", who_id=f"L{i}", owner_id="u1",
                        activity_timestamp=created + dt.timedelta(days=1 + k),
                        call_attempt_flag=True, contact_flag=good, call_minutes=3.0 if good else 0.1)
            tasks.append(Row(**task))
    return spark.createDataFrame(leads, LEADS), spark.createDataFrame(tasks, TASKS)


def test_planted_signal_is_learned(spark):
    leads, tasks = _planted(spark)
    as_of = dt.datetime(2021, 3, 1)
    assert propensity.holdout_auc(leads, tasks, as_of) > 0.95
    scored = propensity.open_lead_scores(leads, tasks, as_of)
    by_lead = {r.id: r.fd_probability for r in scored.collect()}
    good = [p for lid, p in by_lead.items() if int(lid[1:]) % 2 == 0]
    other = [p for lid, p in by_lead.items() if int(lid[1:]) % 2 == 1]
    assert min(good) > max(other)
