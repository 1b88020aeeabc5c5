"""Invariants of the reports, their sort order, independence from partitioning and session
time zone, and checks on the physical plans."""

import pytest
from pyspark.sql import functions as F

from salesops.plans import activity, analytics, common, funnel, ingest, primitives, quality
from tests.compare import normalized


def test_report_tasks_sum_to_filtered_tasks(spark, sf001):
    report = activity.rep_activity_report(spark, sf001)
    tasks = common.tasks(spark, sf001, ["owner_id", "call_disposition"])
    reps = common.personnel(spark, sf001).where(F.col("manager").isNotNull()).select(F.col("user_id").alias("owner_id"))
    expected = tasks.where(F.col("call_disposition").isNotNull()).join(reps, "owner_id").count()
    assert report.agg(F.sum("tasks")).first()[0] == expected


def test_pooled_splits_within_pooled(spark, sf001):
    report = activity.rep_activity_report(spark, sf001)
    pooled = F.coalesce(F.col("pooled_leads"), F.lit(0))
    under = F.coalesce(F.col("pooled_and_less_than_10_day_apprv_count"), F.lit(0))
    over = F.coalesce(F.col("pooled_and_grtr_or_equal_than_10_day_apprv_count"), F.lit(0))
    assert report.where((under > pooled) | (over > pooled) | (under + over > pooled)).count() == 0


def test_report_sorted_by_manager_and_rep(spark, sf001):
    rows = [(r.manager, r.sales_rep) for r in activity.rep_activity_report(spark, sf001).collect()]
    key = [(m is not None, m or "", r is not None, r or "") for m, r in rows]
    assert key == sorted(key)


def test_lead_count_sums_to_tasks_per_lead(spark, sf001):
    rollup = funnel.contact_rollup(spark, sf001)
    per_lead = (common.leads(spark, sf001).select("id")
                .join(common.tasks(spark, sf001, ["who_id"]).groupBy("who_id").count(),
                      F.col("id") == F.col("who_id"), "left")
                .select(F.greatest(F.coalesce(F.col("count"), F.lit(0)), F.lit(1)).alias("n")))
    assert rollup.agg(F.sum("lead_count")).first()[0] == per_lead.agg(F.sum("n")).first()[0]


@pytest.mark.parametrize("query", [activity.rep_activity_report, funnel.launch_funnel_report,
                                   analytics.rep_rolling_7day_contacts, primitives.window_row_number,
                                   analytics.hourly_contact_rate])
def test_same_result_across_partitions_and_zones(spark, sf001, query):
    conf = spark.conf
    saved = (conf.get("spark.sql.shuffle.partitions"), conf.get("spark.sql.session.timeZone"))
    results = []
    try:
        for parts, zone in (("3", "UTC"), ("13", "Asia/Kolkata")):
            conf.set("spark.sql.shuffle.partitions", parts)
            conf.set("spark.sql.session.timeZone", zone)
            # Floating-point sums may differ in their last bits with the summation order.
            results.append(normalized(map(tuple, query(spark, sf001).collect())))
    finally:
        conf.set("spark.sql.shuffle.partitions", saved[0])
        conf.set("spark.sql.session.timeZone", saved[1])
    assert results[0] == results[1]


PLAN_QUERIES = [activity.rep_activity_report, funnel.launch_funnel_report, quality.lead_changes_apply,
                ingest.task_enrichment, ingest.tasks_ingest, analytics.call_sessions,
                analytics.linear_touch_attribution, primitives.join_left_aggregate, primitives.named_subquery]


@pytest.mark.parametrize("query", PLAN_QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{query.__name__} plan has {node}"


def test_creation_cutoff_reaches_the_scan(spark, sf001):
    plan = funnel.launch_funnel_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "leads.parquet" in line and "PushedFilters" in line]
    assert scans and any("created_date" in line.split("PushedFilters")[1] for line in scans)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = primitives.agg_sum(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "call_disposition" not in s for s in schemas)
