"""The approximate queries stay within their tolerance of the exact answers."""

import pytest
from pyspark.sql import functions as F

from salesops.operators.rollups import distinct_leads_touched
from salesops.plans import analytics, reference_sql
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_leads(spark, folder):
    want = {(r[0], r[1]): r[2] for r in duckdb_rows(reference_sql("exact_distinct_leads_touched"), folder)[1]}
    got = {(r.owner_id, r.month): r.approx_leads for r in analytics.distinct_leads_touched_approx(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_distinct_leads_of_many_sizes(spark):
    """Made-up tasks: owner n works n leads, and one owner very many."""
    sizes = spark.range(1, 1500).union(spark.range(200_000, 200_001))
    tasks = sizes.select(F.col("id").cast("string").alias("owner_id"), F.explode(F.sequence(F.lit(1), "id").cast("array<string>")).alias("who_id"),
                         F.lit("2021-01-05 00:00:00").cast("timestamp_ntz").alias("activity_timestamp"))
    wrong = distinct_leads_touched(tasks).where("abs(approx_leads - owner_id) > 0.05 * owner_id")
    assert wrong.count() == 0


@pytest.mark.parametrize("query,exact,columns", [
    ("talk_time_quantiles_approx", "exact_talk_time_ranks", ("p50_minutes", "p90_minutes")),
    ("contact_delay_quantiles_approx", "exact_contact_delay_ranks", ("p50_days", "p90_days"))])
def test_quantiles(spark, folder, query, exact, columns):
    ranks: dict = {}
    for key, value, _, n in duckdb_rows(reference_sql(exact), folder)[1]:
        ranks.setdefault(key, []).append(value)
    rows = getattr(analytics, query)(spark, folder).collect()
    assert {r[0] for r in rows} == set(ranks)
    for r in rows:
        values = sorted(ranks[r[0]])
        assert r.n == len(values)
        for share, column in zip((0.5, 0.9), columns, strict=True):
            below, upto = sum(v < r[column] for v in values), sum(v <= r[column] for v in values)
            assert below - 0.01 * len(values) - 1 <= share * len(values) <= upto + 0.01 * len(values) + 1
