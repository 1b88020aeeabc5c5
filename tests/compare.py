"""Running reference SQL in DuckDB and comparing result sets with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tasks", "task_exports", "leads", "lead_changes", "personnel", "markets")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        return int(v)
    return v



def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    if ordered:
        got, want = [tuple(_norm(v) for v in r) for r in got_rows], [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, want = normalized(got_rows), normalized(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: spark {diffs[0][0]} duckdb {diffs[0][1]}"


def assert_same_frames(got, want, key):
    """Two Spark results hold the same rows (floats compared to six places)."""
    assert got.columns == want.columns, (got.columns, want.columns)
    g, w = normalized(map(tuple, got.collect())), normalized(map(tuple, want.collect()))
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    assert got.select(*key).distinct().count() == len(g), f"{key} is not a key of the result"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0][0]} vs {diffs[0][1]}"
