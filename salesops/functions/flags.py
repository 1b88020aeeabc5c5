"""Flags and conditional measures.

The reports use three-valued flags: TRUE when a condition holds and NULL otherwise, never FALSE,
and conditional counts that are NULL rather than 0 when nothing matches. Built-ins such as
`count_if` or `bool_or` would give 0 and FALSE, so these helpers spell the semantics out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def true_or_null(cond: Column) -> Column:
    """TRUE where `cond` is true; NULL where it is false or unknown."""
    return F.when(cond, F.lit(True))


def count_or_null(cond: Column) -> Column:
    """Aggregate: rows where `cond` is true, NULL when there are none."""
    return F.sum(F.when(cond, F.lit(1)))


def count_where(cond: Column) -> Column:
    """Aggregate: rows where `cond` is true, 0 when there are none."""
    return F.count(F.when(cond, F.lit(1)))


def any_true(cond: Column) -> Column:
    """Aggregate: TRUE if `cond` held on some row, else NULL."""
    return F.max(F.when(cond, F.lit(True)))


def is_true(c: Column) -> Column:
    """A nullable boolean read as a definite one: NULL counts as false."""
    return F.coalesce(c, F.lit(False))
