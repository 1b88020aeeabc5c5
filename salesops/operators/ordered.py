"""Ordered operations per group that stay balanced when one group holds most of the rows.

`Window.partitionBy(group)` sends a whole group to one task, so a rep with a third of all tasks
would be numbered by a single task. Here the rows are range-partitioned on the full sort key
(group columns, then order columns) instead: a hot group is cut into many consecutive slices of
similar size, each slice is processed locally, and the little that crosses a slice boundary is
carried over from earlier slices.

Because range partitioning is monotone in the key, only the first group of a slice can have
rows in earlier slices. The carry-over table therefore has at most one row per slice, which
bounds what is broadcast by the number of slices.

The sliced rows are checkpointed to the shared checkpoint folder, so that the local pass and the
carry-over pass read the same slices even if a task is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesops.operators.joins import null_safe_condition
from salesops.session import checkpoint_root

SLICE = "_slice"


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_slices(df: DataFrame, keys: list[str], slices: int | None = None) -> DataFrame:
    """`df` range-partitioned on `keys` into slices, tagged with `_slice`, and checkpointed."""
    checkpoint_root(df.sparkSession)
    n = _slices(df, slices)
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _carry(summary: DataFrame, group: list[str], value: str, agg, name: str) -> DataFrame:
    """Per (slice, group): `agg` of `value` over the group's earlier slices, where there are any."""
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return (summary.withColumn(name, agg(F.col(value)).over(earlier))
                   .where(F.col(name).isNotNull())
                   .select(SLICE, *group, name))


def _attach(df: DataFrame, carry: DataFrame, group: list[str]) -> DataFrame:
    """Left join the carry-over table (at most one row per slice) by slice and group."""
    renamed = carry
    for c in [SLICE, *group]:
        renamed = renamed.withColumnRenamed(c, f"_c_{c}")
    cond = null_safe_condition(df, renamed, [(c, f"_c_{c}") for c in [SLICE, *group]])
    joined = df.join(F.broadcast(renamed), cond, "left")
    return joined.drop(*[f"_c_{c}" for c in [SLICE, *group]])


def number_within(df: DataFrame, group: list[str], order: list[str], name: str,
                  slices: int | None = None) -> DataFrame:
    """Add `name`: 1, 2, ... within each group in `order`; null group values form a group.

    The order columns must make the order total (end with a unique column) for the numbers to
    be reproducible.
    """
    sliced = range_slices(df, list(group) + list(order), slices)
    local_w = Window.partitionBy(SLICE, *group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = sliced.withColumn("_local", F.row_number().over(local_w))
    summary = sliced.groupBy(SLICE, *group).agg(F.count(F.lit(1)).alias("_n"))
    carry = _carry(summary, group, "_n", F.sum, "_before")
    out = _attach(local, carry, group)
    return (out.withColumn(name, (F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))).cast("long"))
               .drop("_local", "_before", SLICE))


def previous_within(sliced: DataFrame, group: list[str], order: list[str], value: str,
                    name: str) -> DataFrame:
    """On sliced rows: add `name`, the `value` of the previous row of the group in `order`.

    `value` must be non-decreasing in `order` within a group (such as the timestamp the rows
    are ordered by), so that the last value of a group in a slice is its maximum.
    """
    local_w = Window.partitionBy(SLICE, *group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = sliced.withColumn("_prev_local", F.lag(value).over(local_w))
    summary = sliced.groupBy(SLICE, *group).agg(F.max(value).alias("_last"))
    carry = _carry(summary, group, "_last", F.max, "_prev_slice")
    out = _attach(local, carry, group)
    return (out.withColumn(name, F.coalesce(F.col("_prev_local"), F.col("_prev_slice")))
               .drop("_prev_local", "_prev_slice"))


def running_max_within(sliced: DataFrame, group: list[str], order: list[str], value: Column,
                       name: str) -> DataFrame:
    """On sliced rows: add `name`, the running maximum of `value` (nulls skipped) in `order`."""
    local_w = (Window.partitionBy(SLICE, *group)
                     .orderBy(*[F.col(c).asc_nulls_first() for c in order])
                     .rowsBetween(Window.unboundedPreceding, 0))
    with_value = sliced.withColumn("_v", value)
    local = with_value.withColumn("_run_local", F.max("_v").over(local_w))
    summary = with_value.groupBy(SLICE, *group).agg(F.max("_v").alias("_slice_max"))
    carry = _carry(summary, group, "_slice_max", F.max, "_run_before")
    out = _attach(local, carry, group)
    return (out.withColumn(name, F.greatest(F.col("_run_local"), F.col("_run_before")))
               .drop("_v", "_run_local", "_run_before"))


def running_sums_within(sliced: DataFrame, group: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """On sliced rows: add a column per entry of `values`, its running sum in `order`, the row itself included."""
    local_w = (Window.partitionBy(SLICE, *group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
                     .rowsBetween(Window.unboundedPreceding, 0))
    local = sliced.withColumns({name: F.sum(value).over(local_w) for name, value in values.items()})
    summary = sliced.groupBy(SLICE, *group).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(SLICE, *group, *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in values])
    carry = carry.where(F.col(f"_before_{next(iter(values))}").isNotNull())
    out = _attach(local, carry, group)
    return (out.withColumns({name: F.col(name) + F.coalesce(F.col(f"_before_{name}"), F.lit(0)) for name in values})
               .drop(SLICE, *[f"_before_{name}" for name in values]))
