"""Join helpers that keep rows without a key from meeting in one task.

Whether a side is broadcast is left to the optimizer and to adaptive execution, which know the
bytes of each side; adaptive execution also splits partitions with many rows of one key
(`spark.sql.adaptive.skewJoin.enabled`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, pairs) -> Column:
    """AND of null-safe equalities over (left column, right column) name pairs."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, spread_by: str,
                keep_key: bool = False) -> DataFrame:
    """Left join `fact` to `dim` on fact_key = dim_key, keeping every fact row once.

    `dim` must be unique on `dim_key` and must not share column names with `fact` other than
    the key. The key column of `dim` is dropped from the result unless `keep_key`, in which case
    it is null on unmatched rows.

    The join is on the pair (key is null, key or else `spread_by`): a null key becomes (true, a
    fact column), which no dimension key (false, key) can equal, so fact rows without a key are
    spread over the reducers by `spread_by` instead of all landing in the one partition null
    hashes to.
    """
    renamed = dim.withColumnRenamed(dim_key, "_dim_key")
    key = F.col(fact_key)
    fact_pair = F.struct(key.isNull().alias("n"), F.coalesce(key, F.col(spread_by).cast("string")).alias("k"))
    dim_pair = F.struct(F.lit(False).alias("n"), F.col("_dim_key").alias("k"))
    joined = fact.withColumn("_join_pair", fact_pair).join(
        renamed.withColumn("_join_pair", dim_pair), "_join_pair", "left").drop("_join_pair")
    if keep_key:
        return joined.withColumnRenamed("_dim_key", dim_key)
    return joined.drop("_dim_key")


def inner_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner join of `fact` to a dimension unique on `dim_key`; the dim key is dropped."""
    renamed = dim.withColumnRenamed(dim_key, "_dim_key")
    return fact.join(renamed, fact[fact_key] == renamed["_dim_key"], "inner").drop("_dim_key")
