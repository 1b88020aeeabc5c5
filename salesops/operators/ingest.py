"""Cleaning a raw task load: replayed rows collapse to one task, conflicting rows are set aside or settled.

A task may arrive more than once. Copies that agree in every column are one task. Rows that
share a task_id but differ in any column are a conflict: no single version can be trusted. Either
the task is withheld from the clean table and all its versions go to a conflict table, or its versions
vote on every column (`resolve_copies`).

The work is one aggregation over all columns, which Spark combines map-side so that a task
replayed many times is collapsed before it is shuffled, followed by a count of the surviving
versions per task_id. Equal values match null-safely, so rows with nulls in the same places
are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def task_versions(raw: DataFrame, key: str = "task_id") -> DataFrame:
    """Distinct rows of `raw` with `copies` (rows equal to it) and `versions` (distinct rows
    sharing its key)."""
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(key)))


def clean_tasks(versions: DataFrame, columns: list[str]) -> DataFrame:
    """One row per task whose copies all agree, in `columns`."""
    return versions.where(F.col("versions") == 1).select(*columns)


def conflicting_tasks(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Every row of each conflicting task, with the number of rows equal to it and of versions."""
    rows = versions.where(F.col("versions") > 1)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        *columns, "copies", "versions")


def resolve_copies(versions: DataFrame, schema: StructType, key: str = "task_id", latest: str = "loaded_at") -> DataFrame:
    """One row per key: every other column has the value that most versions of the row have.

    A null has no vote. Of values with as many votes the one in the version with the latest `latest`
    wins, then the smallest. A row sent many times is one version, so it has one vote per column.

    Only rows in conflict are turned into votes. A vote holds its value in the field of its type,
    so that values of all types can be counted and ordered in one pass.
    """
    columns = [f for f in schema.fields if f.name != key]
    kinds = {f.dataType.simpleString(): f"of_{f.dataType.simpleString()}" for f in columns}

    def vote(field):
        slots = [(F.col(field.name) if kind == field.dataType.simpleString() else F.lit(None).cast(kind)).alias(slot)
                 for kind, slot in kinds.items()]
        return F.when(F.col(field.name).isNotNull(), F.struct(F.lit(field.name).alias("name"), F.struct(*slots).alias("value")))

    votes = (versions.where(F.col("versions") > 1)
             .select(key, F.col(latest).alias("at"), F.explode(F.array(*map(vote, columns))).alias("vote"))
             .where("vote is not null").groupBy(key, "vote").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("at")))
    order = Window.partitionBy(key, "vote.name").orderBy(F.desc("n"), F.col("at").desc_nulls_last(), "vote.value")
    won = votes.withColumn("place", F.row_number().over(order)).where("place = 1")
    settled = won.groupBy(key).agg(*[
        F.max(F.when(F.col("vote.name") == f.name, F.col("vote.value")[kinds[f.dataType.simpleString()]])).alias(f.name)
        for f in columns])
    names = schema.fieldNames()
    return versions.where(F.col("versions") == 1).select(*names).union(settled.select(*names))


def load_counts(versions: DataFrame) -> DataFrame:
    """One row: rows read, replayed copies dropped, tasks written, conflicting tasks and rows."""
    clean = F.col("versions") == 1
    return versions.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.when(clean, F.col("copies") - 1).otherwise(0)).alias("rows_replayed"),
        F.count(F.when(clean, True)).alias("tasks_written"),
        F.sum(F.when(~clean, F.lit(1.0) / F.col("versions")).otherwise(0)).cast("long").alias("tasks_conflicting"),
        F.sum(F.when(~clean, F.col("copies")).otherwise(0)).alias("rows_conflicting"),
    )
