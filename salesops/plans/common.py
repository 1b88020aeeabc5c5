"""Table access shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.sources import distinct_changes, distinct_tasks, load, require_unique_key


def tasks(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The task table with replayed rows removed, narrowed to `columns` (plus task_id)."""
    return distinct_tasks(load(spark, data_dir, "tasks"), columns)


def raw_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tasks")


def leads(spark: SparkSession, data_dir: str, checked: bool = False) -> DataFrame:
    df = load(spark, data_dir, "leads")
    if checked:
        require_unique_key(df, "id", "leads")
    return df


def personnel(spark: SparkSession, data_dir: str, checked: bool = False) -> DataFrame:
    df = load(spark, data_dir, "personnel")
    if checked:
        require_unique_key(df, "user_id", "personnel")
    return df


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "markets")


def lead_changes(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The lead change feed with replayed rows removed."""
    return distinct_changes(load(spark, data_dir, "lead_changes"), columns)
