"""Leads worked by teams in any period, from a table of daily summaries that grows with each load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesops.operators import reach
from salesops.plans import common
from salesops.session import job_folder


def add_to_summaries(tasks: DataFrame, personnel: DataFrame, path: str) -> None:
    """Append the daily summaries of newly loaded tasks, late ones included, to those at `path`."""
    reach.daily_summaries(tasks, personnel).write.mode("append").parquet(path)


def leads_worked(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Answer a period from the summaries at `path` alone."""
    return reach.leads_worked(spark.read.parquet(path), first_day, last_day)


def leads_worked_any_period(spark: SparkSession, data_dir: str, first_day: dt.date | str = "2021-03-01",
                            last_day: dt.date | str = "2021-03-31") -> DataFrame:
    """Summarise the task table once, then answer the period from `first_day` to `last_day`."""
    path = job_folder(spark, "leads_worked")
    add_to_summaries(common.raw_tasks(spark, data_dir), common.personnel(spark, data_dir), path)
    return leads_worked(spark, path, first_day, last_day)
