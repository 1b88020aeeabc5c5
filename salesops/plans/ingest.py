"""Loading the task files into a clean task table, and the enriched task table built on it.

`tasks_ingest` and `task_enrichment` return the result as a DataFrame; `ingest_tasks` and
`write_task_enrichment` also write it, partitioned by activity month, replacing an earlier
run's output so that a rerun on the same input gives the same table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators import ingest
from salesops.operators.joins import left_lookup
from salesops.plans import common
from salesops.session import job_folder
from salesops.sources import load, read_table
from salesops.sources.schemas import TASKS
from salesops.sources.sinks import activity_month, write_partitioned

TASK_COLUMNS = [f.name for f in TASKS.fields]

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = [
    "task_id", "owner_id", "who_id", "activity_timestamp", "contact_flag", "call_disposition",
    "sales_rep", "manager", "lead_experiment_tag_c", "submarket_c", "holdout_group",
    "orientation_date_c", "first_delivery_date_c",
]


def stored_versions(raw: DataFrame) -> DataFrame:
    """The distinct rows of `raw` (see `ingest.task_versions`), written once to the shared folder for several uses."""
    spark, versions = raw.sparkSession, ingest.task_versions(raw)
    path = job_folder(spark, "task_versions")
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def tasks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean task table: one row per task whose copies agree, all fifteen columns."""
    versions = ingest.task_versions(common.raw_tasks(spark, data_dir))
    return ingest.clean_tasks(versions, TASK_COLUMNS)


def task_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the exported tasks whose copies disagree, which a clean table can't take as they are."""
    versions = ingest.task_versions(load(spark, data_dir, "task_exports"))
    return ingest.conflicting_tasks(versions, TASK_COLUMNS)


def task_copy_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported tasks, one row each: where copies disagree, every column takes the value of most versions."""
    return ingest.resolve_copies(ingest.task_versions(load(spark, data_dir, "task_exports")), TASKS)


def ingest_tasks(spark: SparkSession, source: str, clean_path: str, conflict_path: str) -> dict:
    """Read raw task Parquet at `source` with the declared schema, write the clean table to
    `clean_path` (partitioned by `activity_month`) and the conflicts to `conflict_path`, both
    replacing earlier output, and return the load counts.

    The versions table is computed once and written to the shared folder for the three outputs.
    """
    versions = stored_versions(read_table(spark, source, "tasks"))
    clean = ingest.clean_tasks(versions, TASK_COLUMNS)
    write_partitioned(clean.withColumn("activity_month", activity_month(F.col("activity_timestamp"))),
                      clean_path, "activity_month")
    write_partitioned(ingest.conflicting_tasks(versions, TASK_COLUMNS), conflict_path)
    counts = ingest.load_counts(versions).first().asDict()
    counts = {k: int(v or 0) for k, v in counts.items()}
    log.info("task ingest from %s: %s", source, ", ".join(f"{k}={v}" for k, v in counts.items()))
    return counts


def enrich_tasks(tasks: DataFrame, leads: DataFrame, personnel: DataFrame) -> DataFrame:
    """Each task with its rep and manager and its lead's attributes; unmatched columns null.

    The optimizer chooses how to join from the sizes of both tables. Tasks without a who_id are
    spread over the reducers instead of meeting in one, and adaptive execution splits the
    partition of a lead that holds a large share of the tasks.
    """
    reps = personnel.select("user_id", "sales_rep", "manager")
    with_rep = left_lookup(tasks, reps, "owner_id", "user_id", spread_by="task_id")
    lead_cols = leads.select(
        F.col("id").alias("lead_id"), F.col("experiment_tag_c").alias("lead_experiment_tag_c"),
        "submarket_c", "holdout_group", "orientation_date_c", "first_delivery_date_c")
    enriched = left_lookup(with_rep, lead_cols, "who_id", "lead_id", spread_by="task_id")
    return enriched.select(*ENRICHED_COLUMNS)


def task_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per distinct task with rep, manager and lead attributes."""
    tasks = common.tasks(spark, data_dir, ["owner_id", "who_id", "activity_timestamp",
                                           "contact_flag", "call_disposition"])
    return enrich_tasks(tasks, common.leads(spark, data_dir), common.personnel(spark, data_dir))


def write_task_enrichment(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the enriched task table at `path`, partitioned by `activity_month`."""
    df = task_enrichment(spark, data_dir)
    write_partitioned(df.withColumn("activity_month", activity_month(F.col("activity_timestamp"))),
                      path, "activity_month")
