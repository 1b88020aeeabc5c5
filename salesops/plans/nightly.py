"""The scheduled run: clean tasks, merged leads, both reports and everything set aside, in one commit."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.config import ActivityConfig, FunnelConfig
from salesops.functions.dates import resolve_as_of
from salesops.functions.parsing import rejected_whole_number, rejected_wrap_time
from salesops.operators import activity, changes, ingest, quality, reports
from salesops.plans import common
from salesops.plans.ingest import TASK_COLUMNS, stored_versions
from salesops.session import job_folder, join_path
from salesops.sources import require_unique_key

log = logging.getLogger(__name__)

COUNTS = "row_counts"


class RejectedValues(ValueError):
    """A strict run met a wrap time that is no time or a tier that is no whole number."""


def _folder(as_of: dt.datetime) -> str:
    return f"as_of={as_of:%Y%m%dT%H%M%S}"


def _reported_tasks(tasks: DataFrame, leads: DataFrame, personnel: DataFrame) -> DataFrame:
    """The tasks that the rep report takes, with their lead's tier."""
    reps = personnel.where("manager is not null").select(F.col("user_id").alias("owner_id"))
    kept = tasks.where("call_disposition is not null").join(reps, "owner_id", "left_semi")
    return activity.with_lead(kept, leads, ["lead_tier_c"]).select(*TASK_COLUMNS, "lead_id", "lead_tier_c")


def _leads_with_rejected_tier(leads: DataFrame) -> DataFrame:
    """Id and tier of leads whose tier is no whole number, written out: they are few, and Spark then knows it.

    It can send them to the tasks instead of moving all tasks to the leads.
    """
    spark, path = leads.sparkSession, job_folder(leads.sparkSession, "rejected_tiers")
    found = leads.where(rejected_whole_number(F.col("lead_tier_c")) & (F.trim("lead_tier_c") != "")).select("id", "lead_tier_c")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def run_nightly(spark: SparkSession, data_dir: str, out_dir: str, as_of=None,
                activity_config: ActivityConfig | None = None, funnel_config: FunnelConfig | None = None) -> DataFrame:
    """Build all tables from the folder `data_dir` and publish them under `out_dir`; returns their row counts.

    Each run writes a folder of its own within that of its `as_of`. It counts as published once
    its row counts, written last, are complete, so readers (`published`) go on with the run
    before until then, and after a failure. A rerun takes the place of the run with the same
    `as_of`; others stay. With `activity_config.strict`, an eight-character wrap time that is no
    time or a tier that is no whole number stops the run before it is published.
    """
    now, rules = resolve_as_of(as_of), activity_config or ActivityConfig()
    raw_leads, personnel = common.leads(spark, data_dir, checked=True), common.personnel(spark, data_dir, checked=True)
    feed = changes.loaded_by(common.lead_changes(spark, data_dir), now)
    run = join_path(out_dir, _folder(now), f"run={time.time_ns():020d}")
    counts: list[tuple[str, int]] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = join_path(run, name)
        df.write.parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        counts.append((name, written.count()))
        return written

    versions = stored_versions(common.raw_tasks(spark, data_dir))
    tasks = publish("tasks", ingest.clean_tasks(versions, TASK_COLUMNS))
    publish("task_conflicts", ingest.conflicting_tasks(versions, TASK_COLUMNS))
    leads = publish("leads", changes.merge_winners(raw_leads, changes.winning_changes(feed, raw_leads)))
    classified = changes.classify(feed, raw_leads)
    publish("void_changes", classified.where("status = 'void'"))
    publish("unknown_lead_changes", classified.where("status = 'unknown_lead'"))
    publish("lead_rule_breaks", quality.lead_rule_breaks(leads))
    reported = _reported_tasks(tasks, leads, personnel)
    wraps = publish("rejected_wrap_times", reported.where(rejected_wrap_time(F.col("five_9_wrap_time_c"))))
    tiers = publish("rejected_tiers", _reported_tasks(tasks, _leads_with_rejected_tier(leads), personnel).where("lead_id is not null"))
    if rules.strict and (wraps.where("length(five_9_wrap_time_c) = 8").limit(1).count() or tiers.limit(1).count()):
        raise RejectedValues(f"invalid wrap times or tiers; see {run}")
    publish("rep_activity_report", reports.rep_activity_report(tasks, leads, personnel, now, rules, replays=False))
    publish("launch_funnel_report", reports.launch_funnel_report(leads, tasks, common.markets(spark, data_dir), now, funnel_config))
    log.info("nightly run %s: %s", run, ", ".join(f"{n}={k}" for n, k in counts))
    result = spark.createDataFrame(counts, "table_name string, rows long").coalesce(1)
    result.write.parquet(join_path(run, COUNTS))
    return spark.read.schema(result.schema).parquet(join_path(run, COUNTS))


def published(spark: SparkSession, out_dir: str, table: str, as_of=None) -> DataFrame:
    """Table `table` of the last run that was published, or of the last one for `as_of`."""
    pattern = join_path(out_dir, _folder(resolve_as_of(as_of)) if as_of else "as_of=*", "run=*", COUNTS, "_SUCCESS")
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    runs = [f.getPath().getParent().getParent() for f in found]
    if not runs:
        raise FileNotFoundError(f"no published run under {out_dir}")
    return spark.read.parquet(join_path(max(runs, key=lambda r: r.getName()).toString(), table))


def nightly_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the whole refresh into a new folder and return the number of rows per published table."""
    return run_nightly(spark, data_dir, job_folder(spark, "nightly_refresh"), as_of)
