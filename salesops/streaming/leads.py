"""The lead change feed applied continuously: each micro-batch upserts the leads it changed.

The starting lead snapshot is a static table; the change feed is a stream. Changes whose value
parses feed a streaming aggregation that keeps, per lead
and field, the maximum of (changed_at, change_id, value): a change that arrives after a later
one for the same field loses to it, a replayed change changes nothing, and the outcome does
not depend on arrival order or batch sizes, so the final table equals the batch merge with
every change counted.

The state is one row per lead with a winner column per field, so in update mode a micro-batch
hands over every winning change so far of each lead it touched. Only these few rows meet the
snapshot, once: those later than the lead's snapshot row are applied to it and the new version is written to the lead log
(`salesops.streaming.common`); the log is only read by readers, never by the stream.
Unknown-lead and unparseable changes go to a side table by a second query over the same feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesops.operators.changes import EDITABLE, classify, merge_per_lead, valid_changes
from salesops.plans import common
from salesops.session import join_path, job_folder
from salesops.sources.schemas import LEADS
from salesops.streaming.common import (compact_log, read_current, run_to_end, stream_table,
                                       use_rocksdb_state, write_batch)
from salesops.streaming.tasks import table_source

REJECTED = ("void", "unknown_lead")


def lead_winners(changes: DataFrame) -> DataFrame:
    """Per lead, one column per editable field holding the valid change with the latest
    changed_at, ties to the larger change_id, as a struct (changed_at, change_id, value); NULL
    where no valid change touched the field."""
    change = F.struct("changed_at", "change_id", "value")
    return valid_changes(changes).groupBy("lead_id").agg(
        *[F.max(F.when(F.col("field") == F.lit(f), change)).alias(f) for f in EDITABLE])


def upsert_batch(snapshot: DataFrame, log: str, winners: DataFrame, batch_id: int) -> None:
    """Rebuild the leads touched by one micro-batch from their snapshot rows and every winning
    change so far (the state hands over all of a touched lead's fields), and log them. The
    lead log is never read back here, so a batch costs the same however long the stream ran;
    a replay of the batch writes the same rows. The batch is used once, since using it again
    would compute it, and the state updates behind it, again."""
    write_batch(merge_per_lead(snapshot, winners, "inner"), log, batch_id)


def start_lead_change_merge(spark: SparkSession, snapshot: DataFrame, folder: str, log: str,
                            rejected: str, checkpoint: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None, once: bool = True
                            ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the merge of change files arriving in `folder` into the lead log at `log`, and the
    side table of rejected changes at `rejected`. Progress lives under `checkpoint`."""
    use_rocksdb_state(spark)
    changes = stream_table(spark, folder, "lead_changes", glob, max_files_per_trigger)
    merge = (lead_winners(changes).writeStream.queryName("lead_change_merge").outputMode("update")
             .option("checkpointLocation", join_path(checkpoint, "merge"))
             .foreachBatch(lambda batch, batch_id: upsert_batch(snapshot, log, batch, batch_id)))
    side = (classify(changes, snapshot).where(F.col("status").isin(*REJECTED)).dropDuplicates(["change_id"]).writeStream.queryName("rejected_changes")
            .format("parquet").option("path", rejected)
            .option("checkpointLocation", join_path(checkpoint, "rejected")))
    if once:
        merge, side = merge.trigger(availableNow=True), side.trigger(availableNow=True)
    else:
        merge, side = merge.trigger(processingTime="1 minute"), side.trigger(processingTime="1 minute")
    return merge.start(), side.start()


def read_leads(spark: SparkSession, snapshot: DataFrame, log: str) -> DataFrame:
    """The current lead table: the latest version of every lead, one row per lead."""
    return read_current(spark, log, LEADS, ["id"], seed=snapshot)


def compact_leads(spark: SparkSession, snapshot: DataFrame, log: str, upto_batch: int) -> None:
    """Fold the lead log up to `upto_batch` into a full lead table that readers start from."""
    compact_log(spark, log, LEADS, ["id"], upto_batch, seed=snapshot)


def lead_changes_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the change merge over the whole change table and return the resulting lead table."""
    root = job_folder(spark, "lead_changes_stream_merge")
    snapshot = common.leads(spark, data_dir)
    folder, glob = table_source(spark, data_dir, "lead_changes")
    for query in start_lead_change_merge(spark, snapshot, folder, join_path(root, "leads"),
                                         join_path(root, "rejected"), join_path(root, "checkpoint"), glob):
        run_to_end(query)
    return read_leads(spark, snapshot, join_path(root, "leads"))
