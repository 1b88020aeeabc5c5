"""Live alerts for new leads that nobody has reached in time.

Leads and tasks arrive as one stream of facts about leads. Its state is a row per lead: the lead's
own columns, once they have come, and the time of the earliest successful contact, whichever of them
came first. The latest load time of any task read is the job's clock. A lead whose time is up by that
clock raises an alert; a contact made in time that is read only later withdraws it for good.

Alerts are an append-only log of events, one folder per micro-batch. A micro-batch that is repeated
after a failure replaces its own folder with the same events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesops.functions.dates import ts_literal
from salesops.session import job_folder, join_path
from salesops.streaming.common import (BATCH, read_batch, read_current, read_log, run_to_end, stream_table, use_rocksdb_state,
                                       write_batch)
from salesops.streaming.tasks import CLOCK, CLOCK_SCHEMA, table_source

ALLOWED = dt.timedelta(hours=24)

LEAD_STATE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("owner_id", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()), T.StructField("reached_at", T.TimestampNTZType())])
EVENTS = T.StructType([*LEAD_STATE.fields[:3], T.StructField("alert_at", T.TimestampNTZType()), T.StructField("raised", T.BooleanType())])


def lead_contacts(leads: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per lead id: owner_id, created_date, the earliest successful contact and the latest load time of its tasks."""
    nothing = F.lit(None)
    known = leads.select("id", "owner_id", "created_date", nothing.cast("timestamp_ntz").alias("reached_at"),
                         nothing.cast("timestamp_ntz").alias("loaded_at"))
    contact = F.when(F.col("contact_flag"), F.col("activity_timestamp"))
    made = tasks.select(F.col("who_id").alias("id"), nothing.cast("string").alias("owner_id"),
                        nothing.cast("timestamp_ntz").alias("created_date"), contact.alias("reached_at"), "loaded_at")
    return known.union(made).groupBy("id").agg(
        F.max("owner_id").alias("owner_id"), F.max("created_date").alias("created_date"),
        F.min("reached_at").alias("reached_at"), F.max("loaded_at").alias("seen_through"))


def _after(start: Column, allowed: dt.timedelta) -> Column:
    return start + F.expr(f"INTERVAL {int(allowed.total_seconds())} SECONDS")


def _events(states: DataFrame, earlier: DataFrame, clock: dt.datetime | None, allowed: dt.timedelta) -> DataFrame:
    """The alerts that `states` newly raise by the time `clock` (None: at any time) or withdraw, given the earlier events."""
    alert_at = _after(F.col("created_date"), allowed)
    in_time = F.coalesce(F.col("reached_at") <= alert_at, F.lit(False))
    before = earlier.groupBy(F.col("id").alias("_id")).agg(F.min("raised").alias("stands"))
    due = F.lit(True) if clock is None else alert_at <= ts_literal(clock)
    raise_now = ~in_time & F.col("stands").isNull() & due
    withdraw = in_time & F.coalesce(F.col("stands"), F.lit(False))
    return (states.where("id is not null and created_date is not null").join(before, F.col("id") == F.col("_id"), "left")
            .where(raise_now | withdraw).select("id", "owner_id", "created_date", alert_at.alias("alert_at"), (~in_time).alias("raised")))


def update_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, states: str, events: str,
                  allowed: dt.timedelta = ALLOWED) -> None:
    """Keep one micro-batch's lead states, advance the clock, and write the alerts that this raises or withdraws.

    Looked at are the leads of this batch and those whose time ran out since the batch before; only
    they can change.
    """
    write_batch(batch, states, batch_id)
    written = read_batch(spark, states, batch_id, batch.schema)
    seen = written.agg(F.max("seen_through")).first()[0]
    write_batch(spark.createDataFrame([(seen,)], CLOCK_SCHEMA), join_path(states, CLOCK), batch_id)
    clocks = read_log(spark, join_path(states, CLOCK), CLOCK_SCHEMA).where(F.col(BATCH) <= batch_id)
    clock, before = clocks.agg(F.max("loaded_through"), F.max(F.when(F.col(BATCH) < batch_id, F.col("loaded_through")))).first()
    if clock is None:
        return
    touched = written.select(*LEAD_STATE.fieldNames())
    waiting = F.col("created_date") <= ts_literal(clock - allowed)
    if before is not None:
        waiting &= F.col("created_date") > ts_literal(before - allowed)
    expired = read_current(spark, states, LEAD_STATE, ["id"], upto_batch=batch_id).where(waiting)
    write_batch(_events(touched.union(expired).distinct(), read_log(spark, events, EVENTS).where(F.col(BATCH) < batch_id), clock, allowed),
                events, batch_id)


def start_alerts(spark: SparkSession, leads: str, tasks: str, result: str, checkpoint: str, leads_glob: str | None = None,
                 tasks_glob: str | None = None, max_files_per_trigger: int | None = None, once: bool = True,
                 allowed: dt.timedelta = ALLOWED) -> StreamingQuery:
    """Start the alerts over lead and task files arriving in the folders `leads` and `tasks`.

    With `once` the job reads what is there and stops; otherwise it polls every minute. Progress
    lives in `checkpoint`, and the events under `result`.
    """
    use_rocksdb_state(spark)
    facts = lead_contacts(stream_table(spark, leads, "leads", leads_glob, max_files_per_trigger),
                          stream_table(spark, tasks, "tasks", tasks_glob, max_files_per_trigger))
    states, events = join_path(result, "states"), join_path(result, "events")
    writer = (facts.writeStream.queryName("unreached_lead_alerts").outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_alerts(spark, batch, batch_id, states, events, allowed)))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def end_alerts(spark: SparkSession, result: str, allowed: dt.timedelta = ALLOWED) -> None:
    """Raise the alerts still open once no more input is to come, whatever the clock."""
    states, events = join_path(result, "states"), join_path(result, "events")
    last = read_log(spark, join_path(states, CLOCK), CLOCK_SCHEMA).agg(F.max(BATCH)).first()[0]
    if last is not None:
        earlier = read_log(spark, events, EVENTS).where(F.col(BATCH) <= last)
        write_batch(_events(read_current(spark, states, LEAD_STATE, ["id"]), earlier, None, allowed), events, last + 1)


def read_events(spark: SparkSession, result: str) -> DataFrame:
    """Every alert raised, and every one withdrawn (`raised` is false), with the batch that it came in."""
    return read_log(spark, join_path(result, "events"), EVENTS)


def read_alerts(spark: SparkSession, result: str) -> DataFrame:
    """The alerts that stand: raised and not withdrawn."""
    columns = ["id", "owner_id", "created_date", "alert_at"]
    return read_events(spark, result).groupBy("id").agg(
        *[F.max_by(c, BATCH).alias(c) for c in columns[1:]], F.min("raised").alias("stands")).where("stands").select(*columns)


def unreached_lead_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerts over the lead and task tables to their end and return those that stand."""
    root = job_folder(spark, "unreached_lead_alerts")
    result = join_path(root, "result")
    (leads, leads_glob), (tasks, tasks_glob) = (table_source(spark, data_dir, name) for name in ("leads", "tasks"))
    run_to_end(start_alerts(spark, leads, tasks, result, join_path(root, "checkpoint"), leads_glob, tasks_glob))
    end_alerts(spark, result)
    return read_alerts(spark, result)
