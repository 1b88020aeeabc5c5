"""Live rep activity from the task stream: per-day counts and hourly on-time contact counts.

Both jobs drop replayed task ids with Structured Streaming's deduplication state, so a copy
that arrives in a later micro-batch is not counted again, and aggregate with state kept per
output key. Results go out in update mode: every micro-batch upserts the keys it changed into
the result log (see `salesops.streaming.common`), which is how a late task lands in the day or
hour it belongs to however late it arrives.

The hourly job decides lateness per task, from its own `loaded_at` against its
`activity_timestamp`, rather than with a stream watermark: a watermark drops rows by the order
in which they reach the stream, so the result would depend on arrival order. An hour closes
once the latest load time of any task read, late ones included, passes the end of the hour plus
the allowance; it is then emitted to a closed-hours table, and again if a later read changes it.
The hourly table itself stays exact whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesops.functions.dates import hour_start, monday_week, ts_literal, utc_date
from salesops.session import join_path, job_folder
from salesops.streaming.common import (BATCH, read_batch, read_current, read_log, run_to_end, stream_table,
                                       use_rocksdb_state, write_batch)

DAILY_KEYS = ["owner_id", "activity_day"]
DAILY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.StringType()), T.StructField("activity_day", T.DateType()),
    T.StructField("tasks", T.LongType()), T.StructField("contacts", T.LongType()),
    T.StructField("attempts", T.LongType()), T.StructField("talk_minutes", T.DoubleType()),
])

WEEKLY_KEYS = ["owner_id", "activity_week"]
WEEKLY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.StringType()), T.StructField("activity_week", T.DateType()),
    T.StructField("tasks", T.LongType()), T.StructField("contacts", T.LongType()),
])

HOURLY_KEYS = ["owner_id", "window_start"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("tasks", T.LongType()), T.StructField("contacts", T.LongType()),
])

# A task loaded more than this long after it happened is late and kept out of the hourly counts.
LATENESS_ALLOWANCE = dt.timedelta(hours=48)


def daily_activity(tasks: DataFrame) -> DataFrame:
    """Per rep and UTC day: tasks, contacts, attempts and talk minutes, each task counted once.

    Works on a stream or a table alike; tasks without a timestamp have no day and are left out.
    """
    dated = (tasks.where(F.col("activity_timestamp").isNotNull())
                  .select("task_id", "owner_id", "activity_timestamp", "contact_flag",
                          "call_attempt_flag", "call_minutes")
                  .dropDuplicates(["task_id"]))
    return dated.groupBy("owner_id", utc_date("activity_timestamp").alias("activity_day")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("contact_flag"), True)).alias("contacts"),
        F.count(F.when(F.col("call_attempt_flag"), True)).alias("attempts"),
        F.coalesce(F.sum("call_minutes"), F.lit(0.0)).alias("talk_minutes"),
    )


def on_time(allowance: dt.timedelta = LATENESS_ALLOWANCE) -> Column:
    """True when the task was loaded within `allowance` of its activity time; false when late
    or when either time is unknown."""
    limit = F.col("activity_timestamp") + F.expr(f"INTERVAL {int(allowance.total_seconds())} SECONDS")
    return F.coalesce(F.col("loaded_at") <= limit, F.lit(False))


def hourly_contacts(tasks: DataFrame, allowance: dt.timedelta = LATENESS_ALLOWANCE,
                    with_clock: bool = False) -> DataFrame:
    """Per rep and clock hour: on-time tasks and contacts, each task counted once.

    With `with_clock`, late tasks take part without being counted: each row also carries
    `seen_through`, the latest load time among all its tasks, and rows may have no on-time task. Over
    the rows a micro-batch updates, the maximum is the latest load time read, which is the clock that
    closes hours.
    """
    columns = ["task_id", "owner_id", "activity_timestamp", "contact_flag", "loaded_at"]
    rows = tasks if with_clock else tasks.where(on_time(allowance))
    rows = rows.select(*columns, on_time(allowance).alias("timely")).dropDuplicates(["task_id"])
    measures = [F.count_if("timely").alias("tasks"), F.count_if(F.col("timely") & F.col("contact_flag")).alias("contacts")]
    if with_clock:
        measures.append(F.max("loaded_at").alias("seen_through"))
    return rows.groupBy("owner_id", hour_start("activity_timestamp").alias("window_start")).agg(*measures)


CLOCK = "_clock"
CLOCK_SCHEMA = T.StructType([T.StructField("loaded_through", T.TimestampNTZType())])


def _closes(allowance: dt.timedelta):
    return F.col("window_start") + F.expr(
        f"INTERVAL {int((allowance + dt.timedelta(hours=1)).total_seconds())} SECONDS")


def upsert_hours(spark: SparkSession, batch: DataFrame, batch_id: int, result: str, closed: str,
                 allowance: dt.timedelta = LATENESS_ALLOWANCE) -> None:
    """Upsert one micro-batch of hourly counts, advance the job's clock, and emit to `closed/batch_id=<n>`
    the hours closed by now that were not emitted before with these counts.

    When tasks reach the feed in load-time order, every on-time task of an hour is loaded by
    the hour's end plus the allowance, so an hour is complete once the clock passes that point. Otherwise
    a task read later changes the hour, which is then emitted again. Counts never fall, so an
    hour whose counts were emitted before hasn't changed since.
    A replayed batch reads only earlier batches and rewrites the same rows. Both logs are read
    from the oldest hour on that can have closed since the batch before, however long they are.
    """
    write_batch(batch, result, batch_id)
    written = read_batch(spark, result, batch_id, batch.schema)
    seen, oldest = written.agg(F.max("seen_through"), F.min(F.when(F.col("tasks") > 0, F.col("window_start")))).first()
    write_batch(spark.createDataFrame([(seen,)], CLOCK_SCHEMA), join_path(result, CLOCK), batch_id)
    earlier = F.when(F.col(BATCH) < batch_id, F.col("loaded_through"))
    clock, before = (read_log(spark, join_path(result, CLOCK), CLOCK_SCHEMA).where(F.col(BATCH) <= batch_id)
                     .agg(F.max("loaded_through"), F.max(earlier)).first())
    if clock is None or before is oldest is None:
        return
    # What had closed by the clock of the batch before was emitted then, unless this batch brought it.
    wait = allowance + dt.timedelta(hours=1)
    since = [t for t in (before and before - wait, oldest) if t is not None]
    recent = F.col("window_start") >= ts_literal(min(since))
    due = (read_current(spark, result, HOURLY_SCHEMA, HOURLY_KEYS, upto_batch=batch_id)
           .where((F.col("tasks") > 0) & recent & (_closes(allowance) <= ts_literal(clock))))
    emitted = read_log(spark, closed, HOURLY_SCHEMA).where(recent & (F.col(BATCH) < batch_id))
    fresh = due.exceptAll(emitted.select(*due.columns))
    write_batch(fresh, closed, batch_id)


def late_tasks(tasks: DataFrame, allowance: dt.timedelta = LATENESS_ALLOWANCE) -> DataFrame:
    """Tasks kept out of the hourly counts, each once."""
    return tasks.where(~on_time(allowance)).dropDuplicates(["task_id"])


def _upsert_query(agg: DataFrame, result: str, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    writer = (agg.writeStream.queryName(name).outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, batch_id: write_batch(batch, result, batch_id)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def weekly_activity(tasks: DataFrame) -> DataFrame:
    """Per rep and Monday week: tasks and contacts, each task counted once however late it arrives."""
    dated = (tasks.where(F.col("activity_timestamp").isNotNull())
                  .select("task_id", "owner_id", "activity_timestamp", "contact_flag").dropDuplicates(["task_id"]))
    return dated.groupBy("owner_id", monday_week(utc_date("activity_timestamp")).alias("activity_week")).agg(
        F.count(F.lit(1)).alias("tasks"), F.count(F.when(F.col("contact_flag"), True)).alias("contacts"))


def start_weekly_activity(spark: SparkSession, folder: str, result: str, checkpoint: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Start the weekly counts over task files arriving in `folder`, as `start_daily_activity` does the daily ones."""
    use_rocksdb_state(spark)
    tasks = stream_table(spark, folder, "tasks", glob, max_files_per_trigger)
    return _upsert_query(weekly_activity(tasks), result, checkpoint, "rep_weekly_activity", once)


def start_daily_activity(spark: SparkSession, folder: str, result: str, checkpoint: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Start the per-day activity job over task files arriving in `folder`.

    With `once` the job reads what is there and stops (rerun it to catch up); otherwise it
    polls every minute. Progress lives in `checkpoint`: a restart resumes where it stopped.
    """
    use_rocksdb_state(spark)
    tasks = stream_table(spark, folder, "tasks", glob, max_files_per_trigger)
    return _upsert_query(daily_activity(tasks), result, checkpoint, "rep_daily_activity", once)


def read_daily_activity(spark: SparkSession, result: str) -> DataFrame:
    """The current per-rep, per-day table from the job's result log."""
    return read_current(spark, result, DAILY_SCHEMA, DAILY_KEYS)


def start_hourly_contacts(spark: SparkSession, folder: str, result: str, late: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          once: bool = True, allowance: dt.timedelta = LATENESS_ALLOWANCE,
                          closed: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the hourly contact job and its late-task side table over task files in `folder`.

    Two queries share the source, each with its own progress under `checkpoint`: the counts
    upsert their log at `result` and emit closed hours to `closed` (by default a hidden folder
    of the result), and late tasks are appended once each to Parquet at `late`.
    """
    use_rocksdb_state(spark)
    tasks = stream_table(spark, folder, "tasks", glob, max_files_per_trigger)
    closed = closed or join_path(result, "_closed")
    counts = (hourly_contacts(tasks, allowance, with_clock=True).writeStream.queryName("rep_hourly_contacts")
              .outputMode("update").option("checkpointLocation", join_path(checkpoint, "counts"))
              .foreachBatch(lambda batch, batch_id: upsert_hours(spark, batch, batch_id, result, closed, allowance)))
    counts = (counts.trigger(availableNow=True) if once else counts.trigger(processingTime="1 minute")).start()
    late_writer = (late_tasks(tasks, allowance).writeStream.queryName("late_tasks").format("parquet")
                   .option("path", late).option("checkpointLocation", join_path(checkpoint, "late")))
    late_writer = late_writer.trigger(availableNow=True) if once else late_writer.trigger(processingTime="1 minute")
    return counts, late_writer.start()


def read_hourly_contacts(spark: SparkSession, result: str, final_before: dt.datetime | None = None,
                         allowance: dt.timedelta = LATENESS_ALLOWANCE) -> DataFrame:
    """The current hourly table; with `final_before`, only hours that can no longer change by
    then (the hour and the lateness allowance have both passed)."""
    df = read_current(spark, result, HOURLY_SCHEMA, HOURLY_KEYS).where("tasks > 0")
    if final_before is not None:
        df = df.where(_closes(allowance) <= ts_literal(final_before))
    return df


def read_closed_hours(spark: SparkSession, result: str, closed: str | None = None) -> DataFrame:
    """Every hour the job has emitted as closed, with `batch_id` of its emission; of several the last is right."""
    return read_log(spark, closed or join_path(result, "_closed"), HOURLY_SCHEMA)


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream table `name` of a folder of tables from: the table's own
    folder when it is one, else the shared folder limited to its single file."""
    path = join_path(data_dir, f"{name}.parquet")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return data_dir, f"{name}.parquet"
    return path, None


def rep_daily_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-day activity job over the task table to its end and return its result."""
    root = job_folder(spark, "rep_daily_activity_stream")
    folder, glob = table_source(spark, data_dir, "tasks")
    run_to_end(start_daily_activity(spark, folder, join_path(root, "result"),
                                    join_path(root, "checkpoint"), glob))
    return read_daily_activity(spark, join_path(root, "result"))


def rep_weekly_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly activity job over the task table to its end and return its result."""
    root = job_folder(spark, "rep_weekly_activity_stream")
    folder, glob = table_source(spark, data_dir, "tasks")
    run_to_end(start_weekly_activity(spark, folder, join_path(root, "result"), join_path(root, "checkpoint"), glob))
    return read_current(spark, join_path(root, "result"), WEEKLY_SCHEMA, WEEKLY_KEYS)


def rep_hourly_contacts_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly contact job over the task table to its end and return its result."""
    root = job_folder(spark, "rep_hourly_contacts_windowed")
    folder, glob = table_source(spark, data_dir, "tasks")
    for query in start_hourly_contacts(spark, folder, join_path(root, "result"), join_path(root, "late"),
                                       join_path(root, "checkpoint"), glob):
        run_to_end(query)
    return read_hourly_contacts(spark, join_path(root, "result"))
