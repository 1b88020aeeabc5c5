"""Pieces shared by the streaming jobs: the file stream of a table, the upsert log every job
writes its results to, and running a job to the end of its input.

Results are kept as an upsert log: each micro-batch writes the rows it changed, whole, into
`batch_id=<n>` under the result folder, and the current table is the latest row per key over
the log. A micro-batch that is replayed after a failure rewrites its own folder with the same
rows, and Structured Streaming's checkpoint (offsets plus state) makes every other batch run
exactly once, so a restart neither loses nor double-counts input. `compact_log` folds the log
into a base version that readers start from, so a reader scans only the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesops.session import join_path
from salesops.sources import SchemaError
from salesops.sources.schemas import SCHEMAS

# State of dedup and aggregation grows with the keys seen; RocksDB keeps it on executor disk
# (and in the checkpoint) instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "batch_id"
# Hidden folder of a log holding its compacted versions; Spark's readers skip names starting "_".
BASE = "_base"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of table `name` arriving in `folder` or its subfolders (optionally only
    those matching `glob`), read as a stream with the declared schema.

    The files present at start are checked first: a declared column they lack stops the job,
    since the stream would otherwise read it as null.
    """
    schema = SCHEMAS[name]
    batch = spark.read.option("recursiveFileLookup", "true")
    if glob:
        batch = batch.option("pathGlobFilter", glob)
    found = set(batch.parquet(folder).schema.fieldNames())
    missing = [f for f in schema.fieldNames() if f not in found]
    if missing:
        raise SchemaError(f"{name} files in {folder} lack columns {missing}")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of the log, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(join_path(folder, f"{BATCH}={batch_id}"))


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The rows of one micro-batch as written; using the batch itself again would update its state again."""
    return spark.read.schema(schema).parquet(join_path(folder, f"{BATCH}={batch_id}"))


def read_log(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every row of an upsert log with its `batch_id`; empty if nothing was written yet."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], with_batch)
        raise


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the largest batch_id for each key (null keys are keys too)."""
    value_cols = [c for c in log.columns if c not in keys and c != BATCH]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def latest_base(spark: SparkSession, folder: str) -> int | None:
    """The batch number of the newest complete compacted base of a log, if any."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(join_path(folder, BASE))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(base)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def _versions(spark: SparkSession, folder: str, schema, seed: DataFrame | None,
              upto_batch: int | None = None) -> DataFrame:
    """Seed rows (batch -1), the newest compacted base and the log batches after it, up to
    `upto_batch` when given; only the folders of those batches are read."""
    log = read_log(spark, folder, schema)
    if upto_batch is not None:
        log = log.where(F.col(BATCH) <= upto_batch)
    upto = latest_base(spark, folder)
    if upto is not None and (upto_batch is None or upto <= upto_batch):
        base = spark.read.schema(schema).parquet(join_path(folder, BASE, f"upto={upto}"))
        log = base.withColumn(BATCH, F.lit(upto).cast("long")).unionByName(log.where(F.col(BATCH) > upto))
    if seed is not None:
        log = seed.select(*schema.fieldNames(), F.lit(-1).cast("long").alias(BATCH)).unionByName(log)
    return log


def read_current(spark: SparkSession, folder: str, schema, keys: list[str],
                 seed: DataFrame | None = None, upto_batch: int | None = None) -> DataFrame:
    """The current table of an upsert log: the latest row per key over `seed` (a starting
    table, ranked below every batch), the newest compacted base and the batches after it, up to
    `upto_batch` when given."""
    versions = _versions(spark, folder, schema, seed, upto_batch)
    return latest_per_key(versions, keys).select(*schema.fieldNames())


def compact_log(spark: SparkSession, folder: str, schema, keys: list[str], upto_batch: int,
                seed: DataFrame | None = None) -> None:
    """Fold the log up to `upto_batch` into one base version, so that readers scan it instead
    of every earlier batch. The base goes to a hidden folder of the log (`_base/upto=<n>`);
    readers take only bases whose write completed, and nothing written earlier is removed.
    Run it from a separate job while the stream keeps writing later batches."""
    upto = latest_base(spark, folder)
    if upto is not None and upto >= upto_batch:
        return
    folded = latest_per_key(_versions(spark, folder, schema, seed, upto_batch), keys)
    folded.select(*schema.fieldNames()).write.mode("overwrite").parquet(
        join_path(folder, BASE, f"upto={upto_batch}"))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
