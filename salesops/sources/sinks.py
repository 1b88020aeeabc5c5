"""Writing result tables: partitioned Parquet that a rerun replaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from salesops.functions.dates import month_start

# Rows per output file: bounds file size however many rows one task holds for a partition.
MAX_RECORDS_PER_FILE = 5_000_000


def activity_month(ts: Column) -> Column:
    """First day of the month of a timestamp, the partition value of the task tables."""
    return month_start(ts)


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                      mode: str = "overwrite") -> None:
    """Write `df` as Parquet at `path`, split into folders by `partition_by`.

    With the default mode a rerun replaces the table. Only partitions present in `df` are
    rewritten when the session sets `spark.sql.sources.partitionOverwriteMode` to dynamic;
    otherwise the whole table is replaced. Rows are rebalanced by partition value first: small
    values go to few files, and a value holding a large share of the rows is still written by
    many tasks in parallel.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if columns:
        df = df.hint("rebalance", *columns)
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*columns).parquet(path)
