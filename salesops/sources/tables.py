"""Reading the input tables and the checks the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.session import join_path
from salesops.sources.schemas import KEYS, SCHEMAS


class SchemaError(ValueError):
    """A table lacks a declared column or has it with another type."""


class KeyViolation(ValueError):
    """A key that must be unique and non-null is not."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at `path` with the declared schema of table `name`.

    The file schema is checked first (only footers are read): a declared column that is missing,
    or present with another type, stops the job instead of silently reading as null.
    """
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaError(f"{name} at {path} lacks columns {missing}")
    wrong = [f"{f.name}: {found[f.name].simpleString()} (want {f.dataType.simpleString()})"
             for f in declared.fields if found[f.name] != f.dataType]
    if wrong:
        raise SchemaError(f"{name} at {path} has columns of other types: {wrong}")
    return spark.read.schema(declared).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder holding one `<name>.parquet` per table."""
    return read_table(spark, table_path(data_dir, name), name)


def distinct_rows(df: DataFrame, key: str, columns=None) -> DataFrame:
    """One row per key for a table whose repeated keys are exact copies (replays).

    Pass the columns needed downstream: they are selected before the rows are made distinct,
    so only they are read from Parquet and shuffled, and the distinct runs as a hash aggregate
    on those columns. Because repeated keys are exact copies, distinct rows over any column set
    that includes the key are one row per key.
    """
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        df = df.select(*cols)
    return df.distinct()


def distinct_tasks(tasks: DataFrame, columns=None) -> DataFrame:
    """Tasks with replayed rows removed, optionally narrowed to `columns` first."""
    return distinct_rows(tasks, KEYS["tasks"], columns)


def distinct_changes(changes: DataFrame, columns=None) -> DataFrame:
    """Lead changes with replayed rows removed, optionally narrowed to `columns` first."""
    return distinct_rows(changes, KEYS["lead_changes"], columns)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or repeat, with their number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col(key).isNull() | (F.col("rows") > 1)))


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Stop unless `key` is non-null and unique in `df` (one aggregation over the key)."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise KeyViolation(f"{table}.{key} must be unique and non-null; found {sample}")
