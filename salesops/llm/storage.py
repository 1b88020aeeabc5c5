"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesops.session import job_folder, join_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` into the cluster's shared checkpoint folder and return it as read from there.

    Later steps then depend on these files alone, and Spark knows their true size when it
    chooses how to join.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of a folder that holds one `<name>.parquet` per table."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
