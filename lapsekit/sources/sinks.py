"""Writers for tables, CSV reports and JSON result records (all overwrite on rerun)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table at ``path``, replaced on rerun."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def saved_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read from there."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A small report as one CSV file with a header (``path`` is a folder)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """One JSON result record (nested values allowed) as a one-line JSON file under ``path``."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
