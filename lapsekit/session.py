"""Spark session helpers for scripts and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lapsekit") -> SparkSession:
    """A local session tuned for small tables (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    Every executor must reach it, so a cluster session without that setting is an
    error.  A local session without it gets one fresh temporary folder.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lapsekit-ckpt-"))
    return context.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a fresh folder for the job ``name`` beside the intermediate tables."""
    return out_dir or f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written_copy(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as parquet under the shared checkpoint folder and read it back.

    The copy has a short lineage: later actions and re-tried tasks read the
    written files instead of recomputing the joins and aggregations behind
    ``df``, and it costs one computation (``Dataset.checkpoint`` without a
    cache computes its input twice).
    """
    path = output_dir(df.sparkSession, None, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
