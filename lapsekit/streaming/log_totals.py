"""Per-user listening totals maintained as log files arrive.

The stream reads raw log files with the declared schema (file source), types
them, keeps rows dated on or before the cutoff and keeps per-user running
totals in the state store: row count, first/last day and four sums -- all of
them merge by addition or max/min, so the streaming result equals the batch
aggregation over the same rows.  Rows have no event-time order that would
bound lateness, so there is no watermark: state is keyed by user and a late
row simply updates its user's totals.

Progress lives in the checkpoint folder: after a stop, restarting with the
same checkpoint resumes at the first unprocessed file without losing or
double counting rows.  Every micro-batch writes the new totals of the users
that it changed into its own ``batch=<id>`` folder (a replayed batch rewrites
the same folder with the same content); :func:`read_latest_totals` takes each
user's newest row.  :func:`compact_totals` merges older batches into a base
table, so that readers open few files however long the stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsekit.operators.listening import RUNNING_TOTAL_COLUMNS, running_total_aggregates
from lapsekit.session import checkpoint_dir
from lapsekit.sources.sinks import write_table
from lapsekit.sources.tables import RAW_SCHEMAS, typed_logs


def streaming_log_totals(spark: SparkSession, source: str, cutoff, max_files_per_trigger: int = 1000) -> DataFrame:
    """The streaming aggregation (not started) over the raw log files of ``source``.

    ``source`` is one file or a folder; files in folders below it count too.
    """
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["listening_logs"]).option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true").parquet(source)
    )
    rows = typed_logs(raw).where(F.col("date") <= F.lit(str(cutoff)).cast("date"))
    return rows.groupBy("msno").agg(*running_total_aggregates())


def _writer(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write_batch


def run_log_totals_stream(spark: SparkSession, source: str, out_dir: str, cutoff, checkpoint: str | None = None,
                          max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the totals stream writing to ``out_dir``; with ``available_now`` it stops after the files present."""
    checkpoint = checkpoint or f"{checkpoint_dir(spark)}/log-totals-{uuid.uuid4().hex}"
    agg = streaming_log_totals(spark, source, cutoff, max_files_per_trigger)
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_writer(out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _base_version(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch that the newest finished base table holds."""
    try:
        return spark.read.parquet(f"{out_dir}_versions").agg(F.max("version")).first()[0]
    except AnalysisException:  # never compacted
        return None


def _newest_rows(spark: SparkSession, out_dir: str, version: int | None, until: int | None = None) -> DataFrame:
    """Each user's newest row with its ``batch``, from the base table of ``version`` and the batches after it."""
    rows = spark.read.parquet(out_dir).withColumn("batch", F.col("batch").cast("long"))
    if until is not None:
        rows = rows.where(F.col("batch") <= until)
    if version is not None:
        rows = rows.where(F.col("batch") > version).unionByName(spark.read.parquet(f"{out_dir}_base/{version}"))
    return rows.groupBy("msno").agg(F.max_by(F.struct(*RUNNING_TOTAL_COLUMNS), F.col("batch")).alias("t"), F.max("batch").alias("batch")).select("msno", "t.*", "batch")


def compact_totals(spark: SparkSession, out_dir: str) -> int | None:
    """Merge all batches but the newest, which may still be written, into a new base table; returns its version.

    The base table is written beside the batches and counts only once its
    version is noted, so readers see the old or the new one whole, and a stop
    halfway loses nothing.  Batches and base tables up to the version before are
    not read any more; they are left for their owner to delete.
    """
    version = _base_version(spark, out_dir)
    until = spark.read.parquet(out_dir).agg(F.max("batch").cast("long")).first()[0] - 1
    if until <= (-1 if version is None else version):
        return version
    write_table(_newest_rows(spark, out_dir, version, until), f"{out_dir}_base/{until}")
    spark.createDataFrame([(until,)], "version long").coalesce(1).write.mode("append").parquet(f"{out_dir}_versions")
    return until


def read_latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each user's totals as of the newest micro-batch that changed them."""
    return _newest_rows(spark, out_dir, _base_version(spark, out_dir)).drop("batch")
