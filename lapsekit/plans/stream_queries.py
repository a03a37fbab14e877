"""The streaming listening-totals query run to completion over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsekit.plans.context import TRAIN_CUTOFF
from lapsekit.session import checkpoint_dir
from lapsekit.streaming.log_totals import compact_totals, read_latest_totals, run_log_totals_stream


def stream_log_totals(spark: SparkSession, tables_dir: str, cutoff=TRAIN_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Run the totals stream over the log files present now and return the resulting totals.

    With an ``out_dir`` of an earlier run, only files that arrived since are read:
    progress is kept there beside the totals, and older batches are merged.
    """
    out_dir = out_dir or f"{checkpoint_dir(spark)}/stream-log-totals-{uuid.uuid4().hex}"
    run_log_totals_stream(spark, f"{tables_dir}/listening_logs.parquet", f"{out_dir}/totals", cutoff, checkpoint=f"{out_dir}/progress").awaitTermination()
    compact_totals(spark, f"{out_dir}/totals")
    return read_latest_totals(spark, f"{out_dir}/totals")
