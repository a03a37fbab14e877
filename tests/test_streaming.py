"""Streaming totals equal the batch totals, also across a stop and restart."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from lapsekit.operators.listening import running_totals
from lapsekit.plans.context import Tables
from lapsekit.streaming.log_totals import compact_totals, read_latest_totals, run_log_totals_stream


def _same(a, b):
    """Equal rows; the double sums may differ in the last bits because rows are added in another order."""
    exact = [c for c in a.columns if c != "TOTAL_SECS_SUM"]
    if a.select(exact).exceptAll(b.select(exact)).count() or b.select(exact).exceptAll(a.select(exact)).count():
        return False
    j = a.alias("a").join(b.alias("b"), "msno")
    bad = j.where(~F.col("a.TOTAL_SECS_SUM").eqNullSafe(F.col("b.TOTAL_SECS_SUM")) & (
        F.abs(F.col("a.TOTAL_SECS_SUM") - F.col("b.TOTAL_SECS_SUM")) > 1e-6 * F.greatest(
            F.abs(F.col("a.TOTAL_SECS_SUM")), F.abs(F.col("b.TOTAL_SECS_SUM")), F.lit(1.0))))
    return bad.count() == 0


def test_stream_equals_batch_across_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(base, d) for d in ("src", "out", "ckpt"))
    raw = Tables(spark, sf001).raw("listening_logs")
    # split the rows into arriving files: first half, then the rest
    parts = raw.withColumn("_p", F.abs(F.hash("msno", "date")) % 4)
    for i in range(2):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    files = [os.path.join(src, f"part{i}", f) for i in range(2) for f in os.listdir(os.path.join(src, f"part{i}"))
             if f.endswith(".parquet")]
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"logs-{i}.parquet"))
    q = run_log_totals_stream(spark, landing, out, "2017-01-31", checkpoint=ckpt)
    q.awaitTermination()
    for i in range(2, 4):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        for f in os.listdir(os.path.join(src, f"part{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f"part{i}", f), os.path.join(landing, f"logs-{i}.parquet"))
    q = run_log_totals_stream(spark, landing, out, "2017-01-31", checkpoint=ckpt)
    q.awaitTermination()
    streamed = read_latest_totals(spark, out)
    batch = running_totals(Tables(spark, sf001).logs(), "2017-01-31")
    assert _same(streamed, batch.select(*streamed.columns))


def test_compaction_changes_no_total_and_survives_a_stop(spark, sf0001, tmp_path):
    out = f"{tmp_path}/totals"
    totals = running_totals(Tables(spark, sf0001).logs(), "2017-01-31")
    users = F.pmod(F.hash("msno"), F.lit(7))

    def write_batch(k: int) -> None:
        """Batch k changes the users of two remainders."""
        totals.where(users.isin(k % 7, (k + 1) % 7)).withColumn("DATE_COUNT", F.lit(k).cast("long")).write.parquet(f"{out}/batch={k}")

    def counts() -> dict:
        return {r["msno"]: r["DATE_COUNT"] for r in read_latest_totals(spark, out).collect()}

    for k in range(9):
        write_batch(k)
    before = counts()
    totals.limit(3).withColumn("batch", F.lit(99).cast("long")).write.parquet(f"{out}_base/7")  # what a stopped run left behind
    assert counts() == before and set(before.values()) == {3, 4, 5, 6, 7, 8}
    assert compact_totals(spark, out) == 7 and counts() == before and compact_totals(spark, out) == 7
    plan = read_latest_totals(spark, out)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch[^\]]* > 7", plan)  # folders of merged batches are not read
    write_batch(9)
    write_batch(10)
    later = counts()
    assert compact_totals(spark, out) == 9 and counts() == later and max(later.values()) == 10
