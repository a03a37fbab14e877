"""Leakage-safe, time-aware subscription-churn analytics on Spark.

The package turns raw subscription tables (labels, payment events, member
records and daily listening counters) into point-in-time feature snapshots,
audits them, prepares train/validation matrices with statistics fitted on the
training snapshot only, trains Spark ML classifiers and scores them with exact
metrics.  Every step is a ``DataFrame -> DataFrame`` function built from
Catalyst built-ins, so the same code runs on a laptop and on a cluster.

Layout:

* ``lapsekit.sources``   -- declared schemas, raw readers, typed views, ingest jobs, sinks
* ``lapsekit.functions`` -- column expressions (date parsing, safe ratios, age cleaning)
* ``lapsekit.operators`` -- feature, preparation, split, metric, profiling and model operators
* ``lapsekit.plans``     -- composed queries and end-to-end jobs over a folder of tables
* ``lapsekit.streaming`` -- incremental listening totals with Structured Streaming
"""

__version__ = "0.1.0"
