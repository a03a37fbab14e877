"""Typed access to the source tables of one folder.

The folder holds either the raw tables (``<name>.parquet``) or those that an
ingest wrote, which are partitioned by month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import date_literal
from lapsekit.sources.tables import (
    LABEL_CUTOFFS,
    day_range,
    read_ingested,
    read_raw,
    typed_labels,
    typed_logs,
    typed_members,
    typed_payments,
)

#: Snapshot cutoffs: the training labels are observed after 2017-01-31, the validation labels after 2017-02-28.
TRAIN_CUTOFF = "2017-01-31"
VALID_CUTOFF = "2017-02-28"
TRAIN_LABELS = "churn_labels"
VALID_LABELS = "churn_labels_v2"


@dataclass(frozen=True)
class Tables:
    """Typed views over the raw or ingested tables in ``tables_dir``."""

    spark: SparkSession
    tables_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def ingested(self, name: str) -> DataFrame | None:
        return read_ingested(self.spark, self.tables_dir, name)

    def payments(self, until=None, after=None) -> DataFrame:
        typed = self.ingested("payment_txns")
        if typed is None:
            return typed_payments(self.raw("payment_txns"), until=until, after=after)
        return day_range(typed, "transaction_date", None, until=until, after=after)

    def logs(self, until=None, after=None, undated: bool = False) -> DataFrame:
        """Listening rows; ingested tables have no ``undated`` ones, those are in quarantine."""
        typed = self.ingested("listening_logs")
        if typed is None:
            return typed_logs(self.raw("listening_logs"), until=until, after=after, undated=undated)
        return day_range(typed, "date", None, until=until, after=after)

    def members(self) -> DataFrame:
        typed = self.ingested("subscribers")
        return typed_members(self.raw("subscribers")) if typed is None else typed

    def labels(self, name: str = TRAIN_LABELS) -> DataFrame:
        """Labels of one file; an ingest puts both files in one table, by cutoff."""
        typed = self.ingested(TRAIN_LABELS)
        if typed is None:
            return typed_labels(self.raw(name))
        return typed_labels(typed.where(F.col("label_cutoff") == date_literal(LABEL_CUTOFFS[name])))

    def train_labels(self) -> DataFrame:
        return self.labels(TRAIN_LABELS)

    def valid_labels(self) -> DataFrame:
        return self.labels(VALID_LABELS)
