"""Declared schemas, raw readers, typed views, ingest jobs and sinks."""

from lapsekit.sources.tables import (
    RAW_SCHEMAS,
    SOURCE_TABLES,
    read_raw,
    typed_labels,
    typed_logs,
    typed_members,
    typed_payments,
)

__all__ = [
    "RAW_SCHEMAS",
    "SOURCE_TABLES",
    "read_raw",
    "typed_labels",
    "typed_logs",
    "typed_members",
    "typed_payments",
]
