"""Incremental listening totals with Structured Streaming."""

from lapsekit.streaming.log_totals import read_latest_totals, run_log_totals_stream, streaming_log_totals

__all__ = ["read_latest_totals", "run_log_totals_stream", "streaming_log_totals"]
