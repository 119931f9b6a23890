"""Incremental loads and running counts over arriving monthly files."""

from farebox.streaming.files import (
    ingest_new_files,
    monthly_counts_stream,
    read_ingested,
    read_monthly_counts,
    start_ingest,
    start_monthly_counts,
)

__all__ = [
    "ingest_new_files",
    "monthly_counts_stream",
    "read_ingested",
    "read_monthly_counts",
    "start_ingest",
    "start_monthly_counts",
]
