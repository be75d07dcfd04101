"""Readers and writers: landed CSV files, the Parquet trips table, JDBC,
CSV staging and versioned report tables."""
from tripweave.sources.tables import append_trips, read_trips_table, write_bounded_files

__all__ = [
    "append_trips",
    "read_trips_table",
    "write_bounded_files",
]
