"""Readers for raw delivered files and for tables already landed as Parquet."""

from activity_segments.sources.tables import (
    CITY_FIELDS,
    CLIENT_FIELDS,
    EVENT_FIELDS,
    ANTENNA_FIELDS,
    read_delimited_files,
    read_table,
    scan_lines,
)

__all__ = [
    "ANTENNA_FIELDS",
    "CITY_FIELDS",
    "CLIENT_FIELDS",
    "EVENT_FIELDS",
    "read_delimited_files",
    "read_table",
    "scan_lines",
]
