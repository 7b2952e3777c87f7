"""Readers for the formats the jobs consume."""

from fieldbook.sources.files import (
    CSV_OPTIONS,
    count_data_files,
    list_subdirectories,
    read_csv,
    read_json,
    read_lines,
    read_parquet,
)

__all__ = [
    "CSV_OPTIONS",
    "count_data_files",
    "list_subdirectories",
    "read_csv",
    "read_json",
    "read_lines",
    "read_parquet",
]
