"""Readers and writers: Parquet tables, file discovery, census CSV, report files."""

from urbangrid.sources.files import matching_paths, read_matching
from urbangrid.sources.sinks import read_report_csv, write_report_csv, write_table
from urbangrid.sources.tables import read_table

__all__ = [
    "matching_paths", "read_matching", "read_report_csv", "write_report_csv",
    "write_table", "read_table",
]
