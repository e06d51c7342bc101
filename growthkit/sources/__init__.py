"""Typed readers: Parquet tables, CSV exports and day-sharded web events."""

from growthkit.sources.tables import SCHEMAS, read_table, table_path
from growthkit.sources.csv_files import read_csv_typed, read_applications_csv
from growthkit.sources.shards import read_web_shards, load_web_events

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "read_csv_typed",
    "read_applications_csv",
    "read_web_shards",
    "load_web_events",
]
