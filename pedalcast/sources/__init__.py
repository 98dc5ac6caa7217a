"""Readers and writers: Parquet tables and delivered CSV files."""
from pedalcast.sources.tables import publish_table, read_latest, read_table, table_path, write_table

__all__ = [
    "publish_table",
    "read_latest",
    "read_table",
    "table_path",
    "write_table",
]
