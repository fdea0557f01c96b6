"""Readers and writers: Parquet tables, headed CSV, the catalog, the upload feed."""

from salarium.sources.tables import (
    create_view,
    list_columns,
    read_csv,
    read_table,
    save_table,
    scan_table,
    shared_dir,
)

__all__ = [
    "create_view", "list_columns", "read_csv", "read_table", "save_table",
    "scan_table", "shared_dir",
]
