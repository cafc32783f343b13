"""Table readers, typed ingest with quarantine, and tables that survive a stopped job."""

from workforce.sources.tables import (
    read_parquet_or_none,
    read_table,
    spread_narrow_input,
    table_path,
    tasks_for,
)

__all__ = ["read_parquet_or_none", "read_table", "spread_narrow_input", "table_path", "tasks_for"]
