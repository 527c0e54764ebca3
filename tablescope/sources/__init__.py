"""Sources and sinks: Parquet tables, uploaded exports, CSV/JSON/Parquet files, dataset storage."""

from tablescope.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
