"""Publishing: Parquet table folders and JDBC tables behind one small interface."""

from hoodlens.sinks.tables import (
    JdbcTables, ParquetTables, TableStore, default_store, materialize,
)

__all__ = ["JdbcTables", "ParquetTables", "TableStore", "default_store", "materialize"]
