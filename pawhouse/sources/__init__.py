"""Sources: Parquet tables, raw CSV export lines and JDBC tables."""

from pawhouse.sources.tables import (
    SchemaMismatchError, check_declared_schema, declared_columns, ingest_flat, read_flat, read_table,
)

__all__ = ["SchemaMismatchError", "check_declared_schema", "declared_columns", "ingest_flat", "read_flat", "read_table"]
