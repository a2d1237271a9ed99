"""Sinks: versioned Parquet tables and relational databases over JDBC."""

from pawhouse.sinks.store import TableStore

__all__ = ["TableStore"]
