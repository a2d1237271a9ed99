"""Reusable warehouse operators composed from Spark DataFrame operations."""

from pawhouse.operators.dense_ids import dense_ids
from pawhouse.operators.idempotent_append import content_counts, merged_copies, missing_copies, rows_to_append
from pawhouse.operators.keep_first import keep_first
from pawhouse.operators.stable_ids import extend_ids, first_batch_ids
from pawhouse.operators.upsert import DuplicateKeyError, check_unique_keys, repeated_keys, upsert

__all__ = [
    "dense_ids", "content_counts", "merged_copies", "missing_copies", "rows_to_append", "keep_first", "extend_ids",
    "first_batch_ids", "DuplicateKeyError", "check_unique_keys", "repeated_keys", "upsert",
]
