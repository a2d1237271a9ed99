"""Surrogate ids that stay stable across loads.

Keys first seen in an earlier batch keep their ids; keys first seen in a later
batch get the next ids, in key order among themselves, even when they sort
before older keys. Over any number of batches this is one dense numbering in
the order (first batch, key), so all batches are numbered in a single
distributed pass instead of a loop over loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.keys import null_safe_equal
from pawhouse.operators.dense_ids import dense_ids


def first_batch_ids(keyed: DataFrame, keys: list[str], batch_col: str, id_col: str,
                    id_type: str = "int") -> DataFrame:
    """One row per distinct ``keys`` of ``keyed`` with its first ``batch_col`` and a stable id.

    ``keyed`` holds (keys..., batch_col) rows; NULL key parts are values of their own.
    """
    firsts = keyed.groupBy(*keys).agg(F.min(batch_col).alias(batch_col))
    return dense_ids(firsts, [F.col(batch_col)] + [F.col(k) for k in keys], id_col, id_type=id_type)


def extend_ids(existing: DataFrame, candidates: DataFrame, keys: list[str], id_col: str,
               id_type: str = "int") -> DataFrame:
    """Existing (keys, id) rows plus new keys of ``candidates`` numbered after the current maximum.

    Returns (keys..., id_col) for every key of ``existing`` or ``candidates``.
    """
    current = existing.select(*keys, id_col)
    new_keys = (
        candidates.select(*keys).distinct().alias("c")
        .join(current.alias("e"), null_safe_equal([F.col(f"c.{k}") for k in keys],
                                                  [F.col(f"e.{k}") for k in keys]), "left_anti")
    )
    # One aggregate value comes back to the driver: the current maximum id.
    start = current.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_ids(new_keys, [F.col(k) for k in keys], "_rank")
    added = numbered.select(*keys, (F.lit(start) + F.col("_rank")).cast(id_type).alias(id_col))
    return current.unionByName(added)


def attach_ids(df: DataFrame, ids: DataFrame, df_keys: list[str], id_keys: list[str], id_col: str,
               how: str = "left") -> DataFrame:
    """Join ``ids`` onto ``df`` by null-safe equality of the paired key columns."""
    cond: Column = null_safe_equal([df[k] for k in df_keys], [ids[k] for k in id_keys])
    return df.join(ids, cond, how).drop(*[ids[k] for k in id_keys])
