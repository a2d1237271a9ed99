"""Upsert of a dimension: source rows replace target rows of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.keys import null_safe_equal


class DuplicateKeyError(ValueError):
    """The upsert source holds a key more than once."""


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row of ``df`` (NULL is a key value), with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def check_unique_keys(df: DataFrame, keys: list[str], what: str = "upsert source") -> None:
    """Fail with a clear message when ``df`` repeats a key."""
    sample = repeated_keys(df, keys).limit(1).collect()
    if sample:
        raise DuplicateKeyError(f"{what} repeats key {sample[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Target rows whose key is absent from ``source``, plus every ``source`` row.

    A key in the source takes all source values, NULLs included; target rows with
    other keys stay as they are. Keys match null-safely.
    """
    if check:
        check_unique_keys(source, keys)
    source_keys = source.select([F.col(k).alias(f"_src_{k}") for k in keys])
    kept = target.join(
        source_keys,
        null_safe_equal([target[k] for k in keys], [source_keys[f"_src_{k}"] for k in keys]),
        "left_anti",
    )
    return kept.unionByName(source.select(*target.columns))
