"""Keep one row per key: the first by an explicit total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key value): the smallest by ``order``.

    Written as ``row_number() = 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most one
    row per key, so a hot key holding a large share of the rows costs no more
    shuffle than any other key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).filter(F.col("_first_rank") == 1).drop("_first_rank")
