"""Exact decimal measures: rounded totals and half-up means.

Money stays decimal from the scan to the last projection. A mean is computed
from a decimal sum and a row count, so partial sums can be combined across
stages (and pre-aggregated before a join) without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL_TYPE = T.DecimalType(21, 2)
MEAN_TYPE = T.DecimalType(11, 2)


def rounded_total(total: Column) -> Column:
    """A decimal(10,2) sum rounded half-up to 2 decimals, typed decimal(21,2)."""
    return F.round(total, 2).cast(TOTAL_TYPE)


def mean_half_up(total: Column, count: Column) -> Column:
    """total / count rounded half-up to 6 decimals, then half-up to 2; NULL when count is 0.

    decimal(38,2) / decimal(20,0) has result scale 6, and Spark rounds a decimal
    quotient half-up to its result scale, which is exactly the first rounding.
    """
    quotient = total.cast(T.DecimalType(38, 2)) / count.cast(T.DecimalType(20, 0))
    return F.when(count > 0, F.round(quotient, 2)).cast(MEAN_TYPE)
