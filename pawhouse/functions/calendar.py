"""Smart date key and calendar parts of a sale day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """yyyymmdd as an integer (2024-03-07 gives 20240307); NULL for a NULL day."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_parts(day: Column) -> list[Column]:
    """date_id, full_date, day, month, year, quarter of a date column."""
    return [
        date_key(day).alias("date_id"),
        day.alias("full_date"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
    ]
