"""The sales fact written in one partition per day, which later batches add to.

A batch is compared only with the loaded rows of its own days, found by
partition pruning, and its new rows become new files in those days' partitions.
Files of other days are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawhouse.operators.idempotent_append import rows_to_append
from pawhouse.plans.fact import with_sale_ids
from pawhouse.schemas import FACT_CONTENT_COLUMNS, WAREHOUSE_SCHEMAS
from pawhouse.sinks.store import TableStore

DAILY_FACT = "fact_sales_by_day"
_FIELDS = {f.name: f for f in WAREHOUSE_SCHEMAS["fact_sales"].fields}
_SCHEMA = T.StructType([f for name, f in _FIELDS.items() if name != "date_id"] + [_FIELDS["date_id"]])


def _on_days_of(days: DataFrame) -> F.Column:
    """A static filter on the days of a batch: at most one value per day of the calendar that it spans."""
    found = [r[0] for r in days.select("date_id").distinct().collect()]
    known = F.col("date_id").isin([d for d in found if d is not None])
    return known | F.col("date_id").isNull() if None in found else known


def load_days(store: TableStore, content: DataFrame, days: DataFrame) -> None:
    """Append the rows of ``content`` that the fact does not hold yet; ``days`` lists their ``date_id`` without a join.

    Rows without a sale day have a partition of their own.
    """
    loaded = read_days(store)
    new, first_id = content, 1
    if loaded is not None:
        new = rows_to_append(loaded.where(_on_days_of(days)), content, FACT_CONTENT_COLUMNS)
        first_id = 1 + (loaded.agg(F.max("sale_id")).first()[0] or 0)
    store.append(DAILY_FACT, with_sale_ids(new.hint("rebalance", "date_id"), first_id), partition_by="date_id")


def read_days(store: TableStore) -> DataFrame | None:
    return store.read_loads(DAILY_FACT, schema=_SCHEMA)


def day_counts(store: TableStore) -> DataFrame:
    """date_id, n_rows and revenue of every partition."""
    return read_days(store).groupBy("date_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("sale_total_price").alias("revenue"))
