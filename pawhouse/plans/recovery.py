"""Sales that lack store or supplier details, completed from other rows with the same e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.plans.fact import REQUIRED_FOR_FACT, matchable
from pawhouse.plans.warehouse import load_batch
from pawhouse.sinks.store import TableStore

KNOWN_BY = {"store_name": "store_email", "store_city": "store_email", "supplier_name": "supplier_email", "supplier_contact": "supplier_email"}


def completed_sales(flat: DataFrame) -> DataFrame:
    """The flat rows that the fact would drop, each missing detail filled with the value most rows of its e-mail hold.

    Ties go to the first value in text order. ``recovered`` tells rows that now have all details.
    """
    dropped = flat.where(" or ".join(f"{c} is null" for c in REQUIRED_FOR_FACT))
    for column, email in KNOWN_BY.items():
        counts = flat.where(F.col(column).isNotNull() & F.col(email).isNotNull()).groupBy(F.col(email).alias("_email"), F.col(column).alias("_value")).agg(
            (-F.count(F.lit(1))).alias("_n"))
        usual = counts.groupBy("_email").agg(F.min(F.struct("_n", "_value")).getField("_value").alias("_value"))
        dropped = dropped.join(usual, F.col(email) == F.col("_email"), "left").withColumn(column, F.coalesce(column, "_value")).drop("_email", "_value")
    complete = F.lit(True)
    for column in KNOWN_BY:
        complete = complete & F.col(column).isNotNull()
    return dropped.withColumn("recovered", complete)


def recover_dropped_sales(store: TableStore, flat: DataFrame) -> DataFrame:
    """Load ``flat`` with its incomplete sales completed, and return these.

    Completed and complete rows are one batch: equal sales of both count
    together, stores and suppliers come before their sales, and a rerun adds nothing.
    """
    store.write("completed_sales", completed_sales(flat))
    found = store.read("completed_sales")
    load_batch(store, matchable(flat).unionByName(found.where("recovered").select(flat.columns)))
    return found.select("source_file", "id", *KNOWN_BY, "sale_total_price", "recovered")
