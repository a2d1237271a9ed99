"""Load reports: repeated rows, late days, first sales, attribute changes and fan-out cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.calendar import date_key
from pawhouse.plans import dims


def repeated_rows_by_file(flat: DataFrame) -> DataFrame:
    """Per export file: rows, distinct row numbers and the exact copies a load must drop."""
    return flat.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    ).select("source_file", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("extra_copies"))


def _rows_per_day(flat: DataFrame, name: str) -> DataFrame:
    return (
        flat.filter(F.col("sale_date").isNotNull())
        .groupBy(date_key(F.col("sale_date")).alias("date_id"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def late_dates_affected(base: DataFrame, late: DataFrame) -> DataFrame:
    """Sale days of the later batch that already hold base rows, with both row counts."""
    return _rows_per_day(base, "base_rows").join(_rows_per_day(late, "late_rows"), "date_id").select(
        "date_id", "base_rows", "late_rows"
    )


def keep_first_sale_per_customer(flat: DataFrame) -> DataFrame:
    """Per customer: its first sale by (sale date NULL last, file, row number) and its row count.

    One aggregation does both: the minimum of a struct whose fields are the
    order followed by the wanted values, next to a count. Partial aggregation
    keeps one candidate per customer per map task, so hot customers are cheap.
    """
    first = F.min(F.struct(
        F.col("sale_date").isNull().alias("no_date"), F.col("sale_date").alias("sale_date"),
        F.col("source_file").alias("source_file"), F.col("id").alias("id"),
        F.col("customer_email").alias("customer_email"), F.col("sale_total_price").alias("sale_total_price"),
    ))
    return (
        flat.filter(F.col("sale_customer_id").isNotNull())
        .groupBy(F.col("sale_customer_id").alias("customer_id"))
        .agg(first.alias("f"), F.count(F.lit(1)).alias("sales"))
        .select("customer_id", "f.sale_date", "f.source_file", "f.id", "f.customer_email", "f.sale_total_price",
                "sales")
    )


CHANGE_COLUMNS = ["first_name", "last_name", "age", "email", "country", "postal_code", "pet_type", "pet_name"]


def customer_changes(old: DataFrame, new: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """Per customer in both and attribute: old and new value as text where they differ (NULL-safe)."""
    o, n = old.alias("o"), new.alias("n")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").cast("string").alias("old_value"),
                 F.col(f"n.{c}").cast("string").alias("new_value"),
                 F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")).alias("same"))
        for c in columns
    ])
    return (
        o.join(n, F.col("o.customer_id") == F.col("n.customer_id"))
        .select(F.col("o.customer_id").alias("customer_id"), F.explode(pairs).alias("v"))
        .filter(~F.col("v.same"))
        .select("customer_id", "v.column_name", "v.old_value", "v.new_value")
    )


def customer_changes_between(base: DataFrame, late: DataFrame) -> DataFrame:
    """Attribute changes that the later batch brings to the customer dimension."""
    cols = ["customer_id", *CHANGE_COLUMNS]
    old = dims.customers_with_breed_text(base).select(*cols)
    new = dims.customers_with_breed_text(late).select(*cols)
    return customer_changes(old, new)


def fanout_inflation_by_store(exact_fact: DataFrame, blank_fact: DataFrame) -> DataFrame:
    """Per store: fact rows and revenue that blank-state matching adds over exact matching."""
    def per_store(fact: DataFrame, rows: str, revenue: str) -> DataFrame:
        return fact.groupBy("store_id").agg(F.count(F.lit(1)).alias(rows), F.sum("sale_total_price").alias(revenue))

    b = per_store(blank_fact, "blank_rows", "blank_revenue")
    e = per_store(exact_fact, "exact_rows", "exact_revenue")
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        b.join(e, "store_id", "left")
        .select(
            "store_id",
            (F.col("blank_rows") - F.coalesce(F.col("exact_rows"), F.lit(0))).alias("extra_rows"),
            (F.coalesce(F.col("blank_revenue"), zero) - F.coalesce(F.col("exact_revenue"), zero))
            .cast("decimal(20,2)").alias("extra_revenue"),
        )
        .filter(F.col("extra_rows") > 0)
    )
