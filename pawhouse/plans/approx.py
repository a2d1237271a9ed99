"""Approximate sales statistics with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are built per map task and merged, so a hot store or month is
summarised in bounded memory instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1 %, so a 5 % bound is five deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_store(flat: DataFrame) -> DataFrame:
    """store_name, customers: estimated distinct buying customers per store name."""
    rows = flat.filter(F.col("store_name").isNotNull() & F.col("sale_customer_id").isNotNull())
    return rows.groupBy("store_name").agg(
        F.approx_count_distinct("sale_customer_id", DISTINCT_RSD).cast("long").alias("customers")
    )


def approx_distinct_customers_by_month(fact_flat: DataFrame) -> DataFrame:
    """year, month, customers: estimated distinct buying customers per month of the fact rows.

    ``fact_flat`` holds the flat rows that reach the fact (sale_date and sale_customer_id columns).
    """
    rows = fact_flat.filter(F.col("sale_date").isNotNull() & F.col("sale_customer_id").isNotNull())
    return rows.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.approx_count_distinct("sale_customer_id", DISTINCT_RSD).cast("long").alias("customers")
    )


def approx_sale_price_quantiles_by_store(fact: DataFrame) -> DataFrame:
    """store_id, p50, p90: estimated median and 90th percentile of the sale amount per store."""
    q = F.percentile_approx("sale_total_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        fact.filter(F.col("sale_total_price").isNotNull())
        .groupBy("store_id").agg(q.alias("q"))
        .select("store_id", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                F.col("q")[1].cast("decimal(10,2)").alias("p90"))
    )


def approx_top_products(fact: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """product_id, units of the products selling at least ``share`` of all units.

    Per-product unit sums are combined inside each map task before the
    shuffle, so they are exact at the cost of one row per product and task;
    the grand total comes back to the driver as one number.
    """
    rows = fact.filter(F.col("product_id").isNotNull() & F.col("sale_quantity").isNotNull())
    per_product = rows.groupBy("product_id").agg(F.sum("sale_quantity").cast("long").alias("units"))
    total = rows.agg(F.sum("sale_quantity")).first()[0] or 0
    return per_product.filter(F.col("units") >= F.lit(share * total))
