"""The six reporting marts over the sales fact and its dimensions.

Every mart first aggregates the fact by the dimension key it reports on, and
only then joins the one-row-per-key result to the dimension. Aggregating
first combines partial sums inside each map task, so a hot key (one product
may hold a tenth of all sales) never concentrates raw fact rows in one task,
and the join moves one row per key instead of one row per sale. Dimension
attributes are functions of the key, so grouping by the key alone gives the
same groups as grouping by key and attributes.

Money stays decimal: totals are exact decimal sums rounded half-up to 2
places; means are exact decimal sums divided by counts, rounded half-up to 6
places and then to 2, as a decimal average is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.money import mean_half_up, rounded_total

TOP_PRODUCTS = 10
TOP_CUSTOMERS = 10
TOP_STORES = 5
TOP_SUPPLIERS = 5


def sales_by(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: units, revenue, number of priced rows and number of rows (rows with a NULL key part drop)."""
    rows = fact
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.sum("sale_quantity").alias("units"),
        F.sum("sale_total_price").alias("revenue"),
        F.count("sale_total_price").alias("priced"),
        F.count(F.lit(1)).alias("rows"),
    )


def top(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The k rows with the highest ``metric`` (NULL last), ties by the lower ``key``."""
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc()).limit(k)


def mart_product_sales_all(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue of every sold product, with its name, category, rating and reviews."""
    sums = sales_by(fact, ["product_id"])
    return sums.join(products, "product_id").select(
        "product_id", F.col("name").alias("product_name"), "category", "rating", "reviews",
        F.col("units").cast("long").alias("total_sales"), rounded_total(F.col("revenue")).alias("total_revenue"),
    )


def mart_product_sales(fact: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The products with the highest revenue."""
    return top(mart_product_sales_all(fact, products), "total_revenue", "product_id", k)


def mart_customer_sales_all(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend and mean check of every buying customer."""
    sums = sales_by(fact, ["customer_id"])
    return sums.join(customers, "customer_id").select(
        "customer_id", "first_name", "last_name", "country",
        rounded_total(F.col("revenue")).alias("total_spent"),
        mean_half_up(F.col("revenue"), F.col("priced")).alias("avg_check"),
    )


def mart_customer_sales(fact: DataFrame, customers: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The customers with the highest spend."""
    return top(mart_customer_sales_all(fact, customers), "total_spent", "customer_id", k)


def mart_time_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, mean sale and units per calendar month (rows without a sale day drop)."""
    by_day = sales_by(fact, ["date_id"]).join(dates.select("date_id", "year", "month", "quarter"), "date_id")
    by_month = by_day.groupBy("year", "month", "quarter").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"),
    )
    return by_month.select(
        "year", "month", "quarter",
        rounded_total(F.col("revenue")).alias("total_revenue"),
        mean_half_up(F.col("revenue"), F.col("priced")).alias("avg_order_size"),
        F.col("units").cast("long").alias("total_sales"),
    ).orderBy("year", "month")


def mart_store_sales_all(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, mean check and units of every store with sales."""
    sums = sales_by(fact, ["store_id"])
    return sums.join(stores, "store_id").select(
        "store_id", F.col("name").alias("store_name"), "city", "country",
        rounded_total(F.col("revenue")).alias("total_revenue"),
        mean_half_up(F.col("revenue"), F.col("priced")).alias("avg_check"),
        F.col("units").cast("long").alias("total_sales"),
    )


def mart_store_sales(fact: DataFrame, stores: DataFrame, k: int = TOP_STORES) -> DataFrame:
    """The stores with the highest revenue."""
    return top(mart_store_sales_all(fact, stores), "total_revenue", "store_id", k)


def mart_supplier_sales_all(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, sales-weighted mean product price and units of every supplier with sales of known products.

    The fact is reduced to one row per (supplier, product) before the product
    join; each product price then counts once per sale by weighting it with
    the row count of its pair.
    """
    pairs = sales_by(fact, ["supplier_id", "product_id"]).join(products.select("product_id", "price"), "product_id")
    weighted = pairs.groupBy("supplier_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("price") * F.col("rows")).alias("price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("rows")).otherwise(F.lit(0))).alias("price_rows"),
    )
    return weighted.join(suppliers, "supplier_id").select(
        "supplier_id", F.col("name").alias("supplier_name"), "country",
        rounded_total(F.col("revenue")).alias("total_revenue"),
        mean_half_up(F.col("price_sum"), F.col("price_rows")).alias("avg_product_price"),
        F.col("units").cast("long").alias("total_sales"),
    )


def mart_supplier_sales(fact: DataFrame, suppliers: DataFrame, products: DataFrame,
                        k: int = TOP_SUPPLIERS) -> DataFrame:
    """The suppliers with the highest revenue."""
    return top(mart_supplier_sales_all(fact, suppliers, products), "total_revenue", "supplier_id", k)


def mart_product_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rating and reviews next to units and revenue for every sold product, best rated first."""
    sums = sales_by(fact, ["product_id"])
    return sums.join(products, "product_id").select(
        "product_id", F.col("name").alias("product_name"), "rating", "reviews",
        F.col("units").cast("long").alias("total_sales"), rounded_total(F.col("revenue")).alias("total_revenue"),
    ).orderBy(F.col("rating").desc_nulls_last(), F.col("product_id").asc())


def mart_sales_cube(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units, sales and buyers by pet category, store country and year, with all subtotals.

    The fact is first reduced to one row per group and customer, and each
    subtotal keeps its customers apart until the end, so distinct buyers are
    exact and a grand total is no single task's work. ``all_...`` tells a
    subtotal from a group whose value is missing.
    """
    keys = ["category_name", "store_country", "year"]
    by_ids = fact.groupBy("product_id", "store_id", "customer_id", F.floor(F.col("date_id") / 10000).cast("int").alias("year")).agg(
        F.sum("sale_total_price").alias("revenue"), F.sum("sale_quantity").alias("units"), F.count(F.lit(1)).alias("sales"))
    named = by_ids.join(products.select("product_id", "category_name"), "product_id", "left").join(
        stores.select("store_id", F.col("country").alias("store_country")), "store_id", "left")
    subsets = [[k for i, k in enumerate(keys) if bits >> i & 1] + ["customer_id"] for bits in range(1 << len(keys))]
    flags = {"all_categories": "category_name", "all_countries": "store_country", "all_years": "year"}
    per_buyer = named.groupingSets([[F.col(c) for c in subset] for subset in subsets], *keys, "customer_id").agg(
        *[(F.grouping(k) == 1).alias(flag) for flag, k in flags.items()],
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    return per_buyer.groupBy(*keys, *flags).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("units").alias("units"), F.sum("sales").alias("sales"),
        F.count("customer_id").alias("buyers"))
