"""Figures over the loaded sales: like-for-like growth, customer scores, and what a later batch changed in the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.operators.dense_ids import dense_ids
from pawhouse.plans import marts
from pawhouse.plans.warehouse import build_marts, load_batch, read_fact
from pawhouse.session import checkpoint_dir
from pawhouse.sinks.store import TableStore

SCORES = 5


def like_for_like_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, over the stores that sold in both.

    Sales are reduced to one row per store and month before anything is compared.
    """
    month = F.floor(F.col("date_id") / 10000) * 12 + F.floor(F.col("date_id") / 100) % 100 - 1
    stores = fact.where("date_id is not null").groupBy("store_id", month.alias("at")).agg(F.sum("sale_total_price").alias("revenue"))
    # Each row also stands for the month a year on, so that one aggregation brings both years together.
    years = F.explode(F.array(F.struct("at", F.col("revenue").alias("now"), F.lit(None).cast("decimal(20,2)").alias("before"), F.lit(1).alias("has_now"), F.lit(0).alias("had")),
                              F.struct((F.col("at") + 12).alias("at"), F.lit(None).cast("decimal(20,2)").alias("now"), F.col("revenue").alias("before"), F.lit(0).alias("has_now"), F.lit(1).alias("had"))))
    both = stores.select("store_id", years.alias("y")).groupBy("store_id", "y.at").agg(
        F.max("y.now").alias("now"), F.max("y.before").alias("before"), (F.max("y.has_now") == 1).alias("sells"), (F.max("y.had") == 1).alias("sold"))
    same = F.col("sells") & F.col("sold")
    total = both.groupBy("at").agg(
        F.count_if(same).alias("comparable_stores"), F.count_if("sells").alias("all_stores"),
        F.sum(F.when(same, F.col("now"))).cast("decimal(20,2)").alias("revenue"), F.sum(F.when(same, F.col("before"))).cast("decimal(20,2)").alias("revenue_year_before"))
    return total.where("comparable_stores > 0").select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "comparable_stores", "all_stores",
        "revenue", "revenue_year_before", F.expr("try_divide(double(revenue), double(revenue_year_before))").alias("ratio"))


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Every customer's last sale, sale days and revenue, each with a score from 1 to 5 among all customers.

    A score counts the fifths of customers that a value leaves behind. Only the
    values at the borders of the fifths are needed: they are found by numbering
    the customers in order without a global window.
    """
    checkpoint_dir(fact.sparkSession)
    days = fact.where("customer_id is not null and date_id is not null").groupBy("customer_id", "date_id").agg(F.sum("sale_total_price").alias("revenue"))
    customers = days.groupBy("customer_id").agg(
        F.to_date(F.max("date_id").cast("string"), "yyyyMMdd").alias("last_sale"), F.count(F.lit(1)).alias("sale_days"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")).checkpoint()
    n = customers.count()
    borders = [-(-s * n // SCORES) for s in range(1, SCORES)]
    scores = {}
    for value, name in (("last_sale", "recency_score"), ("sale_days", "frequency_score"), ("revenue", "revenue_score")):
        placed = dense_ids(customers.select(value), [F.col(value)], "place").where(F.col("place").isin(borders)).collect()
        at = {row.place: row[value] for row in placed}
        scores[name] = sum(((F.col(value) > F.lit(at[b])).cast("int") for b in borders if b in at), F.lit(1)).cast("int")
    return customers.withColumns(scores)


def _published(store: TableStore) -> DataFrame:
    """revenue, mean_value and units of every mart row that is not cut to a top list."""
    fact, products = read_fact(store), store.read("dim_product")
    found = {
        "mart_product_sales": (marts.mart_product_sales_all(fact, products), F.col("product_id"), "total_revenue", None, "total_sales"),
        "mart_customer_sales": (marts.mart_customer_sales_all(fact, store.read("dim_customer")), F.col("customer_id"), "total_spent", "avg_check", None),
        "mart_store_sales": (marts.mart_store_sales_all(fact, store.read("dim_store")), F.col("store_id"), "total_revenue", "avg_check", "total_sales"),
        "mart_supplier_sales": (marts.mart_supplier_sales_all(fact, store.read("dim_supplier"), products), F.col("supplier_id"),
                                "total_revenue", "avg_product_price", "total_sales"),
        "mart_time_sales": (marts.mart_time_sales(fact, store.read("dim_date")), F.col("year") * 100 + F.col("month"), "total_revenue", "avg_order_size", "total_sales"),
    }
    out = None
    for name, (mart, key, *columns) in found.items():
        values = [(F.lit(None) if c is None else F.col(c)).cast(kind).alias(a) for c, (a, kind) in zip(
            columns, (("revenue", "decimal(21,2)"), ("mean_value", "decimal(11,2)"), ("units", "bigint")), strict=True)]
        part = mart.select(F.lit(name).alias("mart_name"), key.cast("bigint").alias("row_key"), *values)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_marts(store: TableStore, mart_store: TableStore, *batches: DataFrame) -> DataFrame:
    """Load batches one after the other, rewrite the marts after each, and return the figures that the last one changed."""
    for flat in batches:
        load_batch(store, flat)
        build_marts(store, mart_store)
        previous = mart_store.read("published_figures")
        mart_store.write("published_figures", _published(store))
    values = ["revenue", "mean_value", "units"]
    now = mart_store.read("published_figures")
    before = previous.select("mart_name", "row_key", F.lit(True).alias("known"), *[F.col(v).alias(f"{v}_before") for v in values])
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"{v}_before"))
    changed = now.join(before, ["mart_name", "row_key"], "left").where(F.col("known").isNull() | ~same)
    return changed.select("mart_name", "row_key", F.col("known").isNull().alias("is_new"),
                          *[c for v in values for c in (f"{v}_before", F.col(v).alias(f"{v}_after"))])
