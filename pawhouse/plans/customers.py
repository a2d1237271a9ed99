"""What customers did over time: versions of their attributes, retention by cohort, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawhouse.plans.fact import matchable

HISTORY_ATTRIBUTES = ["first_name", "last_name", "age", "email", "country", "postal_code", "pet_type", "pet_name", "pet_breed"]


def dim_customer_history(*batches: DataFrame) -> DataFrame:
    """Every version of a customer's attributes with the days it was valid, ``valid_to`` exclusive.

    A customer's state on a sale day is that of the day's last row, later batches last.
    Days are reduced to one row each before they are put in order, so a
    customer's window holds at most the days of the calendar.
    """
    rows = None
    for number, flat in enumerate(batches):
        part = flat.where("sale_customer_id is not null and sale_date is not null").select(
            F.col("sale_customer_id").alias("customer_id"), F.col("sale_date").alias("valid_from"),
            F.struct(*[F.col(f"customer_{a}").alias(a) for a in HISTORY_ATTRIBUTES]).alias("state"),
            F.struct(F.lit(number).alias("batch"), "source_file", "id").alias("place"))
        rows = part if rows is None else rows.unionByName(part)
    days = rows.groupBy("customer_id", "valid_from").agg(F.max_by("state", "place").alias("state"))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("customer_id", F.row_number().over(in_order).alias("version"), "state.*", "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))


def customer_cohort_retention(flat: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month bought again in each later month."""
    bought = matchable(flat).where("sale_customer_id is not null and sale_date is not null").select(
        F.col("sale_customer_id").alias("customer_id"), F.trunc("sale_date", "month").alias("month")).distinct()
    cohorts = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # One row per month and cohort by now; all of a cohort bought in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", since.alias("months_since"), "active_customers", size.alias("cohort_size"),
                         (F.col("active_customers") / size).alias("retention"))


def products_bought_together(flat: DataFrame, k: int = 5, block: int = 500) -> DataFrame:
    """For every product, the ``k`` others that most of its customers also bought.

    A customer's products are cut into blocks of about ``block``, and each pair of
    blocks is a row of its own, so a customer who bought everything is the work
    of many tasks. Counts are combined before they move.
    """
    bought = matchable(flat).where("sale_customer_id is not null and sale_product_id is not null").select(
        F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product")).distinct()
    sizes = bought.groupBy("customer").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_blocks")).where("n_blocks > 1")
    placed = bought.join(sizes, "customer", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
    blocks = placed.groupBy("customer", "n_blocks", F.pmod(F.xxhash64("product"), "n_blocks").cast("int").alias("at")).agg(
        F.collect_list("product").alias("products"))

    within = blocks.select("products", F.explode("products").alias("a")).select("a", F.explode("products").alias("b")).where("a < b")
    many = blocks.where("n_blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).where("other <> at")
    low = many.where("at < other").select("customer", F.col("at").alias("low"), F.col("other").alias("high"), "products")
    high = many.where("at > other").select("customer", F.col("other").alias("low"), F.col("at").alias("high"), F.col("products").alias("others"))
    across = low.join(high, ["customer", "low", "high"]).select("others", F.explode("products").alias("x")).select("x", F.explode("others").alias("y"))
    pairs = within.unionByName(across.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))

    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_customers"))
    both_ways = shared.select("shared_customers", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = Window.partitionBy("product_id").orderBy(F.col("shared_customers").desc(), "other_product_id")
    ranked = both_ways.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"), "shared_customers").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k)
    customers = bought.groupBy(F.col("product").alias("product_id")).agg(F.count(F.lit(1)).alias("product_customers"))
    return ranked.join(customers, "product_id").select("product_id", "rank", "other_product_id", "shared_customers", "product_customers")
