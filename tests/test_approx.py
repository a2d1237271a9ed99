"""Approximate statistics stay within their stated error bounds of the exact values."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from pawhouse import jobs
from pawhouse.plans import dims, fact
from pawhouse.sources.tables import read_flat


def test_distinct_customers_within_five_percent(spark, odd):
    base, late = read_flat(spark, odd, "flat_sales"), read_flat(spark, odd, "flat_sales_late")
    exact = (base.unionByName(late).filter(F.col("store_name").isNotNull() & F.col("sale_customer_id").isNotNull())
             .groupBy("store_name").agg(F.count_distinct("sale_customer_id").alias("n")))
    est = jobs.approx_distinct_customers_by_store(spark, odd)
    pairs = exact.join(est, "store_name", "full").collect()
    assert pairs and all(abs(r["customers"] - r["n"]) <= 0.05 * r["n"] for r in pairs)


def test_quantiles_within_rank_error(spark, small):
    flat = read_flat(spark, small, "flat_sales")
    f = fact.fact_content(flat, dims.dim_store(flat), dims.dim_supplier(flat))
    amounts = defaultdict(list)
    for r in f.filter(F.col("sale_total_price").isNotNull()).select("store_id", "sale_total_price").collect():
        amounts[r[0]].append(r[1])
    est = {r["store_id"]: (r["p50"], r["p90"]) for r in jobs.approx_sale_price_quantiles_by_store(spark, small).collect()}
    assert set(est) == set(amounts)
    for store, values in amounts.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), est[store]):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, small):
    flat = read_flat(spark, small, "flat_sales")
    f = fact.fact_content(flat, dims.dim_store(flat), dims.dim_supplier(flat)).filter(
        F.col("product_id").isNotNull() & F.col("sale_quantity").isNotNull())
    per = {r[0]: r[1] for r in f.groupBy("product_id").agg(F.sum("sale_quantity")).collect()}
    total = sum(per.values())
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, small).collect()}
    assert {p for p, u in per.items() if u >= 0.01 * total} <= set(got)
    assert all(per[p] >= 0.009 * total and abs(u - per[p]) <= 0.001 * total for p, u in got.items())
