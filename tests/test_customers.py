"""Customer histories, and products bought together by customers of many products."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from pawhouse import jobs
from pawhouse.plans.customers import products_bought_together
from pawhouse.sources.tables import read_flat


def test_history_has_no_gaps_or_overlaps(spark, odd):
    versions = {}
    for row in jobs.dim_customer_history(spark, odd).collect():
        versions.setdefault(row.customer_id, []).append(row)
    assert max(map(len, versions.values())) > 2
    for rows in versions.values():
        rows.sort(key=lambda r: r.version)
        assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].valid_to is None
        for a, b in zip(rows, rows[1:], strict=False):
            assert a.valid_to == b.valid_from > a.valid_from and a[2:11] != b[2:11]


def test_repeated_rows_change_no_history(spark, odd):
    from pawhouse.plans.customers import dim_customer_history

    base, late = read_flat(spark, odd, "flat_sales"), read_flat(spark, odd, "flat_sales_late")
    once, twice = dim_customer_history(base, late), dim_customer_history(base.unionByName(base), late)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def _sales(spark, bought: list[tuple[int, int]]):
    rows = spark.createDataFrame(bought, "sale_customer_id long, sale_product_id long")
    return rows.select("*", *[F.lit("x").alias(c) for c in ("store_name", "store_city", "supplier_name", "supplier_contact")])


def test_customers_of_many_products_count_in_full(spark):
    """Two customers bought nearly everything, so their products span many blocks."""
    r = random.Random(4)
    bought = [(1, p) for p in range(90)] + [(2, p) for p in range(0, 90, 2)] + [(c, r.randrange(100)) for c in range(3, 60) for _ in range(5)]
    customers = {}
    for c, p in bought:
        customers.setdefault(p, set()).add(c)
    expected = []
    for p, mine in customers.items():
        shared = Counter({q: len(mine & theirs) for q, theirs in customers.items() if q != p and mine & theirs})
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(p, rank, q, n, len(mine)) for rank, (q, n) in enumerate(best, 1)]
    for block in (7, 500):
        found = products_bought_together(_sales(spark, bought + bought[:50]), block=block)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_retention_adds_up(spark, odd):
    rows = jobs.customer_cohort_retention(spark, odd).collect()
    first = [r for r in rows if r.months_since == 0]
    assert all(r.retention == 1.0 and r.active_customers == r.cohort_size for r in first)
    assert len({r.cohort_month for r in rows}) == len(first) and all(r.cohort_month.day == 1 for r in rows)
