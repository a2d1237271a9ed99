"""What a later batch changes in the marts, and recovered sales in the fact."""

from __future__ import annotations

from pawhouse import jobs
from pawhouse.plans import marts, recovery, warehouse
from pawhouse.schemas import FACT_CONTENT_COLUMNS
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import read_flat
from tests.helpers import multiset, norm, spark_rows


def _store_and_month_figures(store: TableStore) -> dict[tuple, tuple]:
    fact = warehouse.read_fact(store)
    rows = {("mart_store_sales", r.store_id): (r.total_revenue, r.avg_check, r.total_sales)
            for r in marts.mart_store_sales_all(fact, store.read("dim_store")).collect()}
    rows |= {("mart_time_sales", r.year * 100 + r.month): (r.total_revenue, r.avg_order_size, r.total_sales)
             for r in marts.mart_time_sales(fact, store.read("dim_date")).collect()}
    return rows


def test_refresh_reports_exactly_the_changed_figures(spark, odd, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    states = []
    for name in ("flat_sales", "flat_sales_late"):
        warehouse.load_batch(store, read_flat(spark, odd, name))
        states.append(_store_and_month_figures(store))
    before, after = states
    expected = {k: (k not in before, *[x for pair in zip(before.get(k, (None,) * 3), v, strict=True) for x in pair]) for k, v in after.items() if before.get(k) != v}
    found = {(r.mart_name, r.row_key): tuple(r)[2:] for r in jobs.refresh_marts(spark, odd).collect()}
    assert {n for n, _ in found} == {"mart_product_sales", "mart_customer_sales", "mart_store_sales", "mart_supplier_sales", "mart_time_sales"}
    chosen = {k: tuple(map(norm, v)) for k, v in found.items() if k[0] in ("mart_store_sales", "mart_time_sales")}
    assert chosen == {k: tuple(map(norm, v)) for k, v in expected.items()}


def test_recovered_sales_reach_the_fact_once(spark, odd, tmp_path):
    store, flat = TableStore(spark, str(tmp_path / "wh")), read_flat(spark, odd, "flat_sales")
    recovered = recovery.recover_dropped_sales(store, flat).where("recovered").count()
    fact = multiset(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS))
    assert recovered and fact.total() == jobs.fact_sales(spark, odd).count() + recovered
    recovery.recover_dropped_sales(store, flat)
    assert multiset(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == fact
