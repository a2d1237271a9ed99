"""The warehouse in an in-memory database of the test's own process, against the same loads into files."""

from __future__ import annotations

import uuid

import pytest

from pawhouse.plans import database, warehouse
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import read_flat
from tests.helpers import multiset, spark_rows

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _database(spark) -> database.Database:
    return database.Database(spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex[:12]};create=true", DRIVER, parallel=3)


@pytest.fixture(scope="module")
def batches(spark, odd):
    return [read_flat(spark, odd, name) for name in ("flat_sales", "flat_sales_late")]


@pytest.fixture(scope="module")
def loaded(spark, batches, tmp_path_factory):
    """Both batches, the later one twice, in a database and in files."""
    db, store = _database(spark), TableStore(spark, str(tmp_path_factory.mktemp("wh")))
    for flat in batches:
        database.load_batch(db, flat)
        warehouse.load_batch(store, flat)
    database.load_batch(db, batches[1])
    return db, store


def test_sales_lead_to_their_dimension_values(loaded):
    db, store = loaded
    products = {r.product_id: r.name for r in store.read("dim_product").collect()}
    stores = {r.store_id: (r.name, r.city) for r in store.read("dim_store").collect()}
    rows = database.sales_with_names(db).collect()
    assert len(rows) == warehouse.read_fact(store).count() and any(r.product_id is None for r in rows)
    for r in rows:
        assert r.product_name == products.get(r.product_id) and (r.store_name, r.store_city) == stores[r.store_id]
        assert (r.full_date and int(r.full_date.strftime("%Y%m%d"))) == r.date_id


def test_marts_are_replaced_and_read_back(spark, loaded):
    db, store = loaded
    reporting = _database(spark)
    first = multiset(spark_rows(database.refresh_marts(db, reporting)))
    assert first == multiset(spark_rows(database.refresh_marts(db, reporting)))
    expected = warehouse.compute_marts(store)
    found = database.published_figures(reporting, list(expected)).collect()
    for name, mart in expected.items():
        assert sum(r.mart_name == name for r in found) == mart.count()
    months = {r.year * 100 + r.month: (r.total_revenue, r.avg_order_size, r.total_sales) for r in expected["mart_time_sales"].collect()}
    assert {r.row_key: (r.revenue, r.mean_value, r.units) for r in found if r.mart_name == "mart_time_sales"} == months
    top = {r.supplier_id: (r.supplier_name, r.country, r.avg_product_price) for r in expected["mart_supplier_sales"].collect()}
    assert {r.row_key: (r.label, r.country, r.mean_value) for r in found if r.mart_name == "mart_supplier_sales"} == top
