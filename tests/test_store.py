"""The table store and repeated loads."""

from __future__ import annotations

from pawhouse.plans.warehouse import load_batch, read_fact, restart_after_failure
from pawhouse.session import scratch_path
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import read_flat


def test_numbers_of_any_length(spark):
    store = TableStore(spark, scratch_path(spark, "store-test"))
    for number in (999_999, 1_000_000, 1_000_001):
        assert store.append_once("t", spark.range(1), number)
    assert store.load_done("t", 1_000_000) and store.next_load_number("t") == 1_000_002
    assert store.append_keyed("t", spark.range(1), "a.7") and not store.append_keyed("t", spark.range(1), "a.7")
    assert store.read_loads("t").count() == 4
    spark.range(1).write.parquet(f"{store.table_path('v')}/v999999")
    store.write("v", spark.range(2))
    store.write("v", spark.range(3))
    assert store.read("v").count() == 3


def test_repeated_loads_change_nothing(spark, small):
    flat = read_flat(spark, small, "flat_sales")
    store = TableStore(spark, scratch_path(spark, "store-test"))
    load_batch(store, flat)
    once = read_fact(store).count()
    for _ in range(3):
        load_batch(store, flat)
    assert read_fact(store).count() == once
    counts = restart_after_failure(TableStore(spark, scratch_path(spark, "store-test")), flat, stops=(9, 9))
    assert {r.table_name: r.row_count for r in counts.collect()}["fact_sales"] == once
