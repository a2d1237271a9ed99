"""Loads over two batches: idempotent fact append, stable ids, reruns and restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pawhouse import jobs
from pawhouse.plans import incremental, warehouse
from pawhouse.schemas import FACT_CONTENT_COLUMNS, LOAD_ORDER
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import read_flat
from tests.helpers import multiset, spark_rows


def _batch_facts(spark, folder):
    base, late = read_flat(spark, folder, "flat_sales"), read_flat(spark, folder, "flat_sales_late")
    return incremental.batch_facts(base, late)


def test_append_holds_max_of_both_counts(spark, odd):
    b, l = _batch_facts(spark, odd)
    nb, nl = multiset(spark_rows(b)), multiset(spark_rows(l))
    expected = Counter({v: max(nb[v], nl[v]) for v in set(nb) | set(nl)})
    merged = jobs.fact_append_idempotent(spark, odd).cache()
    assert multiset(spark_rows(merged, FACT_CONTENT_COLUMNS)) == expected
    assert merged.select("sale_id").distinct().count() == merged.count()


def test_row_hash_counts_and_distinct_hashes(spark, odd):
    b, l = _batch_facts(spark, odd)
    nb, nl = multiset(spark_rows(b)), multiset(spark_rows(l))
    out = jobs.row_hash_key(spark, odd).cache()
    got = {tuple(r[:8]): (r[8], r[9]) for r in out.collect()}
    want = {k: (nb[k], nl[k]) for k in set(nb) | set(nl)}
    assert multiset([k + v for k, v in got.items()]) == multiset([k + v for k, v in want.items()])
    assert out.select("row_hash").distinct().count() == out.count()
    # The hash is a function of the content alone: recomputing it gives the same values.
    again = jobs.row_hash_key(spark, odd)
    assert multiset(spark_rows(out, FACT_CONTENT_COLUMNS + ["row_hash"])) == multiset(
        spark_rows(again, FACT_CONTENT_COLUMNS + ["row_hash"]))


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_normalise_rerun_changes_nothing(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    flat = jobs.ingest_flat(spark, small)
    first = _counts(warehouse.normalise_warehouse(store, flat))
    assert set(first) == set(LOAD_ORDER)
    fact_rows = multiset(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS))
    second = _counts(warehouse.normalise_warehouse(store, flat))
    assert first == second
    assert multiset(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == fact_rows
    assert first["fact_sales"] == jobs.fact_sales(spark, small).count()
    assert first["dim_store"] == jobs.dim_store(spark, small).count()


def test_incremental_load_matches_batch_definitions(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    base, late = jobs.ingest_flat(spark, small), read_flat(spark, small, "flat_sales_late")
    counts = _counts(warehouse.incremental_load(store, base, late))
    assert multiset(spark_rows(store.read("dim_store"))) == multiset(spark_rows(incremental.upsert_dim_store(base, late)))
    assert multiset(spark_rows(store.read("dim_customer"))) == multiset(
        spark_rows(incremental.upsert_dim_customer(base, late)))
    assert multiset(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == multiset(
        spark_rows(incremental.fact_append_idempotent(base, late), FACT_CONTENT_COLUMNS))
    warehouse.load_batch(store, late)
    assert _counts(warehouse.table_counts(store, LOAD_ORDER)) == counts


def test_restart_after_interruption_equals_one_run(spark, small, tmp_path):
    flat = jobs.ingest_flat(spark, small)
    clean = TableStore(spark, str(tmp_path / "clean"))
    warehouse.load_batch(clean, flat)
    restarted = TableStore(spark, str(tmp_path / "restarted"))
    counts = _counts(warehouse.restart_after_failure(restarted, flat, stops=(2, 5, 9)))
    for name in LOAD_ORDER:
        a = warehouse.read_fact(clean) if name == "fact_sales" else clean.read(name)
        b = warehouse.read_fact(restarted) if name == "fact_sales" else restarted.read(name)
        cols = FACT_CONTENT_COLUMNS if name == "fact_sales" else a.columns
        assert multiset(spark_rows(a, cols)) == multiset(spark_rows(b, cols)), name
        assert counts[name] == a.count()


def test_unfinished_version_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.write("x", spark.range(3))
    # A version folder without the commit marker, as a crashed write leaves it.
    spark.range(10).write.parquet(str(tmp_path / "t" / "x" / "v000002"))
    (tmp_path / "t" / "x" / "v000002" / "_SUCCESS").unlink()
    assert store.read("x").count() == 3
    store.write("x", spark.range(5))
    assert store.read("x").count() == 5


def test_build_marts_overwrites(spark, small):
    counts = _counts(jobs.build_marts(spark, small))
    assert counts["mart_product_sales"] == 10
    assert counts["mart_time_sales"] == jobs.mart_time_sales(spark, small).count()
    assert counts["mart_product_quality"] == jobs.mart_product_quality(spark, small).count()


def test_stable_ids_keep_old_ids(spark, small):
    keys = jobs.stable_keys_store(spark, small).cache()
    base_only = jobs.dim_store(spark, small)
    joined = keys.join(base_only, (keys.store_name == base_only.name) & (keys.store_city.eqNullSafe(base_only.city))
                       & (keys.store_state.eqNullSafe(base_only.state)))
    assert joined.filter(keys.store_id != base_only.store_id).count() == 0
    n = base_only.count()
    late = keys.filter(F.col("first_batch") == "late")
    assert late.filter(F.col("store_id") <= n).count() == 0
