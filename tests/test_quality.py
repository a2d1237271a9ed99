"""Data-quality checks, the report and the load gate."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from pawhouse import jobs
from pawhouse.plans import quality
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import SchemaMismatchError, ingest_flat, read_table


def test_report_counts_each_check(spark, small):
    checks = jobs.dq_checks(spark, small)
    report = {r["rule"]: r["violations"] for r in jobs.dq_report(spark, small).collect()}
    assert set(report) == {"primary_key", "unique", "not_null", "foreign_key", "length", "decimal",
                           "dropped_from_fact", "rejected_files"}
    for rule, rows in checks.items():
        assert report[rule] == rows.count(), rule


def test_gate_writes_tables_and_fails_on_blocking_rule(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "dq"))
    checks = jobs.dq_checks(spark, small)
    counts = quality.gate(store, checks, blocking=())
    assert store.read("dq_not_null").count() == {r[0]: r[1] for r in counts.collect()}["not_null"]
    with pytest.raises(quality.QualityGateError):
        quality.gate(TableStore(spark, str(tmp_path / "dq2")), checks, blocking=("primary_key",))


def test_ingest_rejects_missing_column_and_wrong_type(spark, small):
    flat = read_table(spark, small, "flat_sales")
    specs = read_table(spark, small, "column_specs")
    with pytest.raises(SchemaMismatchError):
        ingest_flat(flat.drop("store_city"), specs)
    with pytest.raises(SchemaMismatchError):
        ingest_flat(flat.withColumn("product_price", flat.product_price.cast(T.DoubleType())), specs)
    assert ingest_flat(flat, specs).count() == flat.count()


def test_length_counts_code_points(spark):
    # Made-up rows for the test: accented and CJK text counts characters, not bytes.
    df = spark.createDataFrame([("f", 1, "ééééé"), ("f", 2, "日本語日本語"), ("f", 3, None)],
                               "source_file string, id long, name string")
    out = quality.dq_length(df, {"name": 5}).collect()
    assert [(r["id"], r["length"]) for r in out] == [(2, 6)]
