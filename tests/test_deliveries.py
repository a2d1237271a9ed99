"""Withdrawing export files from the fact, and loading it day by day."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pawhouse import jobs
from pawhouse.plans import daily_fact, deliveries, incremental, warehouse
from pawhouse.schemas import FACT_CONTENT_COLUMNS
from pawhouse.sinks.store import TableStore
from pawhouse.sources.tables import read_flat
from tests.helpers import multiset, spark_rows


def _expected(batches: list[list[tuple]], withdrawn: set[str]) -> Counter:
    """Every content as often as the batch that delivers it most, without the withdrawn files."""
    held: Counter = Counter()
    for rows in batches:
        held |= Counter(r[:-1] for r in rows if r[-1] not in withdrawn)
    return held


@pytest.fixture(scope="module")
def contents(spark, odd):
    """Both batches of the odd tables as fact content with its file, kept on the driver for the comparison."""
    frames = incremental.batch_facts(read_flat(spark, odd, "flat_sales"), read_flat(spark, odd, "flat_sales_late"), keep=("source_file",))
    return [spark.createDataFrame(f.collect(), f.schema) for f in frames]


def test_withdrawn_files_leave_no_trace(spark, contents, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    batches = [[tuple(r) for r in f.collect()] for f in contents]
    for f in contents:
        deliveries.load_delivery(store, f)
    plain = _expected(batches, set())
    assert Counter(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == plain

    withdrawn = set()
    for source_file in (max(r[-1] for r in batches[1]), min(r[-1] for r in batches[0]), "no such file"):
        withdrawn.add(source_file)
        for _ in range(2):
            deliveries.withdraw_file(store, source_file)
            fact = warehouse.read_fact(store)
            assert Counter(spark_rows(fact, FACT_CONTENT_COLUMNS)) == _expected(batches, withdrawn)
            assert fact.select("sale_id").distinct().count() == fact.count()
    assert _expected(batches, withdrawn) != plain

    # A new delivery under an old name counts again.
    for f in contents:
        deliveries.load_delivery(store, f)
    assert Counter(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == plain


def test_a_stopped_withdrawal_is_completed_by_the_next(spark, contents, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "wh"))
    for f in contents:
        deliveries.load_delivery(store, f)
    last = contents[1].agg(F.max("source_file")).first()[0]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(deliveries, "append_fact", stop)
        with pytest.raises(RuntimeError):
            deliveries.withdraw_file(store, last)
    deliveries.withdraw_file(store, last)
    expected = _expected([[tuple(r) for r in f.collect()] for f in contents], {last})
    assert Counter(spark_rows(warehouse.read_fact(store), FACT_CONTENT_COLUMNS)) == expected


def test_withdrawal_job_returns_the_fact(spark, odd, contents):
    last = contents[1].agg(F.max("source_file")).first()[0]
    fact = jobs.withdraw_export_file(spark, odd)
    assert fact.columns == ["sale_id", *FACT_CONTENT_COLUMNS]
    expected = _expected([[tuple(r) for r in f.collect()] for f in contents], {last})
    assert multiset(spark_rows(fact, FACT_CONTENT_COLUMNS)) == multiset(expected.elements())


def _files(root: str) -> dict[str, set[tuple[str, float]]]:
    """Data files with their time of change, by day folder."""
    found: dict[str, set] = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found.setdefault(os.path.basename(folder), set()).add((path, os.stat(path).st_mtime_ns))
    return found


def test_only_touched_days_change(spark, contents, tmp_path):
    store = TableStore(spark, str(tmp_path / "days"))
    first, late = contents
    late = late.where("date_id % 7 = 0 or date_id is null")
    daily_fact.load_days(store, first, first)
    before = _files(store.root)
    daily_fact.load_days(store, late, late)
    after = _files(store.root)
    touched = {f"date_id={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in late.select("date_id").distinct().collect()}
    assert all(before[day] <= after[day] for day in before)
    changed = {day for day in after if after[day] != before.get(day)}
    assert changed and changed <= touched and set(before) - touched
    held = multiset(spark_rows(daily_fact.read_days(store), FACT_CONTENT_COLUMNS))
    daily_fact.load_days(store, late, late)
    assert multiset(spark_rows(daily_fact.read_days(store), FACT_CONTENT_COLUMNS)) == held
    assert _files(store.root) == after
