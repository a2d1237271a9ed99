"""Operators on small hand-made frames with nulls, ties and repeats."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from pawhouse.operators import dense_ids, keep_first, rows_to_append, upsert
from pawhouse.operators.upsert import DuplicateKeyError, check_unique_keys

import pytest


def test_dense_ids_equal_global_row_number(spark):
    rows = [(None, 1), ("b", 2), ("a", 3), ("b", 1), (None, None), ("é", 0), ("Z", 5)] * 3
    df = spark.createDataFrame(rows, "k string, v int").distinct()
    got = dense_ids(df, [F.col("k"), F.col("v")], "rid", num_partitions=3)
    want = df.withColumn("rid", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(),
                                                                   F.col("v").asc_nulls_first())))
    assert sorted(got.collect(), key=lambda r: r["rid"]) == sorted(want.collect(), key=lambda r: r["rid"])


def test_keep_first_treats_null_key_as_a_value(spark):
    df = spark.createDataFrame([(None, "f2", 1), (None, "f1", 9), (1, "f1", 2), (1, "f1", 1)],
                               "k long, source_file string, id long")
    got = sorted(keep_first(df, ["k"], ["source_file", "id"]).collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [(r["k"], r["source_file"], r["id"]) for r in got] == [(1, "f1", 1), (None, "f1", 9)]


def test_upsert_overwrites_with_nulls_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, c1 string, c2 string")
    source = spark.createDataFrame([(2, None, "z"), (3, "c", None)], "k long, c1 string, c2 string")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"]).collect())
    assert got == [(1, "a", "x"), (2, None, "z"), (3, "c", None)]
    with pytest.raises(DuplicateKeyError):
        check_unique_keys(source.unionByName(source), ["k"])


def test_rows_to_append_counts_copies(spark):
    loaded = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    batch = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    got = sorted((tuple(r) for r in rows_to_append(loaded, batch, ["a", "b"]).collect()), key=str)
    assert got == [(1, None), (3, "y")]
    assert rows_to_append(loaded.unionByName(rows_to_append(loaded, batch, ["a", "b"])), batch, ["a", "b"]).count() == 0
