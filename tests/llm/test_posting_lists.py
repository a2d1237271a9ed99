"""Nearest neighbours against brute force."""

import numpy as np

from pawhouse.llm import posting_lists
from pawhouse.llm.posting_lists import search


def brute_force(vectors, queries, k):
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    for q in queries:
        scores = (matrix * np.array(vectors[q], float)).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield from ((q, rank + 1, int(ids[i]), float(scores[i])) for rank, i in enumerate(order))


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 32)
    r = np.random.default_rng(5)
    groups = r.normal(size=(60, 16))
    # Made-up vectors: groups of unequal size and norm, and one group that holds a third of all.
    member = np.concatenate([r.integers(0, 60, 2000), np.zeros(1000, int)])
    vectors = ((groups[member] + 0.3 * r.normal(size=(3000, 16))) * r.uniform(0.5, 1.5, (3000, 1))).astype(np.float32)
    table = {k: v.tolist() for k, v in enumerate(vectors)}
    frame = spark.createDataFrame([(k, v, 1) for k, v in table.items()], "vec_id long, embedding array<float>, list int")
    got = {tuple(row) for row in search(spark, frame, frame.where("vec_id % 20 = 0"), 10).select("query_id", "vec_id", "score").collect()}
    expected = {(q, v, s) for q, _, v, s in brute_force(table, range(0, 3000, 20), 10)}
    assert len(got) == len(expected) and len(got & expected) >= 0.9 * len(expected)


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 16)
    # Made-up vectors without groups: neighbours are spread over many of the 250 lists.
    vectors = np.random.default_rng(8).normal(size=(4000, 24)).astype(np.float32)
    table = {k: v.tolist() for k, v in enumerate(vectors)}
    frame = spark.createDataFrame(list(table.items()), "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in search(spark, frame, frame.where("vec_id % 10 = 0"), 10).collect()}
    expected = {(q, v) for q, _, v, _ in brute_force(table, range(0, 4000, 10), 10)}
    assert len(got & expected) / len(expected) >= 0.9


def test_small_tables_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    table = {k: [1.0, float(k % 3), 0.5] for k in range(1, 70)}
    # Made-up rows that take no part.
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 1.0]), (103, [nan, 1.0, 1.0]), (104, [inf, 1.0, 1.0]), (105, [1.0]), (None, [1.0, 1.0, 1.0]), (106, [])]
    frame = spark.createDataFrame([*table.items(), *list(table.items())[:9], *odd], "vec_id long, embedding array<double>")
    got = search(spark, frame, frame.where("vec_id % 20 = 0 or vec_id >= 100"), 5).collect()
    assert sorted(map(tuple, got)) == list(brute_force(table, (20, 40, 60), 5))
    few = frame.where("vec_id in (1, 2, 3)")
    assert sorted((r.query_id, r.rank) for r in search(spark, few, few, 5).collect()) == [(q, k) for q in (1, 2, 3) for k in (1, 2)]
    assert search(spark, frame.limit(0), frame.limit(0), 5).count() == 0
