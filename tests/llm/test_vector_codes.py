"""Vector codes against plain Lloyd rounds, and cover trees against exact distances."""

from __future__ import annotations

import numpy as np

from pawhouse.llm.cover_tree import build, nearest, squared_distances, sums
from pawhouse.llm.hot_keys import join_per_key
from pawhouse.llm.vector_codes import compress_vectors, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_trees_assign_like_exact_distances():
    r = np.random.default_rng(3)
    for n, width, spread in ((1, 3, 9), (300, 2, 4), (2000, 8, 3000), (500, 1, 2)):
        points = r.integers(-spread, spread, (n, width))
        to = np.concatenate([r.integers(-spread, spread, (7, width)), points[:2], points[:1]])
        tree = build(points)
        exact = squared_distances(points, to).argmin(axis=1)
        assert (nearest(tree, points, to) == exact).all()
        counts, totals = sums(tree, points, to)
        assert (counts == np.bincount(exact, minlength=len(to))).all()
        assert all((totals[e] == points[exact == e].sum(axis=0)).all() for e in range(len(to)))


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    points = np.floor(np.array([vectors[i] for i in ids], np.float64) * 4096).astype(np.int64).reshape(len(ids), parts, -1)
    books, codes = [], []
    for p in range(parts):
        book = points[:entries, p].copy()
        for _ in range(rounds):
            at = squared_distances(points[:, p], book).argmin(axis=1)
            book = np.array([points[at == e, p].sum(axis=0) // (at == e).sum() if (at == e).any() else book[e] for e in range(len(book))])
        books.append(book)
        codes.append(squared_distances(points[:, p], book))
    return {i: ("".join(f"{c[k].argmin():02x}" for c in codes), int(sum(c[k].min() for c in codes))) for k, i in enumerate(ids)}, books


def test_codes_match_plain_rounds(spark):
    r = np.random.default_rng(5)
    vectors = {int(i): r.normal(size=8).astype(np.float32).tolist() for i in r.permutation(700)}
    vectors |= {1000 + k: vectors[3] for k in range(300)}  # a large group of equal vectors
    odd = [(2000, None, 1, ""), (2001, [float("nan")] * 8, 1, ""), (2002, [float("inf")] * 8, 1, ""), (2003, [None] * 8, 1, ""), (2004, [1.0], 1, "")]
    rows = [(i, v, None if i % 3 == 0 else i % 3, "old") for i, v in vectors.items()] + odd
    codes, books = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=6, rounds=3)
    expected, expected_books = plain_codes(vectors, 4, 6, 3)
    found = with_label_errors(codes).collect()
    assert {row.vec_id: (row.code, row.error) for row in found} == expected and len(found) == len(vectors)
    assert all((a == b).all() for a, b in zip(books, expected_books, strict=True))
    for label in (None, 1, 2):
        assert {row.label_error for row in found if row.label == label} == {sum(row.error for row in found if row.label == label)}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(7, [0.5] * 8, None, "")] * 2, SCHEMA)
    assert [(r.code, r.error, r.label_error) for r in with_label_errors(compress_vectors(spark, one)[0]).collect()] == [("00" * 8, 0, 0)] * 2
    assert with_label_errors(compress_vectors(spark, one.limit(0))[0]).count() == 0


def test_join_with_a_hot_key(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, if(id % 3 = 1, 'hot', string(id))) as k")
    per_key = rows.where("k is null or id % 5 > 0").groupBy("k").count().selectExpr("k", "count as n", "count * 2 as twice")
    expected = {r.k: r.twice for r in per_key.collect()}
    found = join_per_key(rows, per_key, "k", "n").collect()
    assert sorted(r.id for r in found) == list(range(1000)) and all(r.twice == expected.get(r.k) for r in found)
