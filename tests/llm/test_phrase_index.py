"""Phrase search against a brute-force scan of word lists."""

import re

import pytest
from pyspark.sql import functions as F

from pawhouse.llm.phrase_index import build_index, find_contamination, find_phrases
from tests.llm.helpers import ODD_TEXTS, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    found, hit, names = word_list(text), set(), set()
    for name, item in items:
        ws = word_list(item)
        size = min(window, len(ws))
        for k in range(len(ws) - size + 1 if ws else 0):
            for p in range(len(found) - size + 1):
                if found[p:p + size] == ws[k:k + size]:
                    hit |= set(range(p, p + size))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def test_equals_a_scan(spark):
    items = [(1, " ".join(words(1, 25))), (10, " ".join(words(2, 10))), (2, "Za ba Za ba"), (3, None), (4, "..."), (5, "a"), (10, "é è")]
    texts = [*ODD_TEXTS, " ".join(words(3, 30) + words(1, 25)[3:20] + words(4, 10)), " ".join(words(1, 25) * 2),
             " ".join(words(2, 9)), "za BA, za.ba za ba! za", " ".join(words(2, 10)).upper(), "za ba", "za ba"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(3)
    bench = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, doc_id long")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(spark, docs, bench).collect()}
    assert got == {k: brute_force(t, items, 10) for k, t in enumerate(texts)}


def test_matches_do_not_cross_documents(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three four")], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert find_contamination(spark, docs, bench).agg(F.sum("n_hit")).first()[0] == 0


def test_proximity_allows_displaced_words(spark, tmp_path):
    docs = spark.createDataFrame([(1, "alpha beta big gamma delta"), (2, "alpha x y z u v beta gamma")], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    index = build_index(docs, str(tmp_path / "index"))
    assert find_phrases(index, bench).count() == 0
    assert [r.ordinal for r in find_phrases(index, bench, slop=1).collect()] == [0]


@pytest.mark.parametrize("empty", ["docs", "benchmark", "both"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([(1, "one two")] if empty == "benchmark" else [], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two")] if empty == "docs" else [], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(spark, docs, bench).collect()] == ([0] if empty == "benchmark" else [])
