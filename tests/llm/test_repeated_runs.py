"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pawhouse.llm.repeated_runs import MIN_EXPONENT, MIN_LENGTH, collapse_runs, find_runs
from pawhouse.llm.words import mix
from tests.llm.helpers import ODD_TEXTS


def every_run(text: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(text) // MIN_EXPONENT + 1):
        start = 0
        for i in range(period, len(text) + 1):
            if i == len(text) or text[i] != text[i - period]:
                if i - start >= max(MIN_LENGTH, MIN_EXPONENT * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 9)), max_size=5))
def test_all_runs_are_found(parts):
    text = [x for part, times in parts for x in part * times]
    assert find_runs(mix(np.array(text, np.uint64))) == every_run(text)


def test_a_very_long_run():
    assert find_runs(np.tile(np.arange(3, dtype=np.uint64), 50_000)) == [(0, 150_000, 3)]


def test_texts_without_their_repeats(spark):
    texts = [*ODD_TEXTS, "x  a b a b a b a b\na c", "go go go go go go", "no no no"]
    docs = spark.createDataFrame([(k, t, "old", 1) for k, t in enumerate(texts)], "doc_id int, text string, collapsed string, runs int")
    for row in collapse_runs(docs).collect():
        text = (texts[row.doc_id] or "").encode().split()
        runs = every_run(text)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(text)
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(text) if i not in repeats)
    assert collapse_runs(docs.limit(0)).count() == 0
