"""Stretches of a text that repeat with a period, found by uniting suffixes.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that no neighbouring word extends, at least ``MIN_EXPONENT`` periods
and ``MIN_LENGTH`` words long.

The suffixes of a text are sorted, and classes of suffixes are united in the
order of decreasing common prefix, as Kruskal's algorithm unites trees. Every
class keeps its positions in order. Two positions that become neighbours in a
class, at a distance within their common prefix, repeat with that distance as
their smallest period; each run is taken where it starts. A text is one task's
work, so memory follows the longest text; Spark spreads the texts.

Words are runs of characters other than ASCII white space and are compared by
64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pawhouse.llm.words import mix, runs, slices, text_buffer

MIN_EXPONENT = 4
MIN_LENGTH = 6
#: The start of a run and the place one period on share at least this many words.
_LEAST = MIN_LENGTH - 1

_CODES = np.arange(1, 257, dtype=np.uint64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_STEP = np.uint64(0x2545F4914F6CDD1D)

Run = tuple[int, int, int]


def _repeating(words: np.ndarray) -> bool:
    """Whether any ``_LEAST`` consecutive words occur twice."""
    n = len(words) - _LEAST + 1
    if n < 2:
        return False
    grams = np.zeros(n, np.uint64)
    for k in range(_LEAST):
        grams = grams * _STEP + words[k:k + n]
    grams = np.sort(mix(grams))
    return bool((grams[1:] == grams[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a word sequence in sorted order, and how many words each shares with the one before."""
    n = len(words)
    levels = [np.unique(words, return_inverse=True)[1]]
    while levels[-1].max() < n - 1:
        size = 1 << (len(levels) - 1)
        after = np.zeros(n, np.int64)
        after[:n - size] = levels[-1][size:] + 1
        levels.append(np.unique(levels[-1] * (n + 1) + after, return_inverse=True)[1])
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        # Equal ranks of positions with 2**k words left mean 2**k equal words.
        inside = np.maximum(a, b) + (1 << k) <= n
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        a[same] += 1 << k
        b[same] += 1 << k
    return order, np.concatenate([[0], a - order[:-1]])


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs (start, length, period) of a word-hash sequence, by start, then period."""
    if not _repeating(words):
        return []
    order, shared = sorted_suffixes(words)
    edges = np.flatnonzero(shared >= _LEAST)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    root: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    positions, found = order.tolist(), []

    def find(x: int) -> int:
        top = x
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for edge, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = find(edge - 1), find(edge)
        large, small = classes.pop(a, None) or [positions[a]], classes.pop(b, None) or [positions[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        for p in small:
            insort(large, p)
        members = set(small)
        for p in small:
            k = bisect_left(large, p)
            for other in large[max(k - 1, 0):k + 2]:
                i, j = min(p, other), max(p, other)
                length, period = common + j - i, j - i
                if other not in members and length >= max(MIN_LENGTH, MIN_EXPONENT * period) and (i == 0 or words[i - 1] != words[j - 1]):
                    found.append((i, length, period))
        root[b] = a
        classes[a] = large
    return sorted(found)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            hashes, starts, _ = runs(data, offsets, _IS_WORD, _CODES)
            cuts = np.searchsorted(starts, offsets, "left")
            found, kept = [], []
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                here = find_runs(hashes[a:b])
                words = data[offsets[k]:offsets[k + 1]].tobytes().split()
                if here:
                    stays = np.ones(b - a, bool)
                    for start, length, period in here:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                found.append([{"start": s, "length": n, "period": q} for s, n, q in here])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(cuts)), pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The repeated runs of every row of ``docs`` (doc_id, text), and its text without the repeats.

    Returns doc_id, n_words, runs (start, length, period; by start, then
    period) and collapsed: the words that no run contains after its first
    period, joined by one space. A null text has no words; every row returns,
    equal ones too; other columns of the input are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        _run_rows, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
