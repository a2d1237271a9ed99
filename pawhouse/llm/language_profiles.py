"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three letters, with
a blank at word edges) in order. A text gets the language whose profile has the
least out-of-place distance to its own: the sum, over the text's n-grams, of how
far each stands from its rank in the language profile, or the largest possible
distance where it is missing.

Defined results for odd input: a null text and one without a letter are ``und``
with score 0; equal distances go to the language first in name order; with no
labelled text to learn from, every text is ``und``. Other columns pass through, but for
``lang_pred`` and ``score``, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
#: The profiles are learned from about this many labelled texts of each language, picked by hash.
SAMPLE_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 10_000
UNKNOWN = "und"

_BLANK = 32
_PIECE = 1 << 20
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point: itself if it is a letter, else a blank."""
    if not _letters:
        _letters.append(np.array([c if chr(c).isalpha() else _BLANK for c in range(0x110000)], np.uint32))
    return _letters[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, as numbers, and how often each occurs (in pieces, so memory is bounded)."""
    table, grams, counts = _letter_table(), [], []
    for at in range(0, len(text or ""), _PIECE):
        codes = table[np.frombuffer(f" {text[at:at + _PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[np.concatenate([[True], (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)])].astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        found = np.concatenate([codes[codes != _BLANK], pairs, pairs[:-1] << 21 | codes[2:]])
        found.sort()
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
        grams.append(found[first])
        counts.append(np.diff(np.append(first, len(found))))
    if len(grams) > 1:
        distinct, where = np.unique(np.concatenate(grams), return_inverse=True)
        return distinct, np.bincount(where, np.concatenate(counts)).astype(np.int64)
    return (grams[0], counts[0]) if grams else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of each language from a bounded sample of labelled rows (lang, text)."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, per_language / max(r.n, 1)))))
    sample = rows.where(F.pmod("h", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).dropDuplicates(["lang", "h"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    ranked = (sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("rank") <= size).select("lang", "gram", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked, key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: the same order as the profile, 0: nothing in common) to rows with ``text``."""
    names = sorted(profiles)
    known = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
    ranks = np.full((len(names), len(known)), -1, np.int32)
    for k, name in enumerate(names):
        ranks[k, np.searchsorted(known, np.array(profiles[name], np.int64))] = np.arange(len(profiles[name]))

    def predict(text: str | None) -> tuple[str, float]:
        grams, counts = ngram_counts(text)
        if not len(names) or not np.any((grams != _BLANK) & (grams < 1 << 21)):
            return UNKNOWN, 0.0
        top = _top(grams, counts, size)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        rank = np.where(known[at] == top, ranks[:, at], -1)
        away = np.where(rank >= 0, np.minimum(np.abs(rank - np.arange(len(top))), size), size).sum(axis=1)
        best = int(np.argmin(away))
        return names[best], float(1 - away[best] / (size * len(top)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")
