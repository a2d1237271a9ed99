"""Benchmark decontamination with a distributed positional inverted index.

The index stores, for segments of about four megabytes of text, every word's
positions. A phrase is found inside a segment by starting from the positions of
its rarest word and intersecting them with the offset-adjusted positions of
the others. Documents never move: only matches do. Phrases come in blocks of
bounded size, so a large benchmark costs more passes over the index, not more
memory.

Defined results for odd input: a null or word-less document has no words and no
match; a null or word-less benchmark text is no phrase; repeated benchmark rows
count once per identifier; an item without an identifier still marks words
but is not listed. Other columns of either table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm.words import slices, word_hashes
from pawhouse.session import scratch_path

WINDOW = 10
PHRASE_BLOCK_CHARS = 16_000_000
_CANDIDATES = 1 << 20

_INDEX = ("segment string, ids array<bigint>, words binary, terms binary, lists binary, postings binary")
_MATCHES = "segment string, ordinal int, item_id string, starts array<int>, stops array<int>"


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``docs`` (doc_id, text) to ``path`` and return it.

    One row per segment: its document ids, where each document's words start,
    the sorted distinct word hashes, and each word's list of positions.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = word_hashes(part.column("text"))
                order = np.argsort(hashes, kind="stable").astype(np.int32)
                ranked = hashes[order]
                first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
                yield pa.RecordBatch.from_pydict({
                    "segment": [f"{partition}-{n}"],
                    "ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "words": [offsets.astype(np.int32).tobytes()],
                    "terms": [ranked[first].tobytes()],
                    "lists": [np.append(first, len(ranked)).astype(np.int32).tobytes()],
                    "postings": [order.tobytes()],
                })
                n += 1

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(segments, _INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def phrases_of(texts: pa.Array, window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word windows of each text as (hash matrix, text number of each row), one pair per window length.

    A text of at least ``window`` words gives all its windows, a shorter one gives itself.
    """
    hashes, offsets = word_hashes(texts)
    by_length: dict[int, list] = {}
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b > a:
            size = min(window, int(b - a))
            rows = np.lib.stride_tricks.sliding_window_view(hashes[a:b], size)
            by_length.setdefault(size, []).append((rows, np.full(len(rows), k)))
    return [tuple(map(np.concatenate, zip(*found, strict=True))) for found in by_length.values()]


def _intersect(terms, lists, postings, docs, phrases, slop):
    """Places of the phrases (rows of word hashes) in one segment: (row, document, start, stop) arrays.

    With ``slop`` 0 the words stand exactly in order; else each may stand up to
    ``slop`` words from its place, counted from the phrase's rarest word.
    """
    width = phrases.shape[1]
    at = np.minimum(np.searchsorted(terms, phrases), max(len(terms) - 1, 0))
    rows = np.flatnonzero((terms[at] == phrases).all(axis=1)) if len(terms) else np.zeros(0, int)
    at = at[rows]
    counts = lists[at + 1] - lists[at]
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    rarest = np.take_along_axis(counts, by_rarity[:, :1], 1)[:, 0].astype(np.int64)
    keys = (np.repeat(np.arange(len(terms)), np.diff(lists)) << 32) | postings
    blocks = np.searchsorted(np.cumsum(rarest), np.arange(0, int(rarest.sum()), _CANDIDATES), "left")
    edges = np.unique(np.append(blocks, len(rows)))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        some = np.repeat(np.arange(a, b), rarest[a:b])
        nth = np.arange(len(some)) - np.repeat(np.cumsum(rarest[a:b]) - rarest[a:b], rarest[a:b])
        place = by_rarity[some, 0]
        found = postings[lists[at[some, place]] + nth].astype(np.int64)
        doc = np.searchsorted(docs, found, "right") - 1
        start, low, high = found - place, docs[doc], docs[doc + 1]
        for k in range(1, width):
            place = by_rarity[some, k]
            term = at[some, place].astype(np.int64) << 32
            least = np.maximum(start + place - slop, low)
            hit = keys[np.minimum(np.searchsorted(keys, term | least), len(keys) - 1)]
            keep = (hit >= (term | least)) & (hit <= (term | np.minimum(start + place + slop, high - 1))) & (least < high)
            some, start, low, high, doc = some[keep], start[keep], low[keep], high[keep], doc[keep]
        yield rows[some], doc, np.maximum(start, low), np.minimum(start + width, high)


def _ranges(item, doc, start, stop):
    """Merge overlapping places of one item in one document; returns (doc, item, starts, stops) per pair."""
    order = np.lexsort((stop, start, item, doc))
    item, doc, start, stop = item[order], doc[order], start[order], stop[order]
    pair = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])]))
    for a, b in zip(pair, [*pair[1:], len(item)], strict=True):
        ends = np.maximum.accumulate(stop[a:b])
        fresh = np.flatnonzero(np.concatenate([[True], start[a + 1:b] > ends[:-1]]))
        yield int(doc[a]), int(item[a]), start[a:b][fresh].tolist(), ends[np.append(fresh[1:], b - a) - 1].tolist()


def find_phrases(index: DataFrame, phrases: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where windows of ``phrases`` (item_id, text) occur in the indexed documents.

    Returns (segment, ordinal, item_id, starts, stops): the document as the index
    numbers it and the merged word ranges that the item's windows cover there.
    """
    rows = phrases.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // PHRASE_BLOCK_CHARS
    found = None
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        names = block.column("item_id").to_pylist()
        wanted = phrases_of(block.column("text").combine_chunks(), window)

        def search(batches: Iterator[pa.RecordBatch], names=names, wanted=wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    terms = np.frombuffer(row["terms"], np.uint64)
                    lists, postings, docs = (np.frombuffer(row[c], np.int32) for c in ("lists", "postings", "words"))
                    places = [(owner[rows], doc, start, stop) for matrix, owner in wanted
                              for rows, doc, start, stop in _intersect(terms, lists, postings, docs, matrix, slop)]
                    item, doc, start, stop = map(np.concatenate, zip(*places, strict=True)) if places else [np.zeros(0, int)] * 4
                    if not len(item):
                        continue
                    start, stop = start - docs[doc], stop - docs[doc]
                    out = [(row["segment"], d, names[i], a, b) for d, i, a, b in _ranges(item, doc, start, stop)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                            pa.string(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)],
                        names=["segment", "ordinal", "item_id", "starts", "stops"])

        part = index.select("segment", "words", "terms", "lists", "postings").mapInArrow(search, _MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per indexed document: doc_id, n_words, n_hit (words inside any match), items (distinct, sorted)."""
    counts = index.select("segment", "ids", "words").mapInArrow(_word_counts, "segment string, ordinal int, doc_id bigint, n_words bigint")
    covered = F.aggregate(
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip("starts", "stops")))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto")),
        lambda a, r: F.struct((a.n + F.greatest(F.lit(0), r.stops - F.greatest(r.starts, a.upto))).alias("n"),
                              F.greatest(a.upto, r.stops).alias("upto")),
        lambda a: a.n)
    hits = matches.groupBy("segment", "ordinal").agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return counts.join(hits, ["segment", "ordinal"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.diff(np.frombuffer(row["words"], np.int32)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "segment": [row["segment"]] * len(counts), "ordinal": pa.array(np.arange(len(counts), dtype=np.int32)),
                "doc_id": pa.array(row["ids"], pa.int64()), "n_words": counts})


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Index ``docs``, look up every window of ``benchmark`` and report each document's contamination."""
    index = build_index(docs, scratch_path(spark, "phrase-index"))
    return contamination(index, find_phrases(index, benchmark, window))
