"""Line deduplication with a fixed-depth tree of line templates.

A line's node in the tree is its token count and its leading tokens; tokens
with a digit are variable from the start. Spark counts, at each node that several
documents reach, in how many documents each token stands at each place. A token that
few have there is the value of a variable field and becomes a wildcard, if the line
has few of them. Such lines are equal in one of several blocks at least, so only lines
that share a block with others are looked at. "Written by Anna Meyer for the sports
desk" thus shares a template with the same line about others. Long lines also
share one if they differ in one half only, so that a change to a well-known line hides nothing.

A template recurs if it stands in three documents of which no two are copies; its
lines are then dropped from all documents. Copies are told by the rest of the text:
they agree in many of their documents' least shingle hashes. Lines that only
copies share stay, as they are no boilerplate but one text kept several times.

Defined results for odd input: a null text stays null, an empty one stays empty;
lines without tokens stay; repeated rows are copies, and each returns. Other columns
pass through, but for ``n_lines`` and ``n_dropped``, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm.scratch import Scratch
from pawhouse.llm.words import mix, runs, slices, text_buffer

DEPTH = 2
#: Documents with a template that makes it recur, none a copy of another; tokens in fewer documents are field values.
MIN_DOCUMENTS = 3
#: At most this many of a template's tokens are wildcards, and at most a third.
MAX_FIELDS = 4
#: Hashes that tell copies, and how many of them copies share at least.
HASHES, SHARED = 16, 6
#: Bits of the filter of blocks that every task holds; if full, it lets more lines through, which a join then removes.
FILTER_BITS = 1 << 24
#: Lines of this many tokens also belong to the two templates that leave one half of them open.
LONG = 12

_CODES = np.arange(256)
_TOKEN = ~np.isin(_CODES, list(b" \t\n\v\f\r"))
_VALUES = _CODES.astype(np.uint64) + np.uint64(1)
_VARIABLE = np.uint64(0x5851F42D4C957F2D)
_SHINGLE = 5
_SEEDS = mix(np.arange(101, 101 + HASHES, dtype=np.uint64)) | np.uint64(1)


def _lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """All lines with tokens of a text column: (text, number in it, first token, token count, node, blocks), and all tokens.

    ``blocks`` has a column for each block that a line may have, 0 where it has fewer. There is one more of them than
    the line may have wildcards, so one at least has none.
    """
    data, offsets = text_buffer(texts)
    tokens, starts, stops = runs(data, offsets, _TOKEN, _VALUES)
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    tokens = np.where(digits[stops] > digits[starts], _VARIABLE, tokens)
    lines = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data == 0x0A) + 1]))
    text = np.searchsorted(offsets[1:], lines, "right")
    edge = np.searchsorted(starts, np.append(lines, len(data)), "left")
    keep = (np.diff(edge) > 0) & (text < len(texts))
    # Where empty lines and texts share a place, the last entry holds the tokens.
    number = np.arange(len(lines)) - np.searchsorted(lines, np.append(offsets[:-1], len(data)), "right")[text] + 1
    first, n = edge[:-1][keep], np.diff(edge)[keep]
    node = n.astype(np.uint64)
    for k in range(DEPTH):
        node = mix(node * _VARIABLE + np.where(k < n, tokens[np.minimum(first + k, len(tokens) - 1)], np.uint64(k)))
    # Sums of tokens mixed with their place tell any stretch of a line apart in two lookups.
    place = np.arange(len(tokens)) - edge[np.searchsorted(edge, np.arange(len(tokens)), "right") - 1]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + place.astype(np.uint64) * _VARIABLE), dtype=np.uint64)])
    parts = np.minimum(n // 3, MAX_FIELDS) + 1
    blocks = np.zeros((len(n), MAX_FIELDS + 1), np.uint64)
    for k in range(MAX_FIELDS + 1):
        a, b = first + n * np.minimum(k, parts) // parts, first + n * np.minimum(k + 1, parts) // parts
        blocks[:, k] = np.where(k < parts, mix(node * _VARIABLE + sums[b] - sums[a] + np.uint64(k)) | np.uint64(1), np.uint64(0))
    return text[keep], number[keep], first, n, node, blocks, tokens


def _document_hashes(texts: pa.Array) -> np.ndarray:
    """The least hash of every text's five-word shingles under each of HASHES functions, 32 bits wide: one row per text."""
    data, offsets = text_buffer(texts)
    tokens, starts, _ = runs(data, offsets, _TOKEN, _VALUES)
    first = np.searchsorted(starts, offsets, "left")
    shingles = tokens.copy()
    for k in range(1, _SHINGLE):
        shingles[:-k or None] = mix(shingles[:-k or None] * _VARIABLE) + tokens[k:]
    found = np.zeros((len(texts), HASHES), np.uint64)
    # The last shingles of a text reach into the next one and are left out where others exist.
    last = np.maximum(first[1:] - _SHINGLE + 1, np.minimum(first[:-1] + 1, first[1:]))
    some = first[:-1] < first[1:]
    if some.any():
        cuts = np.stack([first[:-1][some], last[some]], axis=1).ravel()
        for k, seed in enumerate(_SEEDS):
            found[some, k] = np.minimum.reduceat(np.append(mix(shingles * seed), np.uint64(2**64 - 1)), cuts)[::2]
    return (found >> np.uint64(33)).astype(np.int32)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every text's lines, each once."""
    for batch in batches:
        for part in slices(batch, "text"):
            text, *_, blocks, _ = _lines(part.column("text"))
            text, blocks = np.repeat(text, blocks.shape[1])[blocks.ravel() > 0], blocks[blocks > 0]
            order = np.lexsort((blocks, text))
            text, blocks = text[order], blocks[order]
            fresh = np.ones(len(blocks), bool)
            fresh[1:] = (text[1:] != text[:-1]) | (blocks[1:] != blocks[:-1])
            yield pa.RecordBatch.from_pydict({"block": blocks[fresh].view(np.int64)})


def _line_rows(filter_bits: np.ndarray):
    """The lines with a block that the filter lets through, with their tokens and their document's hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, number, first, n, node, blocks, tokens = _lines(part.column("text"))
                bit = blocks % np.uint64(FILTER_BITS)
                found = filter_bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
                passed = np.flatnonzero((found.astype(bool) & (blocks > 0)).any(axis=1))
                text, number, first, n, node, blocks = (x[passed] for x in (text, number, first, n, node, blocks))
                ends = np.cumsum(n)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + n, n)
                hashes = _document_hashes(part.column("text"))[text]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(text)), pa.array(number.astype(np.int32)), pa.array(node.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * blocks.shape[1], pa.array(blocks.ravel().view(np.int64))),
                     pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(tokens[at].view(np.int64))),
                     pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * HASHES, pa.array(hashes.ravel()))],
                    names=["row", "line", "node", "blocks", "tokens", "document"])
    return run


def _block_filter(blocks: DataFrame) -> np.ndarray:
    """A bit for every block, however many there are: FILTER_BITS / 8 bytes."""
    bit = F.col("block").bitwiseAND(FILTER_BITS - 1)
    words = blocks.select(F.shiftright(bit, 6).alias("at"), (bit % 64).cast("int").alias("bit")).groupBy("at").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[words["at"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint8)


def _are_copies(a: Column | str, b: Column | str) -> Column:
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.reduce(same, F.lit(0), lambda total, x: total + x) >= SHARED


def _recurring(evidence: DataFrame, min_documents: int) -> DataFrame:
    """The templates of ``evidence`` (template, document) that stand in enough documents of which no two are copies.

    One document after the other is picked, the least that is no copy of those before.
    """
    left = evidence.distinct()
    for _ in range(min_documents - 1):
        picked = left.groupBy("template").agg(F.min("document").alias("picked"))
        left = left.join(picked, "template").where(~_are_copies("document", "picked")).drop("picked")
    return left.select("template").distinct()


def recurring_lines(spark: SparkSession, docs: DataFrame, scratch: Scratch, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines (row, line) of ``docs`` (row, text) whose template recurs."""
    shared = scratch.write(docs.select("text").mapInArrow(_block_rows, "block bigint").groupBy("block").agg(F.count("*").alias("n"))
                           .where(F.col("n") >= min_documents).select("block"))
    lines = scratch.write(docs.select("row", "text").mapInArrow(
        _line_rows(_block_filter(shared)), "row bigint, line int, node bigint, blocks array<bigint>, tokens array<bigint>, document array<int>"))

    every = lines.groupBy("node", "tokens").agg(F.count("*").alias("n"), F.first("blocks").alias("blocks")).withColumn("kind", F.xxhash64("node", "tokens"))
    known = every.select("kind", F.explode("blocks").alias("block")).join(shared, "block", "left_semi").select("kind").distinct()
    kinds = scratch.write(every.drop("blocks").join(known, "kind", "left_semi"))
    places = kinds.select("kind", "node", "n", F.posexplode("tokens").alias("place", "token"))
    rare = places.groupBy("node", "place", "token").agg(F.sum("n").alias("n")).where(F.col("n") < min_documents).drop("n")
    opened = places.drop("n").join(rare, ["node", "place", "token"], "left_semi").groupBy("kind").agg(F.collect_set("place").alias("open"))
    fixed = F.transform("tokens", lambda token, place: F.when(~F.array_contains("open", place), token))
    few = F.size("open") <= F.least(F.floor(F.size("tokens") / 3), F.lit(MAX_FIELDS))
    # Nulls stand for wildcards; a hash of their places tells them apart.
    template = F.when(few, F.xxhash64("node", fixed, F.array_sort("open"))).otherwise(F.col("kind"))
    n = F.size("tokens")
    half = F.floor(n / 2).cast("int")
    halves = [F.when(n >= LONG, F.xxhash64("node", F.lit(k), F.slice("tokens", start, length)))
              for k, (start, length) in enumerate(((F.lit(1), half), (half + 1, n - half)))]
    templates = kinds.join(opened, "kind", "left").select("node", "tokens", F.explode(F.array_compact(F.array(template, *halves))).alias("template"))
    placed = scratch.write(lines.join(templates, ["node", "tokens"]).select("row", "line", "template", "document"))
    found = scratch.write(placed.join(_recurring(placed.select("template", "document"), min_documents), "template", "left_semi")
                          .select("row", "line").distinct())
    scratch.remove(shared, lines, kinds, placed)
    return found


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines of recurring templates, plus ``n_lines`` (before) and ``n_dropped``."""
    scratch = Scratch(spark, "recurring-lines")
    docs = docs.drop("n_lines", "n_dropped")
    row = F.xxhash64(*(c for c in ("doc_id", "text") if c in docs.columns))
    # Written first, so that the join knows the size of its small side.
    found = recurring_lines(spark, docs.select(row.alias("row"), F.col("text").cast("string").alias("text")), scratch, min_documents)
    dropped = scratch.write(found.groupBy("row").agg(F.collect_set("line").alias("dropped")))
    scratch.remove(found)
    # Hashed on the side of the line numbers, so that texts are dealt out but never sorted, at any size.
    joined = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(dropped.hint("shuffle_hash"), "row", "left")
    text = F.split("doc.text", "\n")
    kept = F.array_join(F.filter(text, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    columns = [F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept).alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.array_size(text), F.lit(0)).alias("n_lines"), F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"))
