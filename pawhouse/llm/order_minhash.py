"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with its
occurrence number. A sketch takes the few shingles that are least under one hash
function and keeps them in text order, so it agrees between two documents only
if they share these shingles in the same order. Documents that agree in a
sketch are candidates; an alignment inside a diagonal band decides. Two documents
are near duplicates if the aligned shingles are at least 0.8 of all shingles of
both. Linked documents form one class.

Equal texts meet in one node first. Every node is then compared with the leader
that it shares most buckets with; a leader is the member that agrees with
most others: the original of a group of edited copies, where it is kept. Buckets
that still hold several classes are compared in full if they are small.

Larger ones are finished exactly, too, so no two similar documents that agree in a
sketch end in different classes. Each member's differences from the leader of the
bucket are listed. A text that is not similar to the leader is similar to another
member only if both differ from the leader in the same way: they share about half of
the other's differences or more, and all but a few of its own. Edits made independently
hardly ever do, nor do texts that only have a passage in common, so a large bucket
leads to few pairs. A bucket of n documents costs some multiple of n comparisons,
not n squared.

Defined results for odd input: texts of under five words are one shingle;
null texts and texts without a word are classes of their own (class_id is their
doc_id); rows with equal doc_id and text are copies; a null doc_id is a value like
others. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawhouse.llm.components import connected_components
from pawhouse.llm.scratch import EARLY_FILTER, Scratch, settings
from pawhouse.llm.words import mix, slices, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 24
#: Shingles per sketch.
LENGTH = 6
#: In buckets of up to this many members all pairs of different classes are compared; in larger ones differences from the leader choose the pairs.
SMALL = 8
#: Members of a cell that one side of a comparison of all pairs holds at a time.
BLOCK = 256

_STEP = np.uint64(0x2545F4914F6CDD1D)
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """One 64-bit value per shingle of a word-hash sequence; repeats differ by their occurrence number."""
    size = min(SHINGLE, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    found = np.zeros(n, np.uint64)
    for k in range(size):
        found = found * _STEP + words[k:k + n]
    found = mix(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    if same.any():
        at = np.arange(n)
        nth = np.zeros(n, np.uint64)
        nth[order] = at - np.maximum.accumulate(np.where(same, 0, at))
        found = mix(found + nth * _STEP)
    return found


def sketches(shingles: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches: per hash function its LENGTH least shingles, hashed in text order."""
    ranks = shingles[None, :] * _SEEDS[:, None]
    ranks ^= ranks >> np.uint64(31)
    length = min(LENGTH, len(shingles))
    least = np.sort(np.argpartition(ranks, length - 1, axis=1)[:, :length], axis=1) if length < len(shingles) \
        else np.tile(np.arange(length), (SKETCHES, 1))
    out = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(length):
        out = mix(out * _STEP + shingles[least[:, k]])
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles of two labelled sequences over all their shingles (0 if it must be below ``least``).

    A pair that similar leaves few shingles unaligned, so aligned ones lie near
    the diagonal; matches outside that band are ignored. The alignment is the
    longest run of matches that rise in both sequences.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = total * (1 - least) / (1 + least) + 1
    order = np.argsort(a)
    at = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
    here = np.flatnonzero((a[at] == b) & (np.abs(at - np.arange(len(b))) <= band))
    at = at[here]
    aligned = len(at)
    if aligned / (total - aligned) >= least and np.any(at[1:] < at[:-1]):
        tails: list[int] = []
        for p in at.tolist():
            k = bisect_left(tails, p)
            tails[k:k + 1] = [p]
        aligned = len(tails)
    return aligned / (total - aligned)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, offsets = word_hashes(part.column("text"))
            found = [labelled_shingles(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            node = [int(mix(np.bitwise_xor.reduce(mix(s + np.arange(len(s), dtype=np.uint64) * _STEP), keepdims=True)
                            + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in found]
            keys = [sketches(s).view(np.int64) if len(s) else None for s in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(node, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["row", "doc_id", "node", "keys"])


@lru_cache(64)
def _shingles(text: str) -> np.ndarray:
    """The shingles of a text; one that many others are compared with is cut up once."""
    return labelled_shingles(word_hashes(pa.array([text]))[0])


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [similarity(_shingles(x.as_py()), _shingles(y.as_py()), least) for x, y in zip(batch.column("left"), batch.column("right"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(score, pa.float64())], names=["a", "b", "similarity"])
    return run


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) of nodes whose texts are similar; b is the one that many pairs share."""
    scored = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
              .select("a", "b", "left", "right").mapInArrow(_verify(least), "a bigint, b bigint, similarity double"))
    return scored.where(F.col("similarity") >= least).select("a", "b")


def _difference_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, others, found = [], [], []
        for x, y in zip(batch.column("text"), batch.column("hub_text"), strict=True):
            a, b = _shingles(x.as_py()), _shingles(y.as_py())
            own.append(len(a))
            others.append(len(b))
            found.append(np.setxor1d(a, b, assume_unique=True).view(np.int64))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("hub", "node", "apart")), pa.array(own, pa.int32()), pa.array(others, pa.int32()), pa.array(found, pa.list_(pa.int64()))],
                                         names=["hub", "node", "apart", "shingles", "hub_shingles", "differences"])


def _differences(led: DataFrame, texts: DataFrame) -> DataFrame:
    """``led`` (hub, node, apart) with the shingles that only one of both texts has, and the share ``alike`` of common ones."""
    both = led.join(texts, "node").join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
    found = both.select("hub", "node", "apart", "text", "hub_text").mapInArrow(
        _difference_rows, "hub bigint, node bigint, apart boolean, shingles int, hub_shingles int, differences array<bigint>")
    total, n = F.col("shingles") + F.col("hub_shingles"), F.size("differences")
    return found.withColumn("alike", (total - n) / (total + n))


def _same_differences(near: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different classes and with one hub that may be similar, a not being similar to the hub.

    Two texts differ from each other in what only one of them has or lacks against the hub. Similar
    texts differ in few shingles, so they share all but that many of their differences from the hub. As a
    differs more from it than similar texts may, b also shares about half of its own with a. In order
    of rarity, the first difference that both share is followed by that many in both, less one.
    """
    most = (1 - least) / (1 + least)
    each = near.select("hub", "node", "root", "shingles", "hub_shingles", "alike", F.size("differences").alias("n"), F.explode("differences").alias("cell"))
    common = each.groupBy("hub", "cell").agg(F.count("*").alias("held"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    ranked = each.join(common.select("hub", "cell", "held"), ["hub", "cell"]).withColumn(
        "left", F.row_number().over(Window.partitionBy("hub", "node").orderBy(F.desc("held"), F.desc("cell"))))
    ranked = ranked.where(F.col("left") >= F.col("n") - most * (1 + 1 / least) * F.col("shingles") - 1e-6)
    need = (F.col("n") - most * (F.col("shingles") - F.col("hub_shingles"))) / 2
    first = ranked.where(F.col("alike") < least).select("hub", "cell", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("shingles").alias("shingles_a"),
                                                        F.col("n").alias("n_a"), F.col("left").alias("left_a"))
    second = ranked.where(F.col("left") >= need - 1e-6).select("hub", "cell", F.col("node").alias("b"), "root", "shingles", "n", "left")
    shared = (F.col("n_a") + F.col("n") - most * (F.col("shingles_a") + F.col("shingles"))) / 2 - 1e-6
    return first.join(second, ["hub", "cell"]).where((F.col("root_a") != F.col("root")) & (F.least("left_a", "left") >= shared)).select("a", "b")


def _all_pairs(cells: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different classes in each cell whose sizes allow them to be similar; no task holds a whole large cell."""
    mixed = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = cells.join(mixed.select("cell", "blocks"), "cell").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    first = placed.select("cell", F.col("node").alias("a"), "root", "shingles", "block", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    second = placed.select("cell", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("shingles").alias("shingles_b"),
                           F.col("block").alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("block"))
    return first.join(second, ["cell", "block", "other"]).where("root <> root_b and (block < other or a < b)").where(
        F.least("shingles", "shingles_b") >= F.greatest("shingles", "shingles_b") * least - 1e-6).select("a", "b")


def _linked(rows: DataFrame, sketched: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """The class (node, root) of every node that is similar to another one."""
    nodes = sketched.groupBy("node").agg(F.min("row").alias("row"), F.first("keys").alias("keys"))
    keyed = nodes.select("node", "row", F.explode("keys").alias("cell"))
    members = scratch.write(keyed.join(keyed.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1"), "cell"))
    known = scratch.write(members.groupBy("node").agg(F.min("row").alias("row"), F.sum("size").alias("weight")))
    # The filter is true for all; with one on the smaller side, Spark drops most other texts before they are shuffled.
    with settings(rows.sparkSession, EARLY_FILTER):
        texts = scratch.write(rows.select("row", "text").join(known.where("weight > 1").select("row", "node"), "row").dropDuplicates(["node"]).select("node", "text"))

    # First every node with the leader that it shares most buckets with: one pair for most copies.
    leaders = members.join(known.select("node", "weight"), "node").groupBy("cell").agg(F.max(F.struct("weight", "node")).alias("leader")).select(
        "cell", F.col("leader.node").alias("hub"), F.col("leader.weight").alias("weight"))
    buckets = scratch.write(members.select("cell", "node", "size").join(leaders, "cell"))
    shared = buckets.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("shared"))
    tried = scratch.write(shared.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("shared", "hub")).getField("hub").alias("b")))
    roots = connected_components(_similar(tried, texts, least), scratch)

    def rooted(cells: DataFrame) -> DataFrame:
        return cells.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def compare(pairs: DataFrame) -> DataFrame:
        """The classes after the ``pairs`` (a, b) that were not among the first are aligned, too."""
        pairs = pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.first("b").alias("b"))
        before = tried.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        pairs = scratch.write(pairs.join(before, ["low", "high"], "left_anti").select(
            F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("a"), "b"))
        more = scratch.write(_similar(pairs, texts, least))
        return roots if more.isEmpty() else connected_components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), scratch)

    # Then buckets that still hold several classes: all pairs of small ones, and in large ones every member with the leader.
    placed = rooted(buckets)
    mixed = scratch.write(placed.groupBy("cell").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.when(F.col("node") == F.col("hub"), F.col("root"))).alias("hub_root"),
        F.max(F.struct("weight", "hub")).alias("leader")).where("low < high").select("cell", "hub_root", "leader"))
    # Leaders of one class are much alike, so one of them serves all its buckets and a text is compared with it once.
    chief = mixed.groupBy("hub_root").agg(F.max("leader").getField("hub").alias("chief"))
    placed = scratch.write(placed.join(mixed.join(chief, "hub_root").select("cell", "hub_root", "chief"), "cell"))
    small = placed.where(F.col("size") <= SMALL).select("cell", "node", "root")
    pairs = small.select("cell", F.col("node").alias("a"), F.col("root").alias("root_a")).join(small.withColumnRenamed("node", "b"), "cell").where("root_a < root").select("a", "b")
    # Written, so that Spark knows how few they are when it plans the joins with texts.
    led = scratch.write(placed.where((F.col("size") > SMALL) & (F.col("node") != F.col("chief"))).select(
        F.col("chief").alias("hub"), "node", (F.col("root") != F.col("hub_root")).alias("apart")).distinct())
    near = scratch.write(_differences(led, texts))
    close = near.where(F.col("alike") >= least - 1e-9)
    roots = compare(pairs.unionByName(close.where("apart").select(F.col("node").alias("a"), F.col("hub").alias("b"))))

    # Last, members of large buckets that may be similar to each other although they are not, or not in that order, similar to the leader.
    return compare(_all_pairs(rooted(close.select(F.col("hub").alias("cell"), "node", "shingles")), least).unionByName(_same_differences(rooted(near), least)))


def near_duplicates(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text).

    Returns (row, doc_id, class_id): ``row`` is a hash of doc_id and text that,
    with doc_id, finds the row again; ``class_id`` is the least doc_id of its class.
    """
    scratch = Scratch(spark, "near-duplicates")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    sketched = scratch.write(rows.mapInArrow(_sketch_rows, "row bigint, doc_id bigint, node bigint, keys array<bigint>"))
    roots = _linked(rows, sketched.where("node is not null"), scratch, least)
    # Written, so that a large class is reduced before it moves to find its least doc_id, and split when joined to it.
    rooted = scratch.write(sketched.select("row", "doc_id", "node").join(roots, "node", "left").select(
        "row", "doc_id", F.coalesce("root", "node").alias("root")))
    scratch.remove(but=(rooted,))
    first = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(first, "root", "left").select(
        "row", "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def keep_one(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the least doc_id."""
    kept = near_duplicates(spark, docs, least).where("doc_id <=> class_id").select(F.col("row").alias("kept"), F.col("doc_id").alias("id")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"))
    found = whole.join(kept, (F.col("row") == F.col("kept")) & F.col("doc_id").eqNullSafe(F.col("id")))
    return found.dropDuplicates(["row", "doc_id"]).select("doc.*")
