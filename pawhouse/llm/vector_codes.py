"""Vectors as short codes: the nearest codebook entry of each of their parts.

Codebooks are learned by Lloyd's rounds in integers, so the result is the same
however the vectors are spread. Every block of vectors gets one cover tree per part,
written once; a round assigns whole subtrees where the triangle
inequality allows and adds up their stored sums, and only one small sum
per block, part and entry moves.

Defined results for odd input: vectors that are null, or hold a null or
non-finite component, or are not as long as the one with the least vec_id, are
left out; parts are filled up with zeros where the length is no multiple;
components beyond ``LARGEST`` count as that much; with fewer vectors than
entries the codebooks are smaller; equal rows each return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm.cover_tree import CoverTree, build, nearest, sums
from pawhouse.llm.hot_keys import join_per_key
from pawhouse.session import scratch_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps per unit: components become floor(SCALE * x).
SCALE = 4096
LARGEST = 2.0 ** 17
#: Vectors that share a set of trees.
BLOCK = 4096

_TREE = "struct<" + ", ".join(f"{name}: array<{'double' if name == 'radius' else 'bigint'}>" for name in CoverTree._fields) + ">"
_BLOCKS = f"vec_ids array<bigint>, labels array<bigint>, points array<bigint>, trees array<{_TREE}>"
_TREE_TYPE = pa.struct([(name, pa.list_(pa.float64() if name == "radius" else pa.int64())) for name in CoverTree._fields])

#: Per part: one row per entry.
Codebooks = list[np.ndarray]


def _whole_numbers(rows: np.ndarray, parts: int) -> np.ndarray:
    """Vectors in steps of 1 / SCALE, cut into parts: (vector, part, place in the part)."""
    steps = np.floor(np.clip(rows, -LARGEST, LARGEST) * SCALE).astype(np.int64)
    width = -(-rows.shape[1] // parts)
    return np.pad(steps, ((0, 0), (0, width * parts - rows.shape[1]))).reshape(len(rows), parts, width)


def _block_rows(width: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                points = _whole_numbers(block.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width), parts)
                trees = [{name: values.tolist() for name, values in build(points[:, p])._asdict().items()} for p in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([block.column("label").to_pylist()], pa.list_(pa.int64())),
                     pa.array([points.ravel()], pa.list_(pa.int64())), pa.array([trees], pa.list_(_TREE_TYPE))],
                    names=["vec_ids", "labels", "points", "trees"])
    return run


def _read_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, list[CoverTree]]]:
    for batch in batches:
        for ids, labels, points, trees in zip(*map(batch.column, ("vec_ids", "labels", "points", "trees")), strict=True):
            yield (ids.values, labels.values, points.values.to_numpy().reshape(len(ids.values), parts, -1),
                   [CoverTree(*(tree[name].values.to_numpy() for name in CoverTree._fields)) for tree in trees])


def _sum_rows(codebooks: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, points, trees in _read_blocks(batches, len(codebooks)):
            found = [sums(tree, points[:, p], codebooks[p]) for p, tree in enumerate(trees)]
            totals = np.array([t for _, t in found])
            part, entry, place = np.indices(totals.shape).reshape(3, -1)
            counts = np.repeat(np.concatenate([c for c, _ in found]), totals.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, totals.ravel(), counts)],
                                             names=["part", "entry", "place", "total", "n"])
    return run


def _code_rows(codebooks: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, points, trees in _read_blocks(batches, len(codebooks)):
            codes = np.stack([nearest(tree, points[:, p], codebooks[p]) for p, tree in enumerate(trees)], axis=1)
            error = sum(((points[:, p] - codebooks[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(len(codebooks)))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()], pa.string()), pa.array(error, pa.int64())],
                names=["vec_id", "label", "code", "error"])
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding (doubles) of the vectors that are not null and hold only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("embedding").isNotNull() & finite)


def compress_vectors(spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from ``vectors`` (vec_id, label, embedding) and encode them.

    Returns the rows (vec_id, label, code, error) and the codebooks. A code has
    two hex digits per part; the error is the squared distance, in steps of
    1 / SCALE, between a vector and what its code stands for. The codebooks
    start with the vectors of the least vec_ids.
    """
    usable = usable_vectors(vectors)
    first = usable.orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), []
    width = len(first[0].embedding)
    start = _whole_numbers(np.array([row.embedding for row in first if len(row.embedding) == width]).reshape(-1, width), parts)
    codebooks = [start[:, p] for p in range(parts)]

    path = scratch_path(spark, "vector-blocks")
    usable.where(F.size("embedding") == width).mapInArrow(_block_rows(width, parts), _BLOCKS).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        totals = (blocks.mapInArrow(_sum_rows(codebooks), "part bigint, entry bigint, place bigint, total bigint, n bigint")
                  .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        codebooks = [book.copy() for book in codebooks]
        for part, entry, place, total, n in totals.collect():  # one row per number in the codebooks
            codebooks[part][entry, place] = total // n
    return blocks.mapInArrow(_code_rows(codebooks), "vec_id bigint, label bigint, code string, error bigint"), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over the rows of equal label (nulls together)."""
    sums_by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_per_key(codes, sums_by_label, "label", "n")
