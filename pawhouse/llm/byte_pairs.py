"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Two neighbours agree on the text from the first pre-token boundary that both
find in their overlap; cutting there gives pieces that can be encoded apart
without changing a single id. Decoding concatenates the bytes of the ids.

Defined results for odd input: a null or empty text has no ids and decodes to
no bytes; repeated rows are encoded each; a text without a common boundary in an
overlap is encoded as one piece from the last one on. Other columns are
ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 50_000, 500
_LOOKAHEAD = 4

_codecs: dict[tuple[str, int], tuple] = {}


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank per line), small enough to send with each task."""
    with open(path, "rb") as file:
        return file.read()


def codec(ranks: bytes):
    """(encoder, bytes of each id) for a rank file's content; built once per Python process."""
    import tiktoken

    key = (PATTERN, hash(ranks))
    if key not in _codecs:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        by_id = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            by_id[rank] = token
        _codecs[key] = encoder, by_id
    return _codecs[key]


def boundaries(text: str, start: int = 0) -> list[int]:
    """Where pre-tokens start in ``text``, plus ``start``; those that following text could change are left out."""
    import regex

    found = [m.start() for m in regex.finditer(PATTERN, text)]
    return [start + p for p in found if p <= len(text) - _LOOKAHEAD]


def _encode(ranks: bytes, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = codec(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [np.asarray(encoder.encode_ordinary(t or ""), np.int32) for t in part.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), tokens], names=[*keep, "ids"])
    return run


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk its boundaries in the overlap with the chunk before and with the one after."""
    for batch in batches:
        starts = batch.column("start").to_pylist()
        found = [boundaries(t, s) for t, s in zip(batch.column("text").to_pylist(), starts, strict=True)]
        size, overlap = batch.column("chunk")[0].as_py(), batch.column("overlap")[0].as_py()
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), batch.column("start"),
            pa.array([[p for p in x if p < s + overlap] for x, s in zip(found, starts, strict=True)], kind),
            pa.array([[p for p in x if p >= s + size] for x, s in zip(found, starts, strict=True)], kind),
        ], names=["row", "start", "head", "tail"])


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut texts (row, text) at boundaries where neighbouring chunks agree: (row, start, text)."""
    n = F.ceil((F.length("text") - overlap) / chunk)
    chunks = long.select("row", "text", F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)).alias("k")).select(
        "row", (F.col("k") * chunk).alias("start"), F.lit(chunk).alias("chunk"), F.lit(overlap).alias("overlap"),
        F.expr(f"substring(text, int(k * {chunk} + 1), {chunk + overlap})").alias("text"))
    edges = chunks.repartition("row", "start").mapInArrow(_edges, "row bigint, start bigint, head array<bigint>, tail array<bigint>")
    # A chunk's boundaries are certain from the cut that it shares with the chunk before; without one, all later cuts fall away.
    by_start = Window.partitionBy("row").orderBy("start")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(by_start)))
    cuts = (edges.select("row", "start", F.when(F.col("start") == 0, F.lit(0)).otherwise(shared).alias("cut"))
            .select("row", "cut", F.max(F.col("cut").isNull()).over(by_start).alias("lost")).where("not lost")
            .groupBy("row").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))
    return (long.join(cuts, "row").select("row", "text", "cuts", F.posexplode("cuts").alias("k", "start"))
            .select("row", "start", F.expr("substring(text, int(start + 1), int(coalesce(get(cuts, k + 1), length(text)) - start))").alias("text")))


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): one row (doc_id, ids) per input row."""
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    one_chunk = F.coalesce(F.length("text"), F.lit(0)) <= chunk + overlap
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    short = rows.where(one_chunk).mapInArrow(_encode(ranks, ["doc_id"]), f"doc_id {kind}, ids array<int>")
    # doc_id may repeat or be null, so long texts are told apart by content: equal texts have equal ids.
    long = rows.where(~one_chunk).withColumn("row", F.xxhash64("text", F.length("text")))
    texts = long.select("row", "text").dropDuplicates(["row"])
    pieces = _pieces(texts, chunk, overlap).repartition("row", "start")
    encoded = (pieces.mapInArrow(_encode(ranks, ["row", "start"]), "row bigint, start bigint, ids array<int>")
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts"))
               .select("row", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(long.select("doc_id", "row").join(encoded, "row").select("doc_id", "ids"))


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for, in place of a column of that name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, by_id = codec(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("ids")
                decoded = [b"".join(map(by_id.__getitem__, x.values.to_pylist())) if x.is_valid else b"" for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])

    tokens = tokens.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")
