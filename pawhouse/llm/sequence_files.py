"""Token ids as Arrow files of equal-length sequences, for zero-copy random access.

Documents are encoded in ascending doc_id order, each closed by an end id, and
laid end to end. A shard (one per task) holds them as record batches of two
fixed-size lists: ``ids`` and ``mask``, which is false only for the padding
after a shard's last id. All batches but the last have the same number of
sequences, so any id's place follows from its number, and a mapped file is read
without parsing or copying. A second file per shard lists its documents.

Defined results for odd input: a null or empty text holds the end id alone;
repeated rows are written each; a null doc_id comes first, and rows of equal
doc_id stand in the order of their texts. An empty table has no shards. Other
columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawhouse.llm.shared_files import create, open_random
from pawhouse.llm.words import slices
from pawhouse.session import scratch_path

LENGTH, SEQUENCES = 2048, 64
#: A lone space between two other characters always starts a pre-token, so the parts around it encode apart.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Parts that an encoder remembers, and the length of the longest: some 150 MB.
_KEPT, _KEPT_CHARS = 1_000_000, 40
#: Bytes of text encoded at a time; only a longer text exceeds them.
_GROUP = 1 << 20


@lru_cache(2)
def load_tokenizer(content: str):
    """A tokenizer from the content of its JSON file, which takes a Python process about a second; special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


class PartEncoder:
    """Encodes texts with the tokenizers library, remembering the ids of short parts that come again.

    Ids are 16 bits wide if the vocabulary and ``end_id`` allow it, else 32.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer, self.known = load_tokenizer(tokenizer), {}
        self.width = np.uint16 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        self.code = "H" if self.width is np.uint16 else "I"

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of the encoder's width.

        A part is known by what follows its lone space. Other parts, such as the
        first of a text, are known by all of it and a space at the end, which
        the former never have.
        """
        keys = []
        for text in texts:
            first, *rest = text.split(" ")
            keys.append([first + " ", *rest])
        new = set().union(*keys).difference(self.known)
        # White space around a piece means that some spaces were not alone, so cuts may be wrong.
        odd = {k for k in new if not k[:1].strip() or (k[-1] != " " and k[-1].isspace()) or (k[-1] == " " and k[-2:-1].isspace())}
        if odd:
            for i, text in enumerate(texts):
                if not odd.isdisjoint(keys[i]):
                    first, *rest = _CUT.split(text)
                    keys[i] = [first + " ", *[part + " " if part[-1] == " " else part[1:] for part in rest]]
            new = set().union(*keys).difference(self.known)
        if len(self.known) + len(new) > _KEPT:
            self.known, new = {}, set().union(*keys)
        known, new = self.known, list(new)
        found = self.tokenizer.encode_batch_fast([k[:-1] if k[-1] == " " else " " + k for k in new], add_special_tokens=False)
        known.update({key: array(self.code, e.ids).tobytes() for key, e in zip(new, found, strict=True)})
        encoded = [b"".join(map(known.__getitem__, each)) for each in keys]
        for key in new:
            if len(key) > _KEPT_CHARS:
                del known[key]
        return encoded


@lru_cache(2)
def part_encoder(tokenizer: str, end_id: int) -> PartEncoder:
    """One encoder per Python process, so that tasks profit from what earlier ones have learned."""
    return PartEncoder(tokenizer, end_id)


def _schema(width: type, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), length)), ("mask", pa.list_(pa.bool_(), length))])


class _ShardWriter:
    """Lays ids end to end in record batches of equal-length sequences."""

    def __init__(self, folder: str, width: type, length: int, sequences: int):
        self.schema, self.length, self.block = _schema(width, length), length, length * sequences * np.dtype(width).itemsize
        self.width, self.rest = width, bytearray()
        self.uri, self.file = create(folder, ".arrow")
        self.writer = pa.ipc.new_file(self.file, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest += ids
        at = 0
        while len(self.rest) - at >= self.block:
            self._write(np.frombuffer(bytes(self.rest[at:at + self.block]), self.width))
            at += self.block
        del self.rest[:at]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.width)
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=kind) for x, kind in
                   zip((padded, np.arange(len(padded)) < len(ids)), self.schema.types, strict=True)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.rest:
            self._write(np.frombuffer(bytes(self.rest), self.width))
        self.writer.close()
        self.file.close()


def _write_shards(tokenizer: str, end_id: int, folder: str, length: int, sequences: int, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        for batch in batches:
            for part in slices(batch, "text", _GROUP):
                if writer is None:
                    encoder = part_encoder(tokenizer, end_id)
                    writer = _ShardWriter(folder, encoder.width, length, sequences)
                    listed = pa.schema([("doc_id", kind), ("offset", pa.int64()), ("n_tokens", pa.int64())])
                    docs_uri, docs_file = create(folder, ".docs.arrow")
                    docs, end, total, n_docs = pa.ipc.new_file(docs_file, listed), encoder.width(end_id).tobytes(), 0, 0
                sizes = []
                for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()]):
                    writer.add(ids + end)
                    sizes.append((len(ids) + len(end)) // len(end))
                stops = total + np.cumsum(sizes, dtype=np.int64)
                docs.write_batch(pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(stops - sizes), pa.array(sizes, pa.int64())], schema=listed))
                total, n_docs = int(stops[-1]), n_docs + part.num_rows
        if writer is not None:
            writer.close()
            docs.close()
            docs_file.close()
            yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "sequences_file": writer.uri, "documents_file": docs_uri, "n_docs": n_docs, "n_tokens": total}])
    return run


def write_sequences(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                    length: int = LENGTH, sequences: int = SEQUENCES) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them as shards; returns the committed table of shards.

    ``tokenizer`` is the content of a tokenizer's JSON file. Each row names a
    shard's two files, its number of documents and ids, and ``start``, the
    number of ids in all shards before it. Files that no row names stem from
    tasks that ran again.
    """
    folder = folder or scratch_path(spark, "sequences")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The hash lets the rows of one repeated doc_id spread over several tasks.
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    kind = pa.string() if dict(rows.dtypes)["doc_id"] == "string" else pa.int64()
    if kind == pa.int64():
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    written = rows.mapInArrow(_write_shards(tokenizer, end_id, folder, length, sequences, kind),
                              "shard long, sequences_file string, documents_file string, n_docs long, n_tokens long")
    path = scratch_path(spark, "sequence-shards")
    written.write.parquet(path)
    # One row per shard: a running sum over them is small work.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.parquet(path).withColumn("start", F.coalesce(before, F.lit(0)))


class SequenceReader:
    """Random access to the ids of one shard."""

    def __init__(self, uri: str):
        self.file = pa.ipc.open_file(open_random(uri))
        self.length = self.file.schema.field("ids").type.list_size
        self.block = self.file.get_batch(0).num_rows * self.length

    def read(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from number ``start`` to before ``stop``, as views of the file's batches."""
        while start < stop:
            k, at = divmod(start, self.block)
            ids = self.file.get_batch(k).column("ids").flatten().to_numpy()[at:at + stop - start]
            yield ids
            start += len(ids)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            reader, docs = SequenceReader(shard["sequences_file"]), pa.ipc.open_file(open_random(shard["documents_file"]))
            for k in range(docs.num_record_batches):
                part = docs.get_batch(k)
                offsets, sizes, sums = part.column("offset").to_numpy(), part.column("n_tokens").to_numpy(), []
                for offset, size in zip(offsets.tolist(), sizes.tolist(), strict=True):
                    crc = 0
                    for ids in reader.read(offset, offset + size):
                        crc = zlib.crc32(ids.astype("<u4"), crc)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(offsets + shard["start"]), part.column("n_tokens"), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(shards: DataFrame, kind: str = "bigint") -> DataFrame:
    """Read every document's ids from the files: doc_id, start (ids before it), n_tokens and ids_crc32 (of 32-bit ids)."""
    one_each = shards.repartition(max(1, shards.count()))
    return one_each.mapInArrow(_read_documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
