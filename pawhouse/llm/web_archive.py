"""WARC archives of web pages with a two-level capture index.

Pages become gzip-compressed WARC records. Of equal payloads of some length,
only one is stored; the others are revisit records that refer to it. Captures
are sorted by reversed-host URL key and written as compressed blocks of index
lines; a sparse directory per index shard names each block's first key and
place. A lookup finds its blocks by binary search in the directory, its lines
by binary search in the block, and then reads just the records' byte ranges.

Defined results for odd input: null html is an empty payload; a null URL has an
empty key; of equal payloads the smallest page_id is stored (nulls last; of
repeated rows, the first read), so ``pages`` must be a plan that gives the same
rows in the same partitions each time, as a table scan does. An empty table has
no captures and an empty index. Other columns are ignored.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm.shared_files import create, open_random
from pawhouse.session import scratch_path

LEAST_REVISIT, FILE_BYTES, BLOCK_LINES, STRETCH = 100, 1 << 30, 3000, 1 << 20
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
RECORD = "key string, page_id bigint, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, url string, payload binary"
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels in reverse, then port, path and query: ``org,example,www)/path``."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, _HOST, 1)), "\\.")), ",")
    key = F.concat(host, F.regexp_extract(url, _HOST, 2), F.lit(")"), F.regexp_replace(url, _HOST, ""))
    return F.when(url == "", "").otherwise(F.regexp_replace(key, r"[\x00-\x20]", "_"))


def _record(page: dict, date: str) -> bytes:
    """One compressed record of a page; a revisit has no body."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    body = b"" if page["revisit"] else _HTTP + page["html"].encode()
    name = lambda row, page_id: f"<urn:page:{row}:{'' if page_id is None else page_id}>"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if page['revisit'] else 'response'}", f"WARC-Record-ID: {name(page['row'], page['page_id'])}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{page['digest']}", f"X-Payload-Length: {page['size']}"]
    if page["revisit"]:
        head += [f"WARC-Refers-To: {name(page['first_row'], page['first_id'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def read_record(packed: bytes) -> dict:
    """Headers (lower-case names) and payload (None for a revisit) of a compressed record."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    body = rest[:int(headers["content-length"])]
    return headers | {"payload": None if headers["warc-type"] == "revisit" else body.partition(b"\r\n\r\n")[2]}


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, uri, at = None, "", 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                captures = []
                for page in batch.slice(begin, 500).to_pylist():
                    if file is None or at > FILE_BYTES:
                        if file:
                            file.close()
                        (uri, file), at = create(folder, ".warc.gz"), 0
                    packed = _record(page, date)
                    file.write(packed)
                    captures.append((page["key"], page["page_id"], uri, at, len(packed)))
                    at += len(packed)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*captures, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                    names=["key", "page_id", "file", "offset", "length"])
        if file:
            file.close()
    return run


def write_archive(spark: SparkSession, pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; returns the committed table of captures.

    ``date`` is the time of capture that the records state.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", html.alias("html"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("size", F.octet_length("html").cast("bigint")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    # One row per payload that occurs again; a hot payload is one count and one minimum per map task.
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")).alias("first")
    firsts = (rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row")))
    typed = rows.join(firsts, "digest", "left").select(
        "page_id", "url", url_key(F.col("url")).alias("key"), "html", "row", "size", "digest", "first_id", "first_row",
        F.coalesce(F.col("row") != F.col("first_row"), F.lit(False)).alias("revisit"))
    path = scratch_path(spark, "captures")
    typed.mapInArrow(_write_records(folder or scratch_path(spark, "archive"), date), CAPTURE).write.parquet(path)
    return spark.read.schema(CAPTURE).parquet(path)


def _write_index(folder: str, block_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, directory, file, at, last = [], [], None, 0, ""

        def flush() -> int:
            packed = zlib.compress("\n".join(lines).encode(), 3)
            directory.append(f"{lines[0].partition(' ')[0]} {at} {len(packed)}")
            file.write(packed)
            lines.clear()
            return at + len(packed)

        for batch in batches:
            for c in batch.to_pylist():
                if file is None:
                    uri, file = create(folder, ".index")
                lines.append(f"{c['key']} {'' if c['page_id'] is None else c['page_id']} {c['file']} {c['offset']} {c['length']}")
                last = c["key"]
                if len(lines) == block_lines:
                    at = flush()
        if file is not None:
            if lines:
                flush()
            file.close()
            directory_uri, out = create(folder, ".directory")
            out.write("\n".join(directory).encode())
            out.close()
            yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "first_key": directory[0].partition(" ")[0],
                                               "last_key": last, "blocks": uri, "directory": directory_uri}])
    return run


def build_index(spark: SparkSession, captures: DataFrame, folder: str | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures into index shards; returns the committed table of shards, at most one per shuffle partition."""
    order = ["key", "file", "offset"]  # a URL with very many captures spreads over several shards
    written = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_index(folder or scratch_path(spark, "index"), block_lines), "shard long, first_key string, last_key string, blocks string, directory string")
    path = scratch_path(spark, "index-shards")
    written.write.parquet(path)
    return spark.read.parquet(path)


def _read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def matching(lines: list[str], key: str) -> list[str]:
    """The lines that start with ``key`` and a blank, by binary search in sorted lines."""
    first = lambda line: line.partition(" ")[0]
    return lines[bisect.bisect_left(lines, key, key=first):bisect.bisect_right(lines, key, key=first)]


def _choose_shards(shards: list[dict]):
    """Pair every key with the index shards whose range of keys holds it."""
    lasts = [s["last_key"] for s in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                k = bisect.bisect_left(lasts, key)
                while k < len(shards) and shards[k]["first_key"] <= key:
                    rows.append((key, shards[k]["blocks"], shards[k]["directory"]))
                    k += 1
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], names=["key", "blocks", "directory"])
    return run


def _search_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of sorted keys: opens each shard's directory once and each block that may hold a key once."""
    shard = block = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["blocks"] != shard:
                shard, block, file = row["blocks"], None, open_random(row["blocks"])
                directory = [line.split(" ") for line in open_random(row["directory"]).read().decode().split("\n")]
                firsts = [key for key, _, _ in directory]
            # The key may begin in the block before the first one that starts with it.
            for k in range(max(0, bisect.bisect_left(firsts, row["key"]) - 1), bisect.bisect_right(firsts, row["key"])):
                if k != block:
                    block, lines = k, zlib.decompress(_read_range(file, *map(int, directory[k][1:]))).decode().split("\n")
                for line in matching(lines, row["key"]):
                    key, page_id, uri, offset, length = line.split(" ")
                    found.append({"key": key, "page_id": int(page_id) if page_id else None, "file": uri, "offset": int(offset), "length": int(length)})
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in map(str.split, CAPTURE.split(", "))]))


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records at the given byte ranges."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema, uri = pa.schema([(n, kinds[t]) for n, t in map(str.split, RECORD.split(", "))]), None
    number = lambda name: int(digits) if (digits := name[:-1].rpartition(":")[2]) else None
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            rows = []
            for c in batch.slice(begin, 500).to_pylist():
                if c["file"] != uri:
                    uri, file = c["file"], open_random(c["file"])
                r = read_record(_read_range(file, c["offset"], c["length"]))
                rows.append({"key": c["key"], "page_id": c["page_id"], "record_type": r["warc-type"], "payload_digest": r["warc-payload-digest"].partition(":")[2],
                             "payload_bytes": int(r["x-payload-length"]), "refers_to": number(r.get("warc-refers-to", "")), "url": r["warc-target-uri"], "payload": r["payload"]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in ``urls`` (url), read from the archives: the columns of ``RECORD``."""
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    shards = [r.asDict() for r in index.orderBy("shard").collect()]  # at most one per shuffle partition
    # Both exchanges move small rows that stand for much reading, so their number of partitions is fixed.
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = keys.mapInArrow(_choose_shards(shards), "key string, blocks string, directory string")
    found = hits.repartition(n, "blocks").sortWithinPartitions("blocks", "key").mapInArrow(_search_index, CAPTURE)
    by_place = found.repartition(n, "file", F.floor(F.col("offset") / STRETCH)).sortWithinPartitions("file", "offset")
    return by_place.mapInArrow(_read_records, RECORD)
