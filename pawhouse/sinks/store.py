"""A folder of versioned Parquet tables that survives failed and repeated writes.

Every write of a table goes to a fresh version folder; Spark's job commit
marks a finished folder with ``_SUCCESS``. Readers see the newest finished
version, so a write that dies part-way leaves the previous version current
and nothing half-written is ever read. Append-only tables (the fact) are a
set of finished load folders read together, so an append never rewrites
earlier rows. Nothing is deleted: an unfinished folder is simply ignored.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d+)$")
_LOAD = re.compile(r"^load=(\d+)(?:-(?P<key>[A-Za-z0-9_]+\.\d+))?(?:-[0-9a-f]{8})?$")


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible path shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Schemas of versions written through this store: reading them back skips schema inference.
        self._schemas: dict[str, T.StructType] = {}

    def _children(self, folder: str, pattern: re.Pattern) -> list[tuple[int, str, bool]]:
        path = self._path_cls(folder)
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            m = pattern.match(name)
            if m and status.isDirectory():
                full = f"{folder}/{name}"
                done = self._fs.exists(self._path_cls(f"{full}/_SUCCESS"))
                out.append((int(m.group(1)), full, done))
        return sorted(out)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        """Path of the newest finished version of ``name``, or None."""
        done = [p for _, p, ok in self._children(self.table_path(name), _VERSION) if ok]
        return done[-1] if done else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or bool(self.load_paths(name))

    def read(self, name: str) -> DataFrame | None:
        """The current version of a versioned table, or None when none is finished."""
        path = self.current_version(name)
        if not path:
            return None
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name``; it becomes current when the job commits."""
        existing = self._children(self.table_path(name), _VERSION)
        n = (existing[-1][0] + 1) if existing else 1
        path = f"{self.table_path(name)}/v{n:06d}"
        df.write.mode("errorifexists").parquet(path)
        self._schemas[path] = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        return path

    def load_paths(self, name: str, below: int | None = None) -> list[str]:
        """Finished load folders of an append-only table, in load order (only numbers under ``below`` if given)."""
        return [p for n, p, ok in self._children(self.table_path(name), _LOAD)
                if ok and (below is None or n < below)]

    def next_load_number(self, name: str) -> int:
        existing = self._children(self.table_path(name), _LOAD)
        return (existing[-1][0] + 1) if existing else 1

    def read_loads(self, name: str, below: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """Every finished load of an append-only table (those numbered under ``below``), or None when there is none.

        Load folders are named ``load=<n>`` under the table folder, so the
        finished ones are read as partitions of one table (the ``load``
        column is dropped); partition columns inside a load are kept. A
        partitioned load without rows has no data file, so a table that may
        hold only such loads is read under its ``schema``.
        """
        paths = self.load_paths(name, below)
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.option("basePath", self.table_path(name)).parquet(*paths).drop("load")

    def key_done(self, name: str, key: str) -> bool:
        """Whether a finished load written under ``key`` exists."""
        return any(_LOAD.match(path.rpartition("/")[2])["key"] == key for path in self.load_paths(name))

    def append_keyed(self, name: str, df: DataFrame, key: str, partition_by: str | None = None) -> bool:
        """Write ``df`` as the next load unless a finished one has the same ``key`` (``writer.number``).

        Writers with keys of their own can append to one table in any order.
        Returns whether rows were written.
        """
        if self.key_done(name, key):
            return False
        path = f"{self.table_path(name)}/load={self.next_load_number(name):06d}-{key}-{uuid.uuid4().hex[:8]}"
        _writer(df, partition_by).parquet(path)
        return True

    def load_done(self, name: str, load_number: int) -> bool:
        """Whether a finished load folder with this number exists."""
        return any(n == load_number and ok for n, _, ok in self._children(self.table_path(name), _LOAD))

    def append_once(self, name: str, df: DataFrame, load_number: int, partition_by: str | None = None) -> bool:
        """Write ``df`` as load ``load_number`` unless a finished load of that number exists.

        A retried attempt writes to a fresh folder, so a folder left unfinished
        by a crash is never written into. Returns whether rows were written.
        """
        if self.load_done(name, load_number):
            return False
        path = f"{self.table_path(name)}/load={load_number:06d}-{uuid.uuid4().hex[:8]}"
        _writer(df, partition_by).parquet(path)
        return True

    def append(self, name: str, df: DataFrame, load_number: int | None = None, partition_by: str | None = None) -> str:
        """Write ``df`` as a new load folder of an append-only table, optionally partitioned by a column."""
        n = load_number or self.next_load_number(name)
        path = f"{self.table_path(name)}/load={n:06d}"
        _writer(df, partition_by).parquet(path)
        return path


def _writer(df: DataFrame, partition_by: str | None):
    w = df.write.mode("errorifexists")
    return w.partitionBy(partition_by) if partition_by else w
