"""Intermediate tables of one run in the shared folder, removed as soon as they are not needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pawhouse.session import scratch_path

#: Spark's runtime join filters, for tables from 1 MB on; one takes 4 MB and serves some millions of texts. Without it the join moves all texts.
EARLY_FILTER = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in {
    "enabled": "true", "applicationSideScanSizeThreshold": "1m", "creationSideThreshold": "200m", "expectedNumItems": "4000000", "numBits": "33554432"}.items()}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings while one table is written."""
    before = {k: spark.conf.get(k) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


class Scratch:
    """Writes frames as tables, which cuts their lineage, and removes those tables again.

    Only tables that this object wrote are removed. Shuffle files of the session's
    queries go when a query ends; Spark makes them anew if a frame runs again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")

    def write(self, frame: DataFrame) -> DataFrame:
        """``frame`` as written; its rows no longer depend on anything else."""
        path = scratch_path(self.spark, self.name)
        frame.write.parquet(path)
        written = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[path] = written
        return written

    def remove(self, *frames: DataFrame, but: tuple[DataFrame, ...] = ()) -> None:
        """Remove the tables behind ``frames``, or behind all but some if none is given."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path, written in list(self.paths.items()):
            if any(written is f for f in frames) or (not frames and not any(written is f for f in but)):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
                del self.paths[path]
