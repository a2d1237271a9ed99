"""Rows of a batch that are not loaded yet, counted per content.

Rows carry no identity of their own, so a row ``v`` of the batch is new only
beyond the number of copies of ``v`` already loaded: after the append the
table holds ``max(loaded(v), batch(v))`` copies, and appending the same batch
again adds nothing. Both sides are tagged, unioned and reduced to one count
pair per content in a single aggregation that combines partially before the
shuffle, so a content repeated millions of times costs one row per map task.
The missing copies are then regenerated in bounded chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_CHUNK = 1_000_000


def content_counts(first: DataFrame, second: DataFrame, cols: list[str],
                   first_name: str = "n_first", second_name: str = "n_second") -> DataFrame:
    """One row per distinct content of ``cols`` in either frame (NULL equal to NULL) with both row counts."""
    tagged = first.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        second.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_a").cast("long").alias(first_name), F.sum("_b").cast("long").alias(second_name)
    )


def missing_copies(loaded: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    """Per content: how many copies the batch adds beyond what is loaded (only positive counts)."""
    counts = content_counts(loaded, batch, cols, "_have", "_want")
    return counts.select(*cols, (F.col("_want") - F.col("_have")).alias("_add")).filter(F.col("_add") > 0)


def sum_counts(frames: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """One row per content of ``cols`` in any frame (NULL equal to NULL) with its summed ``n`` of each, named by the keys."""
    tagged = None
    for name, df in frames.items():
        part = df.select(*cols, *[(F.col("n") if other == name else F.lit(0)).cast("long").alias(other) for other in frames])
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(*cols).agg(*[F.sum(name).alias(name) for name in frames])


def expand_copies(counted: DataFrame, cols: list[str], count_col: str = "_add", number: str | None = None) -> DataFrame:
    """Turn (content, k) rows into k copies of the content, in chunks of at most COPY_CHUNK.

    With ``number``, a column of that name counts the copies of each content from 1.

    The chunk rows are spread by hash before the second explode, so one content
    with a huge count is regenerated by many tasks, not one.
    """
    spark = counted.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(count_col) - 1) / COPY_CHUNK).cast("long")))
    ).repartition(n, *cols, "_chunk")
    return chunks.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(1).cast("long"),
                             F.least(F.lit(COPY_CHUNK).cast("long"), F.col(count_col) - F.col("_chunk") * COPY_CHUNK))),
    ).select(*cols, *([(F.col("_chunk") * COPY_CHUNK + F.col("_copy")).alias(number)] if number else []))


def rows_to_append(loaded: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    """The batch rows that are new against ``loaded``, compared on ``cols``."""
    return expand_copies(missing_copies(loaded, batch, cols), cols)


def merged_copies(first: DataFrame, second: DataFrame, cols: list[str]) -> DataFrame:
    """``first`` plus the rows of ``second`` beyond its counts: max(first(v), second(v)) copies of each v."""
    return first.select(*cols).unionByName(rows_to_append(first.select(*cols), second.select(*cols), cols))
