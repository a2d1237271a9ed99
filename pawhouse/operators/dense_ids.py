"""Gap-free row numbers computed without a single-partition step.

A global ``row_number() over (order by k)`` moves every row into one task.
Here each partition numbers its own rows, the partition sizes (one small row
per partition) become running offsets, and the offset is added back. The
rows are checkpointed to the shared folder before the sizes are counted, so
both passes see the same partitions even when a task is retried or the input
came out of a shuffle in a different order, and a lost executor recomputes
nothing upstream.

``dense_ids`` numbers in a sort order: rows are range-partitioned on the
order and sorted inside each partition first. ``sequential_ids`` numbers in
whatever order the rows already have, for ids that only need to be distinct
and gap-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawhouse.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def sequential_ids(df: DataFrame, id_col: str, start: int = 1, id_type: str = "long") -> DataFrame:
    """Append ``id_col`` numbering the rows start, start+1, ... in partition order, without gaps."""
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    numbered = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS),
        )
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # At most one row per partition: a proven size bound, so it is broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *columns, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast(id_type).alias(id_col)
    )


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str,
              num_partitions: int | None = None, id_type: str = "long") -> DataFrame:
    """Append ``id_col`` numbering the rows of ``df`` 1..n in ``order`` (ascending, NULLs first).

    ``order`` must be a total order on the rows for the ids to be reproducible.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return sequential_ids(ordered, id_col, 1, id_type)
