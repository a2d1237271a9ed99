"""Joins of many rows to one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Every row of ``rows`` with the columns of ``per_key`` for its ``key`` (nulls match; no match: nulls).

    ``count`` is the column of ``per_key`` that says how many rows a key has; it
    is left out of the result. A key with more than an even task's share of them
    is cut into as many parts as it fills tasks. At most as many keys as there
    are shuffle partitions can have such a share, so their list is broadcast.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = per_key.agg(F.sum(count)).first()[0] or 0
    sized = per_key.withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col(count) * tasks / F.lit(max(total, 1)))).cast("int"))
    hot = sized.where("_parts > 1").select(F.col(key).alias("_hot"), F.col("_parts").alias("_of"))
    spread = (rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot")), "left")
              .withColumn("_part", F.when(F.col("_of").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.col("_of")).cast("int")))
              .drop("_hot", "_of"))
    copies = sized.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).withColumnRenamed(key, "_key").drop(count, "_parts")
    return spread.join(copies, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_at")), "left").drop("_key", "_part", "_at")
