"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node of each linked node's component: one row (node, root) per node of ``links`` (a, b).

    Alternating star contraction: every node hangs its larger neighbours, then
    its smaller ones, on the least node it knows. A hub's links are reduced to
    one minimum per map task before they move. Each round is written to ``scratch``.
    """
    edges = scratch.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = edges_below(both.where("b > a").join(least, "a"))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges_below(hung.join(least, "a").where("b <> m"))
        before, edges = edges, scratch.write(least.select("a", F.col("m").alias("b")).unionByName(moved).distinct())
        scratch.remove(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    found = scratch.write(edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots))
    scratch.remove(edges)
    return found


def edges_below(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
