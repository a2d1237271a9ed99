"""Nearest neighbours by largest inner product, over balanced posting lists.

Vectors get one more component that makes all norms equal, so that the largest
inner product is the smallest distance. Some vectors serve as centroids of
posting lists; lists that grow too long get more centroids. A vector near the
boundary of several lists is put into each of them. The centroids form a
neighbour graph that every task holds in memory and walks from a few pivots; a
query reads only lists whose centroid is not much farther than the nearest one.
How much farther, and how many lists at most, follows from the true neighbours of
a sample of the queries, so that recall does not fall as the table grows.
Scores are exact inner products of the original vectors.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components take no part, nor do those whose length is not the most
common one; repeated rows count once; an id with several vectors counts as the
nearest of them; a null id takes no part. An empty table gives no rows. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawhouse.session import scratch_path

LIST_SIZE, DEGREE = 1024, 16
#: The centroids and their graph, which every task holds, take at most this much; beyond it lists grow longer.
INDEX_BYTES = 64 << 20
BOUNDARY, MAX_COPIES = 1.05, 4
#: The share of true neighbours that must be found for a sample of so many queries; above 0.9 by more than the sample errs.
RECALL, SAMPLE = 0.95, 256


def matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """The rows of a list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def level(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Add the component that lifts every vector to the same norm."""
    return np.hstack([vectors, np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(1), 0))[:, None]]).astype(np.float32)


class CentroidGraph:
    """Nearest centroids by a best-first walk over a neighbour graph, for many points at once."""

    def __init__(self, centroids: np.ndarray, neighbours: np.ndarray):
        self.centroids, self.neighbours = centroids, neighbours
        self.squares = (centroids ** 2).sum(1)
        self.pivots = np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5 / 2)))

    def nearest(self, points: np.ndarray, k: int, beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of about the ``k`` nearest centroids of each point, nearest first."""
        own = (points ** 2).sum(1)[:, None]
        rows = np.arange(len(points))[:, None]
        if 8 * k >= len(self.centroids):  # a walk to that many would cost more than to look at all
            far = self.squares - 2 * points @ self.centroids.T
            ids = np.argsort(far, 1)[:, :k]
            return ids, np.sqrt(np.maximum(far[rows, ids] + own, 0))
        width = min(max(beam, k), len(self.centroids))
        far = self.squares[self.pivots] - 2 * points @ self.centroids[self.pivots].T
        order = np.argsort(far, 1)[:, :width]
        ids, far = self.pivots[order], far[rows, order]
        seen = np.zeros(ids.shape, bool)
        while not seen.all():
            # Look at the neighbours of each point's two nearest centroids that were not looked at yet.
            step = np.argsort(np.where(seen, np.inf, far), 1)[:, :2]
            seen[rows, step] = True
            new = np.sort(self.neighbours[ids[rows, step]].reshape(len(points), -1), 1)
            known = (new[:, :, None] == ids[:, None, :]).any(2)
            known[:, 1:] |= new[:, 1:] == new[:, :-1]
            distance = self.squares[new] - 2 * np.einsum("ijk,ik->ij", self.centroids[new], points)
            distance[known] = np.inf
            far, ids, seen = np.hstack([far, distance]), np.hstack([ids, new]), np.hstack([seen, known])
            order = np.argsort(far, 1)[:, :width]
            ids, far, seen = ids[rows, order], far[rows, order], seen[rows, order] | np.isinf(far[rows, order])
        return ids[:, :k], np.sqrt(np.maximum(far[:, :k] + own, 0))


def _neighbours(centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = centroids.value
        squares = (points ** 2).sum(1)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at in range(0, len(ids), 256):
                part = ids[at:at + 256]
                far = squares - 2 * points[part] @ points.T
                near = np.argsort(far, 1)[:, :DEGREE + 1]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(list(near.astype(np.int32)))], names=["id", "near"])
    return run


def _graph(spark: SparkSession, centroids: np.ndarray) -> CentroidGraph:
    """Link every centroid to its nearest ones; tasks share the work."""
    shared = spark.sparkContext.broadcast(centroids)
    found = spark.range(len(centroids)).mapInArrow(_neighbours(shared), "id long, near array<int>").toArrow().sort_by("id")
    return CentroidGraph(centroids, matrix(found["near"].combine_chunks(), np.int32))


def _assign(graph, norm: float, copies: int):
    """Put every vector into its nearest list, and into others whose centroid is nearly as near."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists, far = graph.value.nearest(level(matrix(part.column("embedding")), norm), copies, beam=12)
                rows, columns = np.nonzero(far <= BOUNDARY * far[:, :1] + 1e-6)
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(lists[rows, columns].astype(np.int32)), *part.columns], names=["list", *part.schema.names])
    return run


def _lifted(queries: np.ndarray, norm: float) -> np.ndarray:
    return level(queries * (norm / np.sqrt((queries ** 2).sum(1))[:, None]), norm)


def _true_neighbours(queries, own: np.ndarray, k: int):
    """The ``k`` best vectors of each query in a task's rows, without those equal to the query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(own)
        score, ids, keys = np.zeros((n, 0)), np.zeros((n, 0), np.int64), np.zeros((n, 0), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                key = part.column("h1").to_numpy()
                new = np.where(own[:, None] == key, -np.inf, queries.value @ matrix(part.column("embedding")).T)
                score = np.hstack([score, new])
                ids = np.hstack([ids, np.broadcast_to(part.column("vec_id").to_numpy(), new.shape)])
                keys = np.hstack([keys, np.broadcast_to(key, new.shape)])
                best = np.argsort(-score, 1)[:, :k]
                score, ids, keys = (np.take_along_axis(x, best, 1) for x in (score, ids, keys))
        rows, columns = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_pydict({"query": rows, "vec_id": ids[rows, columns], "h1": keys[rows, columns], "score": score[rows, columns]})
    return run


def _reach(spark: SparkSession, graph, norm: float, stored: DataFrame, lists: DataFrame, asked: DataFrame, k: int) -> tuple[float, int]:
    """How much farther than the nearest centroid, and how many lists, a query must look to find its neighbours."""
    sample = asked.select("h1", "embedding").orderBy(F.xxhash64("h1")).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return 1.0, 1
    queries = matrix(sample["embedding"].combine_chunks())
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = stored.select("vec_id", "h1", "embedding").mapInArrow(
        _true_neighbours(spark.sparkContext.broadcast(queries), sample["h1"].to_numpy(), k), "query long, vec_id long, h1 long, score double")
    true = true.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "vec_id", "h1")
    places = (lists.select("list", "vec_id", F.xxhash64("embedding").alias("h1")).join(F.broadcast(true), ["vec_id", "h1"])
              .groupBy("query", "vec_id", "h1").agg(F.collect_set("list").alias("lists")).select("query", "lists").collect())
    if not places:
        return 1.0, 1
    points, n_lists = _lifted(queries, norm), 16
    while True:
        near, far = graph.value.nearest(points, n_lists)
        ratio = [dict(zip(a.tolist(), (b / max(b[0], 1e-6)).tolist(), strict=True)) for a, b in zip(near, far, strict=True)]
        needed = sorted(min(ratio[p.query].get(x, np.inf) for x in p.lists) for p in places)
        reach = needed[int(np.ceil(RECALL * len(needed))) - 1]
        if reach < np.inf or n_lists >= len(graph.value.centroids):
            return reach, n_lists
        n_lists *= 2


def _route(graph, norm: float, lengths: np.ndarray, blocks: np.ndarray, reach: float, n_lists: int, k: int):
    """Send every query to all blocks of the lists within reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, min(1000, (1 << 20) // len(graph.value.centroids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                lists, far = graph.value.nearest(_lifted(matrix(part.column("embedding")), norm), n_lists)
                # Short lists alone may hold fewer than k different vectors: go on until they cannot.
                nearer = np.cumsum(lengths[lists], 1) - lengths[lists]
                rows, columns = np.nonzero((far <= reach * far[:, :1] + 1e-5) | (nearer < MAX_COPIES * (k + 1)))
                chosen = lists[rows, columns]
                again = blocks[chosen]
                block = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                part = part.take(pa.array(np.repeat(rows, again)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(chosen, again).astype(np.int32)), pa.array(block.astype(np.int32)), pa.array(np.repeat(columns == 0, again)), *part.columns],
                    names=["list", "block", "is_nearest", *part.schema.names])
    return run


def _score(k: int):
    """The ``k`` best vectors of a list block for each of its queries, if they reach the query's ``floor``.

    Sorted by list block, its vectors come before its queries: hold the former and stream the latter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, ids, vectors = None, [], None, None
        for batch in batches:
            places = batch.column("list").to_numpy().astype(np.int64) << 33 | batch.column("block").to_numpy().astype(np.int64) << 1 | batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(places, prepend=places[0] - 1))
            for at, end in zip(cuts, [*cuts[1:], len(places)], strict=True):
                part = batch.slice(at, end - at)
                if places[at] >> 1 != place:
                    place, held, vectors = places[at] >> 1, [], None
                if not places[at] & 1:
                    held.append(part)
                    continue
                if held and vectors is None:
                    ids = np.concatenate([p.column("vec_id").to_numpy() for p in held])
                    vectors = np.concatenate([matrix(p.column("embedding")) for p in held])
                if vectors is None:
                    continue
                for begin in range(0, part.num_rows, 500):
                    some = part.slice(begin, 500)
                    queries = matrix(some.column("embedding"))
                    scores = queries @ vectors.T
                    least = np.partition(scores, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
                    least = np.maximum(least, some.column("floor").to_numpy())
                    rows, columns = np.nonzero(scores >= np.where(np.isinf(least), least, least - 1e-9 * np.abs(least))[:, None])
                    exact = (queries[rows] * vectors[columns]).sum(1)  # equal vectors get equal scores wherever they stand
                    keys = some.select(["h1", "h2"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(ids[columns]), pa.array(exact)], names=["h1", "h2", "vec_id", "score"])
    return run


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, embedding, h1, h2) that can take part; equal vectors have equal hashes."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.withColumn("h1", F.xxhash64("embedding")).withColumn("h2", F.xxhash64(F.lit(1), "embedding"))


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest other ids of each query: query_id, rank, vec_id, score.

    Both tables have (vec_id, embedding); a query's own id is no candidate.
    """
    usable, asked = _usable(vectors), _usable(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("most")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norm, same_size = float(sizes.most) ** 0.5, F.size("embedding") == sizes["size"]
    usable, asked = usable.where(same_size), asked.where(same_size)

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy("h1", "h2").orderBy("vec_id")
    path = scratch_path(spark, "vectors")
    usable.dropDuplicates(["vec_id", "h1", "h2"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).write.parquet(path)
    stored = spark.read.parquet(path)
    graph = _balanced_lists(spark, stored.where("copy = 1").select("h1", "embedding"), sizes["size"], norm)

    path = scratch_path(spark, "posting-lists")
    stored.select("vec_id", "embedding").mapInArrow(_assign(graph, norm, MAX_COPIES), _listed(stored, "vec_id")).write.parquet(path)
    lists = spark.read.parquet(path)
    lengths = np.ones(len(graph.value.centroids), np.int64)
    for row in lists.groupBy("list").count().collect():  # one small row per centroid
        lengths[row["list"]] = row["count"]
    blocks = -(-lengths // (4 * LIST_SIZE))
    n_blocks = F.element_at(F.lit(blocks.tolist()), F.col("list") + 1) if blocks.max() > 1 else F.lit(1)
    none = F.lit(float("-inf"))
    held = lists.select("list", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int").alias("block"), F.lit(False).alias("is_query"), "vec_id",
                        F.lit(0).cast("bigint").alias("h1"), F.lit(0).cast("bigint").alias("h2"), none.alias("floor"), "embedding")
    reach, n_lists = _reach(spark, graph, norm, stored, lists, asked, k)
    path = scratch_path(spark, "routed-queries")
    asked.dropDuplicates(["h1", "h2"]).select("h1", "h2", "embedding").mapInArrow(
        _route(graph, norm, lengths, blocks, reach, n_lists, k), f"list int, block int, is_nearest boolean, {_fields(asked, 'h1', 'h2', 'embedding')}").write.parquet(path)
    routed = spark.read.parquet(path)

    def scored(sent: DataFrame) -> DataFrame:
        sent = sent.select("list", "block", F.lit(True).alias("is_query"), F.lit(0).cast("bigint").alias("vec_id"), "h1", "h2", "floor", "embedding")
        by_block = held.unionByName(sent).repartition("list", "block").sortWithinPartitions("list", "block", "is_query")
        return by_block.mapInArrow(_score(k + 1), "h1 long, h2 long, vec_id long, score double")

    # The nearest list gives a floor that what other lists return must reach, so that their number adds few rows.
    best = Window.partitionBy("h1", "h2").orderBy(F.desc("score"), "vec_id")
    path = scratch_path(spark, "nearest-list-scores")
    scored(routed.where("is_nearest").withColumn("floor", none)).groupBy("h1", "h2", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).write.parquet(path)
    first = spark.read.parquet(path)
    floors = first.where(F.col("rank") == k + 1).select("h1", "h2", F.col("score").alias("floor"))
    others = scored(routed.where("not is_nearest").join(floors, ["h1", "h2"], "left").withColumn("floor", F.coalesce("floor", none)))

    nearest = first.drop("rank").unionByName(others).groupBy("h1", "h2", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    pairs = asked.select(F.col("vec_id").alias("query_id"), "h1", "h2").join(nearest, ["h1", "h2"]).where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _fields(frame: DataFrame, *names: str) -> str:
    return ", ".join(f"{n} {frame.schema[n].dataType.simpleString()}" for n in names)


def _listed(frame: DataFrame, *names: str) -> str:
    return f"list int, {_fields(frame, *names, 'embedding')}"


def _balanced_lists(spark: SparkSession, distinct: DataFrame, size: int, norm: float):
    """Broadcast graph of centroids, about one per ``LIST_SIZE`` different vectors.

    Centroids are vectors chosen by their hash. After a first round, a list
    more than twice too long gets further centroids from among its vectors.
    """
    total = distinct.count()
    most = INDEX_BYTES // (4 * (size + DEGREE + 3))
    wanted = min(most, -(-total // LIST_SIZE))
    by_hash = F.pmod(F.xxhash64("h1"), F.lit(1 << 30)) / float(1 << 30)
    chosen = distinct.where(by_hash <= 2 * wanted / total).orderBy(by_hash, "h1").limit(wanted).toArrow()
    first = level(matrix(chosen["embedding"].combine_chunks()), norm)
    graph = spark.sparkContext.broadcast(_graph(spark, first))
    path = scratch_path(spark, "first-lists")
    distinct.mapInArrow(_assign(graph, norm, 1), _listed(distinct, "h1")).write.parquet(path)
    lists = spark.read.parquet(path)
    long = lists.groupBy("list").count().where(F.col("count") > 2 * LIST_SIZE)
    more = lists.join(long, "list").where(F.pmod(F.xxhash64("h1", F.lit(2)), F.lit(1 << 30)) / float(1 << 30) < LIST_SIZE ** -1 * (1 - LIST_SIZE / F.col("count")))
    added = more.select("embedding").limit(max(0, most - wanted)).toArrow()
    if not added.num_rows:
        return graph
    centroids = np.unique(np.vstack([first, level(matrix(added["embedding"].combine_chunks()), norm)]), axis=0)
    return spark.sparkContext.broadcast(_graph(spark, centroids))
