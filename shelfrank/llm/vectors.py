"""Exact nearest vectors by inner product, with a ball tree for each shard.

Vectors are turned into integers (``floor(scale * x)``), so scores are exact. Every task builds ball trees over
shards of its vectors. A node's centre and radius bound the inner product that any of its vectors can reach; a
query visits the node with the higher bound first and skips nodes that can't beat its current k-th score. That
score starts from the queries' scores among themselves and is sent to all shards.

Queries go in blocks of ``QUERIES`` against all vectors, so what is sent has a fixed size. Each task returns at
most k rows for each query.

Vectors that are null, empty or hold null or non-finite components take no part, and vectors of different
lengths aren't compared. Equal scores are ranked by the smaller id. A query is never compared with rows of
its own id. Null ids take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfrank.sources.tables import read_table

QUERIES, SHARD, LEAF = 4096, 16384, 256


@dataclass
class Ball:
    """A node of the tree: its vectors lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: list[Ball] = field(default_factory=list)

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector of the ball has a higher inner product with the query."""
        return queries @ self.centre + norms * self.radius + 1e-3


def grow(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Split the vectors between two far ones until ``LEAF`` are left in a ball."""
    mine = vectors[rows]
    centre = mine.mean(0)
    away = ((mine - centre) ** 2).sum(1)
    ball = Ball(centre, float(np.sqrt(away.max())), rows)
    if len(rows) > LEAF:
        one = mine[away.argmax()]
        other = mine[((mine - one) ** 2).sum(1).argmax()]
        side = (mine @ (one - other)).argsort(kind="stable")
        ball.parts = [grow(vectors, rows[half]) for half in np.array_split(side, 2)]
    return ball


class Best:
    """The k best (score, id) of each query so far; ``worst`` is what a new vector has to reach."""

    def __init__(self, k: int, worst: np.ndarray):
        self.k, self.worst = k, worst.copy()
        self.query, self.ids, self.scores = (np.zeros(0, t) for t in (np.int64, np.int64, np.float64))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(x) for x in (
            (self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.worst[query[last]] = np.maximum(self.worst[query[last]], scores[last])
        top = place < self.k
        self.query, self.ids, self.scores = query[top], ids[top], scores[top]


def search(ball: Ball, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           norms: np.ndarray, best: Best, active: np.ndarray) -> None:
    """Visit the ball for the active queries, the more promising half first."""
    if not len(active):
        return
    if not ball.parts:
        scores = queries[active] @ vectors[ball.rows].T
        row, column = np.nonzero(scores >= best.worst[active][:, None])
        found = ids[ball.rows[column]]
        other = found != query_ids[active[row]]
        best.add(active[row][other], found[other], scores[row, column][other])
        return
    bounds = [part.bound(queries[active], norms[active]) for part in ball.parts]
    left = bounds[0] >= bounds[1]
    for turn in (0, 1):
        for side in (0, 1):
            mine = left if side == turn else ~left
            reach = mine & (bounds[side] >= best.worst[active])
            search(ball.parts[side], vectors, ids, queries, query_ids, norms, best, active[reach])


def _clean(vectors: DataFrame, ids: str, column: str, scale: int) -> DataFrame:
    """(id, v) with integer components as doubles, without the vectors that take no part."""
    ok = (F.size(column) > 0) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(ids).isNotNull() & ok)
            .select(F.col(ids).alias("id"),
                    F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_vectors(vectors: DataFrame, is_query, k: int = 10, ids: str = "vec_id", column: str = "embedding",
                scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each row where ``is_query`` holds."""
    spark = vectors.sparkSession
    clean = _clean(vectors, ids, column, scale)
    asked = _clean(vectors.filter(is_query), ids, column, scale).withColumn("size", F.size("v"))
    blocks = {r["size"]: -(-r["n"] // QUERIES) for r in asked.groupBy("size").agg(F.count("*").alias("n")).collect()}
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size, n_blocks in sorted(blocks.items()):
        for block in range(n_blocks):
            mine = asked.filter((F.col("size") == size) & (F.expr(f"pmod(xxhash64(id), {n_blocks})") == block))
            table = mine.select("id", "v").toArrow().combine_chunks()
            if table.num_rows:
                sent = spark.sparkContext.broadcast(_with_start(
                    table["id"].to_numpy(), _matrix(table["v"].combine_chunks()), k))
                found = found.unionByName(clean.filter(F.size("v") == size).mapInArrow(
                    _search_shards(sent, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _with_start(query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The queries with the k-th score that each reaches among the other queries."""
    worst = np.full(len(queries), -np.inf)
    if len(np.unique(query_ids)) == len(queries) > k:
        for start in range(0, len(queries), 512):
            scores = queries[start:start + 512] @ queries.T
            scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
            worst[start:start + 512] = np.partition(scores, -k, 1)[:, -k]
    return query_ids, queries, worst


def _search_shards(sent, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, worst = sent.value
        norms = np.sqrt((queries ** 2).sum(1))
        best = Best(k, worst)

        def finish(shard: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(shard).combine_chunks()
            vectors, ids = _matrix(table["v"].combine_chunks()), table["id"].to_numpy()
            search(grow(vectors, np.arange(len(ids))), vectors, ids, queries, query_ids, norms, best,
                   np.arange(len(queries)))

        shard: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD):
                shard.append(batch.slice(start, SHARD))
                if sum(b.num_rows for b in shard) >= SHARD:
                    finish(shard)
                    shard = []
        if shard:
            finish(shard)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.query]), pa.array(best.ids),
                                          pa.array(best.scores.astype(np.int64))],
                                         names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    return top_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
