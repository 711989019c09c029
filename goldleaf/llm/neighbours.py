"""Exact top-k search by inner product over all vectors of a table.

Every task builds ball trees over shards of its vectors and searches them for a
block of queries at once. The inner product of a query with anything in a ball
is at most the product with its centre plus the query's length times the
radius; a ball is skipped once that bound is below the query's current k-th
score. All tasks start from the k-th scores within one small sample, so they
skip balls from the first one on, and each shard of a task goes on from the
scores that the ones before it reached.

Components are turned into the integers floor(1024 * x), so scores are exact.
Vectors that are null, empty, or hold null or non-finite components take no
part, nor do vectors of another length than the query. Equal scores are ordered
by the smaller ``vec_id``. Scores must fit 63 bits. Rows that share a ``vec_id``
count once, with the highest score; as a query, the smallest vector counts.
Other columns play no part, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.best import Best
from goldleaf.llm.tables import read, stored

SCALE = 1024
#: Vectors in a shard's tree, in a leaf, in the sample that gives the first k-th scores, and queries in a block.
SHARD, LEAF, PILOT, QUERIES = 32_768, 256, 4_096, 16_384


def scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of all vectors that take part, ``v`` in integers."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.filter(F.col("vec_id").isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite).select("vec_id", whole.alias("v"))


class Search:
    """Queries of one length and the best vectors found for each so far; ``least`` holds scores to start from."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.whole = ids, vectors.astype(float), vectors
        self.lengths = np.sqrt((self.vectors**2).sum(1))
        self.best = Best(len(ids), k)
        if least is not None:
            self.best.least = least.copy()

    def tree(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a ball tree over ``vectors``, built on the way down: only balls that are entered are divided."""
        floats = vectors.astype(float)
        # Whole numbers are exact as doubles as far as 2**53.
        exact = np.abs(self.vectors).max(initial=0) * np.abs(floats).max(initial=0) * vectors.shape[1] < 2**53
        self._ball(ids, floats, None if exact else vectors, np.arange(len(self.ids)))

    def _ball(self, ids: np.ndarray, vectors: np.ndarray, whole: np.ndarray | None, queries: np.ndarray) -> None:
        if len(ids) <= LEAF:
            self._leaf(ids, vectors, whole, queries)
            return
        centre = vectors.mean(0)
        axis = vectors[((vectors - centre) ** 2).sum(1).argmax()] - centre
        order = np.argsort(vectors @ axis, kind="stable")
        halves = []
        for half in (order[: len(order) // 2], order[len(order) // 2 :]):
            middle = vectors[half].mean(0)
            radius = np.sqrt(((vectors[half] - middle) ** 2).sum(1).max())
            reach = self.lengths[queries] * (radius + 1e-9 * np.sqrt((middle**2).sum()))
            halves.append((self.vectors[queries] @ middle + reach * (1 + 1e-9) + 1e-3, half))
        for bound, half in sorted(halves, key=lambda x: -x[0].sum()):
            open_ = bound >= self.best.least[queries]
            if open_.any():
                self._ball(ids[half], vectors[half], None if whole is None else whole[half], queries[open_])

    def _leaf(self, ids: np.ndarray, vectors: np.ndarray, whole: np.ndarray | None, queries: np.ndarray) -> None:
        scores = self.vectors[queries] @ vectors.T if whole is None else self.whole[queries] @ whole.T
        good = (self.ids[queries][:, None] != ids[None, :]) & (scores >= self.best.least[queries][:, None])
        row, column = np.nonzero(good)
        self.best.add(queries[row], ids[column], scores[row, column].astype(np.int64))


def _by_length(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    lists = table.column("v")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ids = table.column("vec_id").to_numpy()
    values, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        yield ids[own], values[starts[own][:, None] + np.arange(n)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with other vectors.

    Both tables have ``vec_id`` and ``embedding``; a vector with a query's id is the query's own. Queries are taken in blocks
    of bounded size, each in one pass over all vectors.
    """
    spark = vectors.sparkSession
    everything = scaled(vectors)
    asked = stored(scaled(queries).groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    pilot = {v.shape[1]: (ids, v) for ids, v in _by_length(everything.limit(PILOT).toArrow())}
    blocks = max(1, -(-asked.count() // QUERIES))
    out = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        starts = {}
        for ids, matrix in _by_length(rows) if rows.num_rows else ():
            search = Search(ids, matrix, k)
            if matrix.shape[1] in pilot:
                search.tree(*pilot[matrix.shape[1]])
            starts[matrix.shape[1]] = (ids, matrix, search.best.least)
        shared = spark.sparkContext.broadcast(starts)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searches = {length: Search(ids, matrix, k, least) for length, (ids, matrix, least) in shared.value.items()}
            for shard in _shards(batches, shard_rows):
                for ids, matrix in _by_length(shard):
                    if matrix.shape[1] in searches:
                        searches[matrix.shape[1]].tree(ids, matrix)
            for search in searches.values():
                place, ids, scores = search.best.rows.T
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search.ids[place], ids, scores)], ["query_id", "vec_id", "score"])

        found = everything.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        part = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        # Each block is a job of its own where there are several, so plans stay small.
        part = stored(part, "nearest") if blocks > 1 else part
        out = part if out is None else out.unionByName(part)
    return out


def _shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding of ``folder``, among all of them."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)
