"""Hard negatives for training embeddings: vectors of another label that score nearly as high as a positive.

Scores are inner products. Every vector is cut into segments, and each segment is summed up by its mean and its
deviation. The product of two segments is the product of their means plus at most, or minus at most, the product of their
deviations, so a few numbers bound a score from both sides. Pairs whose bounds miss the wanted scores are left out; the
others are bounded again by shorter segments, and only what remains is scored exactly.

Anchors are taken in blocks of bounded size, each against all vectors. A task keeps only the best few vectors for each
anchor, and raises the score that the next ones must reach.

Components become the integers floor(scale * x), so scores are exact; they must fit 56 bits. Rows without an id or label,
and vectors that are null, empty, or hold null or non-finite components take no part; vectors of different lengths are
never compared. Equal scores are ordered by the smaller ``vec_id``. Rows that share a ``vec_id`` count once, with the
highest score; as an anchor, the one with the smallest label and vector counts. Other columns play no part, and without
anchors or vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.best import Best
from goldleaf.llm.tables import stored

#: Anchors in a block, and anchors and vectors that are compared at once.
BLOCK, ANCHORS, VECTORS = 16_384, 256, 4_096
#: Segments of a vector, from the first bounds to the last.
SEGMENTS = (1, 4, 16)


class Matrix:
    """Vectors of one length with their ids, labels and segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.largest = float(np.abs(vectors.astype(float)).max(initial=0))
        # Zeros at the end change no product.
        padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % SEGMENTS[-1])))
        self.levels = []
        for count in SEGMENTS:
            parts = padded.reshape(len(padded), count, padded.shape[1] // count)
            root = np.sqrt(parts.shape[2])
            self.levels.append((parts.mean(2) * root, parts.std(2) * root))

    def part(self, start: int, rows: int) -> Matrix:
        out = object.__new__(Matrix)
        span = slice(start, start + rows)
        out.ids, out.labels, out.vectors, out.largest = self.ids[span], self.labels[span], self.vectors[span], self.largest
        out.levels = [(mean[span], deviation[span]) for mean, deviation in self.levels]
        return out


def matrices(table: pa.Table | pa.RecordBatch) -> Iterator[Matrix]:
    """One matrix for each length of the vectors of (vec_id, label, v)."""
    lists = table.column("v")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    values, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        yield Matrix(ids[own], labels[own], values[starts[own][:, None] + np.arange(n)])


def scores_between(asked: Matrix, rows: Matrix, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places in ``asked`` and ``rows``, and score, of all ``wanted`` pairs that score from ``least`` to ``most`` of the asked vector."""
    width = asked.vectors.shape[1]
    largest = asked.largest * rows.largest * width
    slack = 1e-9 * largest + 1e-3
    one, other = np.arange(len(asked.ids)), np.arange(len(rows.ids))
    for (means, deviations), (their_means, their_deviations) in zip(asked.levels, rows.levels, strict=True):
        middle, around = means[one] @ their_means[other].T, deviations[one] @ their_deviations[other].T + slack
        wanted = wanted & (middle + around >= least[one][:, None]) & (middle - around <= most[one][:, None])
        some, any_ = wanted.any(1), wanted.any(0)
        one, other, wanted = one[some], other[any_], wanted[some][:, any_]
    kind = float if largest < 2**53 else np.int64
    scores = asked.vectors[one].astype(kind) @ rows.vectors[other].astype(kind).T
    i, j = np.nonzero(wanted & (scores >= least[one][:, None]) & (scores <= most[one][:, None]))
    return one[i], other[j], scores[i, j].astype(np.int64)


def _tiles(batches: Iterable[pa.RecordBatch], asked: dict[int, Matrix]) -> Iterator[tuple[int, int, Matrix, Matrix]]:
    """Every pair of tiles of vectors of one length: the length, where the asked tile starts, and both tiles."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS):
            for rows in matrices(batch.slice(start, VECTORS)):
                width = rows.vectors.shape[1]
                if width in asked:
                    for at in range(0, len(asked[width].ids), ANCHORS):
                        yield width, at, asked[width].part(at, ANCHORS), rows


def _positives(asked: dict[int, Matrix], k: int) -> Callable:
    """Per task, the ``k`` best other vectors of each anchor's label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {width: Best(len(own.ids), k) for width, own in asked.items()}
        for width, at, own, rows in _tiles(batches, asked):
            wanted = (own.labels[:, None] == rows.labels) & (own.ids[:, None] != rows.ids)
            least = best[width].least[at : at + ANCHORS]
            i, j, scores = scores_between(own, rows, wanted, least, np.full(len(least), np.inf))
            best[width].add(at + i, rows.ids[j], scores)
        for width, own in best.items():
            place, ids, scores = own.rows.T
            columns = [asked[width].ids[place], ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(asked: dict[int, Matrix], positives: pa.Table, k: int, low: int, high: int) -> Callable:
    """Per task, the ``k`` best vectors of other labels within reach of each positive's score."""
    anchor, positive, score = (positives.column(x).to_numpy() for x in ("anchor_id", "positive_id", "positive_score"))
    order = np.argsort(anchor, kind="stable")
    anchor, positive, score = anchor[order], positive[order], score[order]
    # Whole scores with low * positive <= 100 * negative <= high * positive.
    least, most = -(-low * score // 100), high * score // 100

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchor), k)
        for _, _, own, rows in _tiles(batches, asked):
            first, last = np.searchsorted(anchor, own.ids), np.searchsorted(anchor, own.ids, side="right")
            floor, ceiling = np.full(len(own.ids), np.inf), np.full(len(own.ids), -np.inf)
            for place in range(int((last - first).max(initial=0))):
                has = np.flatnonzero(first + place < last)
                pair = first[has] + place
                open_ = least[pair] <= most[pair]
                has, pair = has[open_], pair[open_]
                floor[has] = np.minimum(floor[has], np.maximum(least[pair], best.least[pair]))
                ceiling[has] = np.maximum(ceiling[has], most[pair])
            i, j, scores = scores_between(own, rows, own.labels[:, None] != rows.labels, floor, ceiling)
            for place in range(int((last - first).max(initial=0))):
                pair = first[i] + place
                has = np.flatnonzero(pair < last[i])
                pair = pair[has]
                near = (scores[has] >= np.maximum(least[pair], best.least[pair])) & (scores[has] <= most[pair])
                best.add(pair[near], rows.ids[j[has[near]]], scores[has[near]])
        pair, ids, scores = best.rows.T
        columns = [anchor[pair], positive[pair], score[pair], ids, scores]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    return run


def _ranked(found: DataFrame, keys: list[str], name: str, k: int) -> DataFrame:
    """The ``k`` best of all tasks for each of ``keys``, every id once."""
    once = found.groupBy(*keys, f"{name}_id").agg(F.max(f"{name}_score").alias(f"{name}_score"))
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells which rows are anchors. An anchor's positives
    are the ``positives`` highest-scoring other rows of its label. Each gets the ``negatives`` highest-scoring rows of other
    labels whose score is ``low`` to ``high`` hundredths of the positive's.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    present = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0) & finite
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("v")
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole]
    rows = vectors.filter(present).select(*columns)
    chosen = vectors.filter(present & anchors).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("own"))
    chosen = stored(chosen.select("vec_id", "own.label", "own.v"), "anchors")
    blocks = max(1, -(-chosen.count() // BLOCK))
    out = None
    for block in range(blocks):
        asked = {x.vectors.shape[1]: x for x in matrices(chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())}
        near = rows.mapInArrow(_positives(asked, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        pairs = _ranked(near, ["anchor_id"], "positive", positives).drop("rank").toArrow()
        schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
        found = rows.mapInArrow(_negatives(asked, pairs, negatives, low, high), schema)
        part = _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative", negatives)
        # Each block is a job of its own where there are several, so plans stay small.
        part = stored(part, "negatives") if blocks > 1 else part
        out = part if out is None else out.unionByName(part)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
