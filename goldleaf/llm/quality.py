"""Quality of documents, from statistics of their text.

Random Fourier features turn a linear model into an approximate Gaussian-kernel
model: a text's statistics go through fixed random projections and cosines.
Ridge regression then needs only sums of products over all labelled documents,
which every partition adds up for itself. An isotonic step turns its output
into probabilities; it is fitted on outputs for documents that the regression
had not seen, by two-fold cross-fitting.

A null or empty text has all statistics 0 and is scored like any other.
Documents without a label, and labels without a document, teach nothing; a
document that is labelled several times counts as good if any label says so.
Without any usable label every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, remainder, stored, summed, text_bytes
from goldleaf.llm.words import LETTERS, words_of

#: Random features, kernel width in standard deviations, and ridge strength for each labelled document.
FEATURES, WIDTH, RIDGE = 256, 3.5, 1e-4
#: Steps between 0 and 1 on which the isotonic calibration is fitted.
STEPS = 400
#: Labelled rows for each partial sum of products at least.
ROWS_A_SUM = 20_000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_STOPS = np.isin(_BYTES, list(b".,;:?'\"-()"))
_SYMBOLS = (_BYTES > 32) & (_BYTES < 127) & ~LETTERS & ~_DIGITS & ~_STOPS
_NAMES = 12


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``_NAMES`` statistics for each text: shares of kinds of characters, word lengths, repetition."""
    offsets, data = text_bytes(column)
    size = np.diff(offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])[offsets])

    words = words_of(column)
    n, rows = words.counts, words.rows
    packed = np.sort(rows.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    fresh = np.concatenate([packed[:1] == packed[:1], packed[1:] != packed[:-1]])
    distinct = np.bincount((packed[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(size))
    repeats = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    repeated = np.bincount(rows[1:][repeats], minlength=len(size))
    symbolic = np.bincount(rows[_SYMBOLS[data[words.ends - 1]]], minlength=len(size)) if len(rows) else 0 * size
    stopped = np.bincount(rows[_STOPS[data[words.ends - 1]]], minlength=len(size)) if len(rows) else 0 * size
    letters = count(LETTERS)
    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([
        share(count(_UPPER), letters),
        share(letters, size),
        share(count(_DIGITS), size),
        np.sqrt(share(count(_SYMBOLS), size)),
        np.sqrt(share(symbolic, n)),
        share(stopped, n),
        np.log1p(share(size - count(_BYTES <= 32), n)),
        share(distinct, n),
        np.sqrt(share(repeated, n)),
        np.log1p(share(n, count(_BYTES == 10) + 1)),
        np.log1p(n),
        share(distinct, np.sqrt(n)) / 10,
    ])


@dataclass
class QualityModel:
    """Scaling of the statistics, random projections, ridge weights, and the calibrated score of each output step."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        output = _projected((statistics(column) - self.centre) / self.spread) @ self.weights
        return np.interp(output, np.linspace(0, 1, STEPS), self.calibrated)


def _projected(scaled: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant."""
    random = np.random.default_rng(7)
    directions, phases = random.normal(0, 1 / WIDTH, (_NAMES, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(scaled, -8, 8) @ directions + phases)
    return np.column_stack([waves, np.ones(len(scaled))])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None) -> QualityModel:
    """Learn from all labelled documents for which ``usable``, a condition on ``doc_id``, holds."""
    known = labels.filter(F.col(label).isNotNull() & (F.lit(True) if usable is None else usable))
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    measured = add_columns(
        documents.select("doc_id", "text"), "text", "text binary",
        lambda column: [[row.tobytes() for row in statistics(column)]],
    ).withColumnRenamed("text", "statistics")
    learned = stored(measured.join(known, "doc_id").select("statistics", "label", (F.xxhash64("doc_id") % 2 == 0).alias("fold")), "quality")
    rows = learned.count()
    if not rows:
        return QualityModel(np.zeros(_NAMES), np.ones(_NAMES), np.zeros(FEATURES + 1), np.full(STEPS, 0.5))
    learned = learned.coalesce(max(1, rows // ROWS_A_SUM))

    def parts(batches):
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float64).reshape(-1, _NAMES)
            yield x, batch.column("label").to_numpy(), batch.column("fold").to_numpy(zero_copy_only=False).astype(int)

    def moments(batches):
        total = np.zeros((2, _NAMES))
        for x, _, _ in parts(batches):
            total += [x.sum(0), (x * x).sum(0)]
        return total.ravel()

    first, second = summed(learned, moments).reshape(2, _NAMES) / rows
    spread = np.sqrt(np.maximum(second - first**2, 1e-12)) + 1e-3
    width = FEATURES + 1

    def products(batches):
        total = np.zeros((2, width, width + 1))
        for x, y, fold in parts(batches):
            z = _projected((x - first) / spread)
            for k in (0, 1):
                total[k] += z[fold == k].T @ np.column_stack([z[fold == k], y[fold == k]])
        return total.ravel()

    sums = summed(learned, products).reshape(2, width, width + 1)

    def solved(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :width] + (RIDGE * total[-1, width - 1] + 1e-9) * np.eye(width), total[:, width])

    unseen = np.array([solved(sums[1]), solved(sums[0])])

    def steps(batches):
        total = np.zeros((2, STEPS))
        for x, y, fold in parts(batches):
            output = (_projected((x - first) / spread) * unseen[fold]).sum(1)
            at = np.rint(np.clip(output, 0, 1) * (STEPS - 1)).astype(int)
            total += [np.bincount(at, minlength=STEPS), np.bincount(at, y, minlength=STEPS)]
        return total.ravel()

    counts, good = summed(learned, steps).reshape(2, STEPS)
    return QualityModel(first, spread, solved(sums[0] + sums[1]), isotonic(counts, good))


def isotonic(counts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The non-decreasing share of ``good`` that fits best, by pooling neighbours that are out of order.

    Steps without rows are interpolated between their neighbours.
    """
    blocks: list[list[float]] = []
    for at in np.flatnonzero(counts).tolist():
        blocks.append([good[at], counts[at], at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hits, n, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hits, blocks[-1][1] + n, blocks[-1][2], end]
    x = [at for _, _, start, end in blocks for at in (start, end)]
    return np.interp(np.arange(len(counts)), x, [hits / n for hits, n, _, _ in blocks for _ in range(2)])


def score_quality(documents: DataFrame, model: QualityModel, least: float | None = None) -> DataFrame:
    """``documents`` with ``score`` and ``predicted``; with ``least``, only those that score so much."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        scores = shared.value.scores(column)
        return [scores, (scores >= 0.5).astype(np.int32)]

    keep = None if least is None else lambda values: values[0] >= least
    return add_columns(documents, "text", "score double, predicted int", compute, keep)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``folder``, learned from two thirds of the labels; the rest is held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, read(spark, folder, "labels"), usable=remainder("doc_id", 3) != 1)
    scored = score_quality(documents, model)
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
