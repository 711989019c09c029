"""Toxicity of documents: logistic regression on hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal, which gives every weight its own
learning rate and sets weights without lasting evidence to exactly zero. What
is left is a short list that goes to every task. Words are runs of letters, so
decorated or upper-case spellings count as the plain word.

A null or empty text has no features and gets the score of the intercept.
Documents without a label, and labels without a document, teach nothing; a
document that is labelled several times counts as toxic if any label says so.
Without any usable label every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, remainder, slices
from goldleaf.llm.words import LETTERS, PLACES, mixed, words_of

#: Features are numbered by this many bits of their hash.
BITS = 20
#: Labelled documents to learn from at most; beyond that, those with the smallest hashes are taken.
SAMPLE = 12_000
#: Labelled documents that must share a feature before it can get a weight.
SHARED = 4
#: FTRL-proximal: learning rate, its smoothing, L1 and L2 strength, passes over the sample.
RATE, SMOOTHING, L1, L2, PASSES = 1.0, 1.0, 10.0, 0.0, 6
#: Weight of a toxic document against a clean one, as there are far fewer.
TOXIC = 3.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every word, pair of neighbours, and pair with one word between."""
    words = words_of(column, LETTERS)
    hashes, rows = words.hashes, words.rows
    found = [(rows, hashes)]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        pairs = mixed(hashes[:-gap] * PLACES[0] + hashes[gap:] * PLACES[gap])
        found.append((rows[gap:][same], pairs[same]))
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, (hashes >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights by feature number, most of them zero, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a feature counts once per text."""
        rows, numbers = features(column)
        weighted = self.weights[numbers] != 0
        pairs = np.unique(rows[weighted] << BITS | numbers[weighted])
        total = np.bincount(pairs >> BITS, self.weights[pairs & (1 << BITS) - 1], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -50, 50)))


def labelled_sample(labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """(doc_id, label) of at most ``most`` labelled documents, chosen by the hash of their id."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    share = min(1.0, 2 * most / max(1, known.count()))
    return known.filter(F.shiftrightunsigned(order, 32) <= int(share * 2**32)).orderBy(order, "doc_id").limit(most)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None, sample: int = SAMPLE
) -> ToxicityModel:
    """Learn from the labelled documents for which ``usable``, a condition on ``doc_id``, holds."""
    chosen = labelled_sample(labels, label, F.lit(True) if usable is None else usable, sample)

    def numbered(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows, numbers = features(part.column("text"))
                pairs = np.unique(rows << BITS | numbers)
                bounds = np.searchsorted(pairs >> BITS, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, (pairs & (1 << BITS) - 1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), lists], ["doc_id", "label", "features"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label int, features array<int>"

    def learn(batches):
        """In one task, as every step needs the weights of the step before; ``sample`` bounds its rows."""
        parts = [pa.Table.from_batches([batch]) for batch in batches]
        if not parts:
            return
        rows = pa.concat_tables(parts)
        rows = rows.take(pc.sort_indices(rows.column("doc_id"))).combine_chunks()
        lists = rows.column("features").combine_chunks()
        model = _ftrl(lists.offsets.to_numpy(), lists.values.to_numpy(), rows.column("label").to_numpy())
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_pylist([{"numbers": used.tolist(), "weights": model.weights[used].tolist(), "intercept": model.intercept}])

    learned = texts.mapInArrow(numbered, schema).repartition(1).mapInArrow(learn, "numbers array<bigint>, weights array<double>, intercept double").first()
    weights = np.zeros(1 << BITS)
    if learned is None:
        return ToxicityModel(weights, -50.0)
    weights[np.array(learned.numbers, np.int64)] = learned.weights
    return ToxicityModel(weights, learned.intercept)


def _ftrl(bounds: np.ndarray, numbers: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    common = np.bincount(numbers, minlength=1 << BITS)[numbers] >= SHARED
    bounds, numbers = np.concatenate([[0], np.cumsum(common)])[bounds], numbers[common]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    last = 1 << BITS  # the intercept, which is not shrunk

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == last, 0.0, L1)
        held = np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0)
        return -held / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for row in order.permutation(len(labels)).tolist():
            at = np.append(numbers[bounds[row] : bounds[row + 1]], last)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - labels[row]
            gradient *= TOXIC if labels[row] else 1.0
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    w = weights(np.arange(last + 1))
    return ToxicityModel(w[:last], float(w[last]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, below: float | None = None) -> DataFrame:
    """``documents`` with ``score`` and ``predicted``; with ``below``, only those that score less."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        scores = shared.value.scores(column)
        return [scores, (scores >= 0.5).astype(np.int32)]

    keep = None if below is None else lambda values: values[0] < below
    return add_columns(documents, "text", "score double, predicted int", compute, keep)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learned from four fifths of the labels; the rest is held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read(spark, folder, "labels"), usable=remainder("doc_id", 5) != 0)
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
