"""Language of documents, from the short strings they contain.

The kernel of two texts is the number of byte n-grams, two to four long, that
both contain, over the geometric mean of their own numbers. A few landmark
texts of each language stand for the whole sample (Nyström approximation);
one ridge regression per language on the kernel values scores a text. Scoring a
batch is two matrix products. A long text is scored in pieces, whose mean counts:
all languages look alike in a text that contains nearly every short string.

A text that is null or has no letter is ``und`` with score 0. Documents without
a language teach nothing; without any, every document is ``und``. Texts of any
length are scored whole, an empty table gives an empty one, and columns named like
a result column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, remainder, slices, text_bytes
from goldleaf.llm.words import LETTERS, LOWER

#: n-grams are numbered by this many bits of their hash.
BITS = 13
#: Documents to learn from at most, shared equally among the languages, and landmarks among them.
SAMPLE, LANDMARKS = 8_000, 128
#: Ridge strength for each document.
RIDGE = 1e-5
#: Bytes of a piece of text, and pieces whose n-grams are laid out at once.
PIECE, ROWS = 4_096, 512

_SYMBOLS = np.where(LETTERS, LOWER, 32).astype(np.uint32)


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first piece of each text, the byte offsets of all pieces, and the bytes; an empty text is one piece."""
    offsets, data = text_bytes(column)
    counts = np.maximum(1, -(-np.diff(offsets) // PIECE))
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text] + (np.arange(len(text)) - first[text]) * PIECE
    return first, np.append(starts, len(data)), data


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each piece of text, which n-grams it contains."""
    symbols = _SYMBOLS[data[offsets[0] : offsets[-1]]]
    count = len(offsets) - 1
    rows = np.repeat(np.arange(count, dtype=np.int64) << BITS, np.diff(offsets))
    found = np.zeros(count << BITS, np.bool_)
    grams = symbols
    for n in (2, 3, 4):
        grams = grams[:-1] * np.uint32(257) + symbols[n - 1 :]
        numbers = (grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - BITS)
        inside = rows[n - 1 :] == rows[: len(rows) - n + 1]
        found[(rows[n - 1 :] | numbers)[inside]] = True
    return found.reshape(count, 1 << BITS)


@dataclass
class LanguageModel:
    """Presence rows of the landmarks, scaled, and one column of weights for each language."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def kernel(self, found: np.ndarray) -> np.ndarray:
        scale = np.sqrt(np.maximum(found.sum(1), 1))
        return found.astype(np.float32) @ self.landmarks.T / scale[:, None]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        if not len(column):
            return [], np.empty(0)
        first, offsets, data = pieces(column)
        values = [self.kernel(presence(offsets[at : at + ROWS + 1], data)) @ self.weights for at in range(0, len(offsets) - 1, ROWS)]
        counts = np.diff(np.append(first, len(offsets) - 1))
        values = np.clip(np.add.reduceat(np.concatenate(values), first) / counts[:, None], 1e-6, 1)
        best = values.argmax(1)
        scores = values[np.arange(len(best)), best] / values.sum(1)
        lettered = np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()], bool)
        return [self.languages[k] if ok else "und" for k, ok in zip(best, lettered, strict=True)], np.where(lettered, scores, 0.0)


def fit_languages(documents: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from documents with a language for which ``usable``, a condition on ``doc_id``, holds; None if there are none."""
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if usable is None else usable))
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    quota = max(1, sample // len(counts))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, quota / n))))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def packed(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                for at in range(0, part.num_rows, ROWS):
                    some = part.slice(at, ROWS)
                    # A document teaches by the piece in its middle, so long ones take no more room.
                    first, offsets, data = pieces(some.column("text"))
                    middle = (first + np.append(first[1:], len(offsets) - 1)) // 2
                    bits = np.concatenate([np.packbits(presence(offsets[k : k + 2], data), axis=1) for k in middle.tolist()])
                    yield pa.RecordBatch.from_arrays([some.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())], ["lang", "bits"])

    rows = chosen.select("lang", "text").mapInArrow(packed, "lang string, bits binary").toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")])
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return None
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    member = np.array(rows.column("lang").to_pylist())[:, None] == np.array(languages)[None, :]
    random, each = np.random.default_rng(5), max(1, LANDMARKS // len(languages))
    picked = np.concatenate([random.permutation(np.flatnonzero(own))[:each] for own in member.T])
    landmarks = np.unpackbits(bits[picked], axis=1).astype(np.float32)
    landmarks /= np.sqrt(np.maximum(landmarks.sum(1, keepdims=True), 1))
    model = LanguageModel(landmarks, np.empty(0), languages)
    between = landmarks @ landmarks.T
    left, right = np.zeros(between.shape), np.zeros((len(picked), len(languages)))
    for at in range(0, len(bits), ROWS):
        values = model.kernel(np.unpackbits(bits[at : at + ROWS], axis=1)).astype(np.float64)
        left += values.T @ values
        right += values.T @ member[at : at + ROWS]
    model.weights = np.linalg.solve(left + RIDGE * len(bits) * (between + 1e-3 * np.eye(len(picked))), right)
    return model


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        if shared.value is None:
            return [["und"] * len(column), np.zeros(len(column))]
        return list(shared.value.predict(column))

    return add_columns(documents, "text", "lang_pred string, score double", compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learned from three quarters of them; the rest is held out."""
    documents = read(spark, folder, "documents")
    model = fit_languages(documents, remainder("doc_id", 4) != 2)
    labelled = label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
