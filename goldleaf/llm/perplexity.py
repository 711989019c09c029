"""Probability of documents under a class-based bigram model (Brown clusters).

Exchange clustering first puts the most frequent words in the classes that make
the bigrams of the corpus most likely; all other words take part by their last
two letters. Then all words move, again and again, to the class that their own
neighbours make likeliest, as long as the bigrams become likelier (``PASSES`` times
at most). A word's probability is that of its class after the previous word's
class, times that of the word in its class. The latter is add-one smoothed with
room for one unseen word of each ending, so all probabilities sum to one.

Counts and classes cover all words of the training documents. Those of the most
frequent words go to every task; all others stay in a table that the rare words
of the documents are joined with.

Words stand between white space, A-Z lower-cased, and every document has an end
after its last word; a null or empty text is just that end. Without training
documents every token is unseen. Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, remainder, slices, stored, summed, text_bytes
from goldleaf.llm.words import LETTERS, LOWER, words_of

#: Frequent words and groups of word endings that are clustered first, and classes.
WORDS, ENDINGS, CLASSES = 512, 512, 48
#: Marks the class of a word that is not frequent.
RARE = 128
#: Words whose counts go to every task (17 bytes each).
FREQUENT = 400_000
#: Strength of the classes' overall shares in the transitions, and sweeps of the clustering at most.
PRIOR, SWEEPS = 20.0, 12
#: Times at most that all words move to the classes which their neighbours make likeliest.
PASSES = 2
#: Distinct words that a task collects before it passes their counts on.
HELD = 1_500_000
#: The end of a document as a word.
END = np.uint64(0xFFFFFFFFFFFFFE00)
_ENDING = np.uint64(ENDINGS - 1)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, and the bounds of each text's. The lowest bits of a token number its ending."""
    words = words_of(column)
    data = text_bytes(column)[1]
    letter = np.maximum.accumulate(np.where(LETTERS[data], np.arange(len(data)), -1))[words.ends - 1] if len(words.ends) else words.ends
    last = np.where(letter >= words.starts, LOWER[data[letter]], 0).astype(np.uint64) if len(words.ends) else words.hashes
    before = np.where(letter - 1 >= words.starts, LOWER[data[letter - 1]], 0).astype(np.uint64) if len(words.ends) else words.hashes
    ending = (last * np.uint64(2654435761) + before * np.uint64(40503)) >> np.uint64(7) & _ENDING
    return np.insert(words.hashes & ~_ENDING | ending, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _counted(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    return words[first], np.add.reduceat(counts, first)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts``."""

    def rows(words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(words), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[part].view(np.int64)), pa.array(counts[part])], ["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found.append(np.unique(tokens(part.column("text"))[0], return_counts=True))
                held += len(found[-1][0])
                if held > 2 * HELD:
                    found = [_counted(found)]
                    held = len(found[0][0])
                    if held > HELD:
                        yield from rows(*found[0])
                        found, held = [], 0
        if found:
            yield from rows(*_counted(found))

    return texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, from the counts of unit pairs: each unit moves to the class that raises the likelihood most."""

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    own = np.empty(n, np.int64)
    own[order] = np.arange(n) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each unit, by class
    between = member.T @ after
    for _ in range(SWEEPS):
        moved = 0
        for unit in order.tolist():
            a, self_ = own[unit], pairs[unit, unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[a] -= self_
            into[a] -= self_
            between[a] -= out
            between[:, a] -= into
            between[a, a] -= self_
            gain = (f(between + out) - f(between)).sum(1) + (f(between + into[:, None]) - f(between)).sum(0)
            inside = between.diagonal()
            gain += f(inside + out + into + self_) - f(inside + out) - f(inside + into) + f(inside)
            left, right = between.sum(1), between.sum(0)
            gain -= f(left + out.sum() + into + self_) - f(left) + f(right + into.sum() + out + self_) - f(right)
            b = int(gain.argmax()) if gain.max() > gain[a] + 1e-6 else a
            between[b] += out
            between[:, b] += into
            between[b, b] += self_
            if b != a:
                own[unit], moved = b, moved + 1
                after[:, a] -= pairs[:, unit]
                after[:, b] += pairs[:, unit]
                before[:, a] -= pairs[unit]
                before[:, b] += pairs[unit]
        if not moved:
            break
    return own


@dataclass
class Units:
    """The clustered words (sorted). Units are the word endings, then these words."""

    top: np.ndarray

    def of(self, found: np.ndarray) -> np.ndarray:
        """The unit of each word."""
        at, known = _places(self.top, found)
        return np.where(known, ENDINGS + at, (found & _ENDING).astype(np.int64))


@dataclass
class Classes:
    """Words (sorted) with their classes, and the class of every other word by its ending."""

    words: np.ndarray
    classes: np.ndarray
    endings: np.ndarray

    def of(self, found: np.ndarray) -> np.ndarray:
        """The class of each word."""
        at, known = _places(self.words, found)
        own = self.endings[(found & _ENDING).astype(np.int64)].astype(np.int64)
        own[known] = self.classes[at[known]]
        return own


@dataclass
class Lexicon:
    """Counts and classes of frequent words (sorted), the class of an unseen word by its ending, and log10 of all tokens and words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    size: float

    def describe(self, column: pa.Array) -> list:
        """Tokens, known ones among them, the score by word frequencies, classes, and the words that are not frequent.

        The class of such a word is that of an unseen one, with ``RARE`` added.
        """
        found, bounds = tokens(column)
        at, known = _places(self.words, found)
        own = (self.endings[(found & _ENDING).astype(np.int64)] + RARE).astype(np.uint8)
        own[known] = self.classes[at[known]]
        count = np.zeros(len(found))
        count[known] = np.log10(self.counts[at[known]] + 1.0)
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(total((~known).astype(np.int64)))]).astype(np.int32), found[~known].view(np.int64))
        return [np.diff(bounds), total(known.astype(np.int64)), total(count - self.size), _packed(own, bounds), rare]


def _places(words: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word found stands among the sorted ``words``, and whether it does."""
    at = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
    return at, words[at] == found if len(words) else np.zeros(len(found), bool)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each text as one binary value."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(values.astype(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def _before(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The value before each one; a text begins after an end, the last value of each text."""
    out = np.roll(values, 1)
    out[bounds[:-1]] = values[bounds[1:] - 1]
    return out


def _follows(between: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each class."""
    return np.log10((between + PRIOR * share / share.sum()) / (between.sum(1, keepdims=True) + PRIOR))


def cluster_units(texts: DataFrame, top: np.ndarray) -> tuple[Classes, np.ndarray]:
    """Classes of the words ``top`` and of the endings of all others, and how often each class follows each class."""
    units, n = Units(top), ENDINGS + len(top)
    shared = texts.sparkSession.sparkContext.broadcast(units)

    def pairs(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n * n)
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = tokens(part.column("text"))
                own = shared.value.of(found)
                total += np.bincount(_before(own, bounds) * n + own, minlength=n * n)
        return total

    seen = summed(texts.select("text"), pairs, adders=8)
    seen = seen.reshape(n, n) if seen.size > 1 else np.zeros((n, n))
    own = np.unique(exchange_classes(seen), return_inverse=True)[1]
    member = np.eye(own.max() + 1)[own]
    return Classes(top, own[ENDINGS:], own[:ENDINGS]), member.T @ seen @ member


def transitions(texts: DataFrame, classes: Classes, k: int) -> np.ndarray:
    """How often each of ``k`` classes follows each class in ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def pairs(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(k * k)
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = tokens(part.column("text"))
                own = shared.value.of(found)
                total += np.bincount(_before(own, bounds) * k + own, minlength=k * k)
        return total

    between = summed(texts.select("text"), pairs, adders=8)
    return between.reshape(k, k) if between.size > 1 else np.zeros((k, k))


def likelihood(between: np.ndarray) -> float:
    """log10 likelihood of all bigrams, but for what classes don't change."""
    expected = between.sum(1, keepdims=True) * between.sum(0)
    return float((between * np.log10(np.maximum(between, 1) / np.maximum(expected, 1))).sum())


def word_classes(texts: DataFrame, classes: Classes, between: np.ndarray) -> DataFrame:
    """(word, n, class) of every word: the class that its neighbours, by their present ``classes``, make likeliest.

    ``between`` tells how often each class follows each class.
    """
    share = between.sum(0) + 1
    follows = _follows(between, share)
    # How much a neighbour of each class, before or after a word, speaks for each class of that word.
    speaks = np.concatenate([follows - np.log10(share), follows.T])
    shared = texts.sparkSession.sparkContext.broadcast(classes)
    codes = len(speaks)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = tokens(part.column("text"))
                own, before = shared.value.of(found), _before(np.arange(len(found)), bounds)
                words, number = np.unique(found, return_inverse=True)
                keys = np.concatenate([number * codes + own[before], number[before] * codes + codes // 2 + own])
                keys, counts = np.unique(keys, return_counts=True)
                word = keys // codes
                first = np.flatnonzero(np.diff(word, prepend=-1))
                seen = pa.ListArray.from_arrays(np.append(first, len(keys)).astype(np.int32), keys % codes + codes * counts)
                yield pa.RecordBatch.from_arrays([pa.array(words[word[first]].view(np.int64)), seen], ["word", "seen"])

    def chosen(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [words, counts[:, : codes // 2].sum(1).astype(np.int64), (counts @ speaks).argmax(1)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "n", "class"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.int64), np.empty((0, codes))  # of the last word, which may go on in the next batch
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                seen = part.column("seen")
                row, values = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
                more = np.bincount(row * codes + values % codes, values // codes, len(seen) * codes).reshape(-1, codes)
                words = np.concatenate([words, part.column("word").to_numpy()])
                first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
                words, counts = words[first], np.add.reduceat(np.concatenate([counts, more]), first)
                yield chosen(words[:-1], counts[:-1])
                words, counts = words[-1:], counts[-1:]
        yield chosen(words, counts)

    seen = texts.select("text").mapInArrow(count, "word bigint, seen array<bigint>")
    return seen.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word bigint, n bigint, class bigint")


def _completed(described: DataFrame, words: DataFrame) -> DataFrame:
    """``described`` with the counts and classes of the words that are not frequent."""
    rare = described.select("row", F.posexplode("rare").alias("at", "word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.collect_list(F.struct("at", "n", "class")).alias("found"))
    frame = described.drop("rare").join(rare, "row", "left").drop("row")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "classes"):
                bounds, own = text_bytes(part.column("classes"))
                own, found = own.copy(), part.column("found")
                places = np.flatnonzero(own >= RARE)
                own[places] -= RARE
                row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
                at, n, classes = (x.to_numpy() for x in found.flatten().flatten())
                own[places[np.searchsorted(places, bounds[row]) + at]] = classes
                known = part.column("n_known").to_numpy() + np.bincount(row, minlength=len(found))
                base = part.column("base_score").to_numpy() + np.bincount(row, np.log10(n + 1.0), len(found))
                new = {"n_known": pa.array(known), "base_score": pa.array(base), "classes": _packed(own, bounds)}
                names = part.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([new.get(x, part.column(x)) for x in names], names)

    return frame.mapInArrow(run, frame.drop("found").schema)


def score_perplexity(documents: DataFrame, usable: Column | None = None) -> DataFrame:
    """``doc_id``, token counts and log10 probabilities of ``documents``, learned from those for which ``usable`` holds.

    ``score`` is the model's, ``base_score`` that of add-one smoothed word
    frequencies. Perplexity is 10 to the power of -score / n_tokens.
    """
    usable = F.lit(True) if usable is None else F.coalesce(usable, F.lit(False))
    texts = documents.select("doc_id", "text", usable.alias("learned"))
    learned = texts.filter("learned")
    counts = stored(word_counts(learned), "counts")
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    by_count = [F.desc("n"), "word"]
    top = counts.orderBy(*by_count).limit(min(WORDS, FREQUENT)).toArrow()
    top = top.column("word").to_numpy().view(np.uint64)
    classes, between = cluster_units(learned, np.sort(top))
    k, words = len(between), None
    for _ in range(PASSES):
        moved = stored(word_classes(learned, classes, between), "words")
        found = moved.orderBy(*by_count).limit(FREQUENT).toArrow()
        known = found.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        after = Classes(known[order], found.column("class").to_numpy()[order].astype(np.uint8), classes.endings)
        follows = transitions(learned, after, k)
        if words is not None and likelihood(follows) <= likelihood(between):
            break
        words, classes, between, often = moved, after, follows, found.column("n").to_numpy()[order]
    lexicon = Lexicon(classes.words, often, classes.classes, classes.endings, np.log10(n + distinct + 1))
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    added = "n_tokens bigint, n_known bigint, base_score double, classes binary, rare array<bigint>"
    described = add_columns(texts, "text", added, lambda column: shared.value.describe(column)).drop("text")
    described = stored(described.withColumn("row", F.monotonically_increasing_id()), "described")
    scored = stored(_completed(described, words), "classes")

    size = np.bincount(classes.endings, minlength=k).astype(float)
    for row in words.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        size[row["class"]] += row.n

    def pairs(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(k * k)
        for batch in batches:
            for part in slices(batch, "classes"):
                bounds, own = text_bytes(part.column("classes"))
                total += np.bincount(_before(own, bounds).astype(np.int64) * k + own, minlength=k * k)
        return total

    between = summed(scored.filter("learned").select("classes"), pairs, adders=8)
    steps = _follows(between.reshape(k, k) if between.size > 1 else np.zeros((k, k)), size) - np.log10(size)

    def score(column: pa.Array) -> list:
        bounds, own = text_bytes(column)
        return [np.add.reduceat(steps[_before(own, bounds), own], bounds[:-1])]

    # The base score holds each word's count over all tokens and words; the model's has it over those of its class.
    return add_columns(scored, "classes", "steps double", score).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(n).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("steps") + F.col("base_score") + F.col("n_tokens") * F.lit(float(lexicon.size))).alias("score"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``, learned from six sevenths of them; the rest is held out."""
    scored = score_perplexity(read(spark, folder, "documents"), remainder("doc_id", 7) != 2)
    held_out = (remainder("doc_id", 7) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
