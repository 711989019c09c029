"""Benchmark passages in documents, found by Wu-Manber search for many strings at once.

A benchmark item is cut into windows of ten consecutive words; an item of fewer
words is one window. Texts are reduced to their words, parted by single spaces,
and searched for all windows together: a table tells for the last few bytes at
the search position how far no window can end, so most of the text is skipped.
Where a window may end, the windows with the same bytes there are compared in
full. numpy moves the search position of many stretches of text in each step.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A
null text, or one without words, has no hits; such an item matches nothing.
Items that share a window are all found with it. Benchmarks beyond
``BLOCK_BYTES`` are searched for in several passes, with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, stored, text_bytes
from goldleaf.llm.words import ALPHANUMERIC, LOWER, Words, words_of

#: Words in a window.
WINDOW = 10
#: Benchmark text whose windows are held in memory at once.
BLOCK_BYTES = 2 << 20
#: Entries of a shift table, as a power of two, and positions that one search position covers.
SHIFTS, STRETCH = 20, 2048


def spaced(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all texts; the texts as `` word word ``; the position of the space before each word."""
    words = words_of(column, ALPHANUMERIC)
    data = text_bytes(column)[1]
    lengths = words.ends - words.starts
    before = np.cumsum(lengths + 1) - lengths - 1 + words.rows
    out = np.full(int(lengths.sum()) + len(lengths) + len(words.bounds) + 8, 32, np.uint8)
    letters = LOWER[data[ALPHANUMERIC[data]]]
    shift = np.repeat(before + 1 - (np.cumsum(lengths) - lengths), lengths)
    out[np.arange(len(letters)) + shift] = letters
    return words, out, before


@dataclass
class Patterns:
    """Strings of at least ``least`` bytes, with their shift table and buckets by the ``block`` bytes that end there."""

    texts: list[bytes]
    least: int
    block: int
    shifts: np.ndarray
    order: np.ndarray
    buckets: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Patterns:
        least = min(map(len, texts))
        block = min(8, least - least // 3)
        table = np.frombuffer(b"".join(x[:least] for x in texts), np.uint8).reshape(len(texts), least)
        shifts = np.full(1 << SHIFTS, least - block + 1, np.int16)
        for end in range(block, least + 1):  # later ends give smaller shifts
            shifts[_numbers(table[:, end - block : end].copy(), block)] = least - end
        numbers = _numbers(table[:, least - block :].copy(), block)
        order = np.argsort(numbers, kind="stable")
        head = min(8, least)
        return cls(texts, least, block, shifts, order, numbers[order], _words64(table[:, :head].copy(), head))

    def find(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(position, pattern) of every occurrence in ``text``."""
        views = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))  # the 8 bytes from each position
        mask = np.uint64((1 << 8 * self.block) - 1)
        last = len(text) - 8
        at = np.arange(self.least - self.block, last, STRETCH)
        stop = np.minimum(at + STRETCH, last)
        ends = []
        while len(at):
            step = self.shifts[_hashed(views[at] & mask)]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(ends) if ends else np.empty(0, np.int64)
        numbers = _hashed(views[ends] & mask)
        low, high = np.searchsorted(self.buckets, numbers), np.searchsorted(self.buckets, numbers, "right")
        starts = np.repeat(ends + self.block - self.least, high - low)
        within = np.arange(len(starts)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        candidates = self.order[np.repeat(low, high - low) + within]
        head = np.uint64((1 << 8 * min(8, self.least)) - 1)
        same = (views[starts] & head) == self.heads[candidates]
        whole = text.data
        return [
            (start, pattern)
            for start, pattern in zip(starts[same].tolist(), candidates[same].tolist(), strict=True)
            if whole[start : start + len(self.texts[pattern])] == self.texts[pattern]
        ]


def _words64(table: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((len(table), 8), np.uint8)
    padded[:, :width] = table
    return padded.view(np.uint64).ravel()


def _hashed(blocks: np.ndarray) -> np.ndarray:
    return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SHIFTS)).astype(np.int64)


def _numbers(table: np.ndarray, block: int) -> np.ndarray:
    return _hashed(_words64(table, block))


@dataclass
class Windows:
    """All windows of some benchmark items: the items and the word count of each, and the strings by length."""

    items: list[list[str]]
    lengths: list[int]
    groups: list[tuple[Patterns, list[int]]]

    @classmethod
    def of(cls, ids: list[str], texts: pa.Array) -> Windows:
        words, text, before = spaced(texts)
        found: dict[bytes, tuple[int, set[str]]] = {}
        whole = text.tobytes()
        for row, item in enumerate(ids):
            first, last = words.bounds[row], words.bounds[row + 1]
            n = min(WINDOW, last - first)
            for at in range(first, last - n + 1) if n else ():
                end = at + n - 1
                key = whole[before[at] : before[end] + words.ends[end] - words.starts[end] + 2]
                found.setdefault(key, (int(n), set()))[1].add(item)
        keys = list(found)
        groups = []
        for low, high in ((0, 12), (12, 32), (32, 1 << 62)):
            own = [i for i, key in enumerate(keys) if low <= len(key) < high]
            if own:
                groups.append((Patterns.of([keys[i] for i in own]), own))
        return cls([sorted(found[key][1]) for key in keys], [found[key][0] for key in keys], groups)

    def search(self, column: pa.Array) -> list:
        """For each text: its number of words, the numbers of the words inside windows, and the items found."""
        words, text, before = spaced(column)
        hits = [(start, own[pattern]) for patterns, own in self.groups for start, pattern in patterns.find(text)]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        found: list[set[str]] = [set() for _ in range(len(column))]
        if hits:
            starts, keys = np.array(hits).T
            first = np.searchsorted(before, starts)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + np.array(self.lengths)[keys], -1)
            for row, key in {*zip(words.rows[first].tolist(), keys.tolist(), strict=True)}:
                found[row].update(self.items[key])
        inside = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        bounds = np.searchsorted(inside, words.bounds)
        numbers = inside - np.repeat(words.bounds[:-1], np.diff(bounds))
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), numbers.astype(np.int32))
        return [words.counts, lists, pa.array([sorted(x) for x in found], pa.list_(pa.string()))]


def mark_benchmark(documents: DataFrame, benchmark: DataFrame, drop: bool = False) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_words`` (numbers of the words inside windows, from 0) and ``items``.

    ``drop`` leaves only documents without a hit. ``benchmark`` has ``item_id`` and ``text``.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = "n_words bigint, hit_words array<int>, items array<string>"
    out = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        windows = documents.sparkSession.sparkContext.broadcast(Windows.of(rows.column("item_id").to_pylist(), texts))
        keep = (lambda values: np.diff(values[1].offsets) == 0) if drop else None
        if out is None:
            out = add_columns(documents, "text", found, lambda column, w=windows: w.value.search(column), keep)
            continue
        earlier = stored(out.withColumnsRenamed({"hit_words": "__hit", "items": "__items"}), "benchmark")
        out = add_columns(earlier, "text", found, lambda column, w=windows: w.value.search(column), keep)
        out = out.withColumns({"hit_words": F.array_union("__hit", "hit_words"), "items": F.array_union("__items", "items")})
        out = out.drop("__hit", "__items")
    return out


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of ``folder`` with the benchmark's items."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark(documents, read(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
