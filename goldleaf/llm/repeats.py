"""Periodic runs of words: stretches that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that goes on for at least ``REPEATS``
periods and ``SHORTEST`` words, and that no neighbouring word extends. Runs are caught as a text grows, word by word:

1. Words fill blocks whose lengths are powers of two. Each completed block gets a catcher, which keeps the hash of
   the block and compares it with the suffix of the same length that every appended word ends.
2. An equal suffix p words later is a square, or nearly one. Catchers of blocks of L words answer for the periods
   from 2L/3 to 4L/3: a run with such a period always covers a whole block and its copy one period later.
3. The words around a square are compared as far as they keep the period. Squares inside a run that is already
   known belong to it, so periods are taken in ascending order and a run is found once, with its smallest period.

All appended words advance a level's catchers in one array operation, over many texts at once, so a text of n words
takes about n log n steps.

Null and empty texts have no words and no runs. Texts of any length are taken whole, one at a time if they are long.
Repeated rows each get their own result, an empty table gives an empty one, and columns named like a result column are
replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, text_bytes
from goldleaf.llm.words import PLACES, Words, words_of

#: A run repeats its period at least so often, and has at least so many words.
REPEATS, SHORTEST = 4, 6


class Runs:
    """Runs found so far, by start, with the furthest end of all that start no later."""

    def __init__(self):
        self.found: list[tuple[int, int, int]] = []
        self.starts = self.ends = np.empty(0, np.int64)

    def add(self, found: list[tuple[int, int, int]]) -> None:
        if found:
            self.found = sorted(self.found + found)
            spans = np.array(self.found)
            self.starts, self.ends = spans[:, 0], np.maximum.accumulate(spans[:, 1])

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether one run holds everything from a start to its end."""
        place = np.searchsorted(self.starts, starts, side="right")
        return np.append(0, self.ends)[place] >= ends


def stretch(words: np.ndarray, low: int, high: int, at: int, period: int) -> tuple[int, int]:
    """The words around ``at``, between ``low`` and ``high``, that keep ``period``."""
    end, step = at, 16
    while end + period < high:
        n = min(step, high - period - end)
        apart = words[end : end + n] != words[end + period : end + period + n]
        if apart.any():
            end += int(apart.argmax())
            break
        end, step = end + n, 2 * step
    start, step = at, 16
    while start > low:
        n = min(step, start - low)
        apart = words[start - n : start] != words[start - n + period : start + period]
        if apart.any():
            start -= int(apart[::-1].argmax())
            break
        start, step = start - n, 2 * step
    return start, end + period


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, by start; text r has the words ``bounds[r]:bounds[r + 1]``."""
    runs, block, suffixes = Runs(), 2, words
    while True:
        first, last = -(-(2 * block - 1) // 3), -(-(4 * block - 1) // 3) - 1
        texts = np.flatnonzero(np.diff(bounds) >= max(REPEATS * first, SHORTEST))
        if not len(texts):
            return runs.found
        # Hash of the words from each place on, twice as many as before.
        half = block // 2
        suffixes = suffixes[: len(suffixes) - half] * PLACES[block.bit_length() % len(PLACES)] + suffixes[half:]
        blocks = (bounds[texts + 1] - bounds[texts]) // block
        text = np.repeat(texts, blocks)
        starts = bounds[text] + block * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        caught = []
        for part in np.array_split(np.arange(len(starts)), 1 + len(starts) * (last - first + 1) // (1 << 20)):
            places = starts[part][:, None] + np.arange(first, last + 1)
            inside = places + block <= bounds[text[part] + 1][:, None]
            same = inside & (suffixes[np.minimum(places, len(suffixes) - 1)] == suffixes[starts[part]][:, None])
            row, column = np.nonzero(same)
            at, period = part[row], first + column
            new = ~runs.cover(starts[at], starts[at] + block + period)
            caught.append(np.column_stack([period, at])[new])
        squares = np.concatenate(caught)
        squares = squares[np.argsort(squares[:, 0], kind="stable")]
        for period, at in zip(*_grouped(squares), strict=True):
            at = at[~runs.cover(starts[at], starts[at] + block + period)]
            found, place = [], 0
            while place < len(at):
                own = text[at[place]]
                start, end = stretch(words, bounds[own], bounds[own + 1], starts[at[place]], period)
                if end - start >= max(REPEATS * period, SHORTEST):
                    found.append((int(start), int(end), int(period)))
                # The stretch holds the squares up to here.
                place = max(place + 1, np.searchsorted(starts[at], end - block - period, side="right"))
            runs.add(found)
        block *= 2


def _grouped(squares: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    periods, first = np.unique(squares[:, 0], return_index=True)
    return periods.tolist(), np.split(squares[:, 1], first[1:]) if len(periods) else []


def collapsed(column: pa.Array, words: Words, kept: np.ndarray) -> list[bytes]:
    """The ``kept`` words of every text, joined by one space."""
    offsets, data = text_bytes(column)
    row = words.rows[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    # A word that another one follows is followed by white space, whose first byte becomes the space.
    ends = ends + np.append(row[1:] == row[:-1], False)[: len(ends)]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    out = data.copy()
    spaces = ends[:-1][row[1:] == row[:-1]] - 1
    out[spaces] = 32
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    lengths = np.concatenate([[0], np.cumsum(inside)])[offsets]
    packed = out[inside].tobytes()
    return [packed[a:b] for a, b in zip(lengths[:-1].tolist(), lengths[1:].tolist(), strict=True)]


def add_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    ``collapsed`` is the text with one period left of each run, and one space between words.
    """

    def describe(column: pa.Array) -> list:
        words = words_of(column, fold=False)
        found = np.array(find_runs(words.hashes, words.bounds), np.int64).reshape(-1, 3)
        dropped = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(dropped, found[:, 0] + found[:, 2], 1)
        np.subtract.at(dropped, found[:, 1], 1)
        text = np.searchsorted(words.bounds, found[:, 0], side="right") - 1
        order = np.lexsort((found[:, 2], found[:, 0]))
        found, text = found[order], text[order]
        parts = [found[:, 0] - words.bounds[text], found[:, 1] - found[:, 0], found[:, 2]]
        spans = pa.StructArray.from_arrays([pa.array(x) for x in parts], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32)), spans)
        texts = collapsed(column, words, np.cumsum(dropped[:-1]) == 0)
        return [runs, pa.array(texts, pa.binary()).cast(pa.string())]

    return add_columns(documents, "text", "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", describe)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smallest period. ``runs_sha256`` covers a line
    ``start,length,period`` for each run; ``exponent_milli`` is a run's length in thousandths of its period.
    """
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x["length"].alias("length"), -x["start"], -x["period"], x.alias("run"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = add_runs(documents.select("doc_id", "text")).withColumn("longest", longest["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
