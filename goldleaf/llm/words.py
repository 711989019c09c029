"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A text column's bytes are classified by a 256-entry table, runs of word bytes
are found, and every word gets a polynomial hash of its bytes. UTF-8 makes this
exact for word rules that only name ASCII characters: all bytes of other
characters are above 0x7F.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from goldleaf.llm.tables import text_bytes

_BYTES = np.arange(256)
#: A-Z to a-z.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words are what stands between white space.
SPACED = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Words are runs of letters (all characters beyond ASCII count as letters).
LETTERS = (LOWER >= 97) & (LOWER <= 122) | (_BYTES >= 128)
#: Words are runs of letters and digits.
ALPHANUMERIC = LETTERS | (_BYTES >= 48) & (_BYTES <= 57)

_random = np.random.default_rng(20)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CODES = _EXACT[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that make a sequence's hash depend on the order of its words.
PLACES = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """``hashes``, ``starts`` and ``ends`` (byte positions) per word; row r has words ``bounds[r]:bounds[r + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit bijection that spreads every input bit over the whole value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(column: pa.Array, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """The words of every text of ``column``, A-Z lower-cased unless ``fold`` is off; ``kind`` tells which bytes belong to words."""
    offsets, data = text_bytes(column)
    inside = kind[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = False
    after[(filled - 1)[1:]] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds, starts, ends)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat((_CODES if fold else _EXACT)[data[inside]] * powers[within], first)
    return Words(mixed(hashes), bounds, starts, ends)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words; a row with fewer words, but not none, gives its whole sequence."""
    hashes, counts, rows = words.hashes, words.counts, words.rows
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for place in range(length):
        total += hashes[place : place + n] * PLACES[place]
    whole = rows[:n] == rows[length - 1 : length - 1 + n]
    short = np.flatnonzero((counts > 0) & (counts < length))
    few = [(hashes[words.bounds[row] : words.bounds[row + 1]] * PLACES[: counts[row]]).sum() for row in short.tolist()]
    found = np.concatenate([total[whole], np.array(few, np.uint64)])
    return np.concatenate([rows[:n][whole], short]), mixed(found)
