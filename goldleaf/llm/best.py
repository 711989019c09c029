"""The best few candidates of many places, such as the nearest vectors of each query."""

from __future__ import annotations

import numpy as np


class Best:
    """The ``k`` highest scores of each place, equal ones by the smaller id; an id counts once, with its highest score.

    ``least`` is the score that a new candidate must reach. New candidates are gathered and sorted in together.
    """

    def __init__(self, places: int, k: int):
        self.k, self._rows, self._new, self._waiting = k, np.empty((0, 3), np.int64), [], 0
        self.least = np.full(places, -np.inf)

    def add(self, place: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(place):
            self._new.append(np.column_stack([place, ids, scores]))
            self._waiting += len(place)
            if 4 * self._waiting >= len(self._rows):
                self._settle()

    def _settle(self) -> None:
        rows = np.concatenate([self._rows, *self._new])
        self._new, self._waiting = [], 0
        rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))]
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self._rows = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 2])

    @property
    def rows(self) -> np.ndarray:
        """Place, id and score, by place and falling score."""
        if self._new:
            self._settle()
        return self._rows
