"""Sparse integer matrices in compressed rows, with a row-by-row product."""

from __future__ import annotations

import numpy as np


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The total of each of the consecutive parts of ``values``; 0 for a part without any."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return running[ends] - running[ends - lengths]


class Rows:
    """A matrix held by rows: row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> None:
        self.starts, self.columns, self.values, self.width = starts, columns, values, width

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Rows:
        """From entries in any order; those at one place add up."""
        place = rows.astype(np.int64) * width + columns
        if len(place) and (np.diff(place) < 0).any():
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        values = np.add.reduceat(values, first) if len(first) else values
        place = place[first]
        return cls(np.searchsorted(place, np.arange(height + 1, dtype=np.int64) * width), place % width, values, width)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row_numbers, self.values, self.width, len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The matrix product: each row sums the rows of ``other`` that its entries name (Gustavson)."""
        lengths = other.lengths[self.columns]
        taken = spans(other.starts[self.columns], lengths)
        return Rows.of(np.repeat(self.row_numbers, lengths), other.columns[taken],
                       np.repeat(self.values, lengths) * other.values[taken], len(self.starts) - 1, other.width)
