"""Sparse matrices in compressed rows (CSR) on numpy arrays, with row-by-row products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Terms of a product that are expanded at once; a longer row is taken alone.
TERMS = 1 << 22


@dataclass
class Csr:
    """Row ``i`` holds ``columns`` and ``values`` from ``begins[i]`` to ``begins[i + 1]``."""

    begins: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def rows(self, picked: np.ndarray) -> Csr:
        """The matrix of the picked rows, in that order and as often as picked."""
        sizes = self.begins[picked + 1] - self.begins[picked]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(begins[-1]) + np.repeat(self.begins[picked] - begins[:-1], sizes)
        return Csr(begins, self.columns[at], None if self.values is None else self.values[at])

    def below(self, other: Csr) -> Csr:
        """The rows of ``other`` and, below them, those of this matrix."""
        return Csr(np.concatenate([other.begins, self.begins[1:] + other.begins[-1]]),
                   np.concatenate([other.columns, self.columns]),
                   None if self.values is None else np.concatenate([other.values, self.values]))

    def __matmul__(self, other: Csr) -> Csr:
        """Gustavson's product: row i sums the rows of ``other`` that row i of this matrix names."""
        terms = np.concatenate([[0], np.cumsum(other.begins[self.columns + 1]
                                               - other.begins[self.columns])])[self.begins]
        parts, first = [], 0
        while first < len(self.begins) - 1:
            last = int(np.searchsorted(terms, terms[first] + TERMS, side="right")) - 1
            last = max(last, first + 1)
            part = slice(self.begins[first], self.begins[last])
            named = other.rows(self.columns[part])
            values = np.repeat(self.values[part], np.diff(named.begins)) * named.values
            row_of = np.repeat(np.arange(last - first), np.diff(terms[first:last + 1]))
            parts.append(summed(row_of, named.columns, values, last - first))
            first = last
        if not parts:
            return Csr(np.zeros(1, np.int64), other.columns[:0], other.values[:0])
        return Csr(np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.begins) for p in parts]))]),
                   np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]))


def summed(row_of: np.ndarray, columns: np.ndarray, values: np.ndarray, rows: int) -> Csr:
    """A matrix of ``rows`` rows from its terms (rows ascending); equal places are added up."""
    width = int(columns.max()) + 1 if len(columns) else 1
    places = row_of * width + columns
    if np.any(places[1:] <= places[:-1]):
        order = np.argsort(places, kind="stable")
        places, values = places[order], values[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    if len(first) < len(places):
        places, values = places[first], np.add.reduceat(values, first)
    begins = np.searchsorted(places, np.arange(rows + 1) * width)
    return Csr(begins, places % width, values)
