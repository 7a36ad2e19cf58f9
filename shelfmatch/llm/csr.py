"""Compressed sparse row (CSR) count matrices, used for per-batch incidence matrices."""

from typing import NamedTuple

import numpy as np

from shelfmatch.llm.batches import sizes_to_offsets, concat_ranges


class Csr(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``starts[i]:starts[i + 1]`` of ``columns`` (ascending) and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> "Csr":
        """Build a matrix whose row ``i`` has ones in columns ``offsets[i]:offsets[i + 1]``."""
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int64),
            int(offsets[-1]),
        )

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> "Csr":
        """Build a matrix from coordinate (COO) entries in any order, summing duplicates."""
        flat_indices = rows * width + columns
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices)
            flat_indices = flat_indices[order]
            rows = rows[order]
            columns = columns[order]
            values = values[order]
        group_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1) != 0)
        if len(group_starts) < len(flat_indices):
            rows = rows[group_starts]
            columns = columns[group_starts]
            values = np.add.reduceat(values, group_starts)
        return cls(
            sizes_to_offsets(np.bincount(rows, minlength=height)),
            columns,
            values,
            width,
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> "Csr":
        return Csr.of_entries(
            self.columns, self.rows(), self.values, self.width, self.height
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (ACM TOMS, 1978): each output row is a weighted sum of rows of ``other``.

        Vectorized across all rows. Only the non-zero terms are computed.
        """
        term_counts = np.diff(other.starts)[self.columns]
        term_indices = concat_ranges(other.starts[self.columns], term_counts)
        rows = np.repeat(self.rows(), term_counts)
        weights = np.repeat(self.values, term_counts)
        return Csr.of_entries(
            rows,
            other.columns[term_indices],
            weights * other.values[term_indices],
            self.height,
            other.width,
        )
