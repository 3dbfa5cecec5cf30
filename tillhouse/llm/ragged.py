"""Ragged arrays: variable-length numeric rows in one flat array, for vectorised numpy work."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint64
    ) -> "Ragged":
        """Deserialise a column written by ``to_binary`` as a view of the Arrow buffer."""
        rows = column.cast(pa.large_binary())
        if isinstance(rows, pa.ChunkedArray):
            rows = rows.chunk(0) if rows.num_chunks == 1 else rows.combine_chunks()
        if not len(rows):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = rows.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset
        )
        values = np.frombuffer(
            memoryview(data_buffer).toreadonly()[offsets[0] : offsets[-1]], dtype
        )
        return cls(values, (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def to_binary(self) -> pa.Array:
        """Serialise each row to binary, which Spark transfers much faster than a numeric array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given values."""
        return Ragged(values, self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def heads(self, max_sizes: np.ndarray | int) -> "Ragged":
        """Truncate each row to at most ``max_sizes`` values."""
        sizes = np.minimum(self.sizes, max_sizes)
        return Ragged(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def without_runs(self) -> "Ragged":
        """Remove consecutive duplicates within each row."""
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] != self.values[:-1]
        mask[self.bounds] = True
        return self.where(mask[:-1])

    def as_sets(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return self.holding(values).without_runs()

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning zero for empty rows."""
        is_nonempty = self.sizes > 0
        result = np.zeros(len(self), self.values.dtype)
        result[is_nonempty] = ufunc.reduceat(self.values, self.bounds[:-1][is_nonempty])
        return result
