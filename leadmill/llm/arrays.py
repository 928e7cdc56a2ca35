"""Ragged arrays backed by flat NumPy buffers, so tasks can vectorize operations on bytes and words."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**19
MAX_SLICE_ROWS = 2**9


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and ``offsets[0]`` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Self:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """View the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.ends, positions, side="right")

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return self.ranges(0, self.lengths).values

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def only(self, positions: np.ndarray) -> Self:
        """Filter each row to the values at ``positions``, which must be in ascending order."""
        return type(self)(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def take(self, row_indices: np.ndarray) -> Self:
        return gather_spans(
            self.values, self.starts[row_indices], self.lengths[row_indices]
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Rows are summed independently, so rounding errors do not carry over."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.starts[non_empty])
        totals = np.zeros(len(self), non_empty_sums.dtype)
        totals[non_empty] = non_empty_sums
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Return the spans of ``values`` with the given starts and lengths. Spans may overlap."""
    positions = RaggedArray.ranges(starts, lengths)
    return positions.holding(values[positions.values])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order, and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``MAX_SLICE_ROWS`` rows and ``max_bytes`` bytes.

    A text larger than ``max_bytes`` gets its own slice. Slicing limits memory use, since intermediate
    arrays are many times the size of the text.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start, byte_offset = 0, 0
    while start < len(end_offsets):
        stop = int(np.searchsorted(end_offsets, byte_offset + max_bytes, side="right"))
        stop = min(max(stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]
