"""Ragged arrays (variable-length rows in one flat array) and sort-based grouping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit integers and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the low bits, since sort is several times faster than argsort.
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices of non-negative integer keys."""
    if (max_key := int(keys.max(initial=0))) < 4 * len(keys):
        present = np.zeros(max_key + 1, bool)
        present[keys] = True
        return np.flatnonzero(present), (np.cumsum(present) - 1)[keys]
    sorted_keys, order = sort_with_order(keys)
    is_start = run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return sorted_keys[is_start], inverse


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> Ragged:
        offsets = lengths_to_offsets([len(row) for row in rows])
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """View an Arrow string or binary array as numeric rows. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: Sequence[Ragged]) -> Ragged:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean ``mask``."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate rows ``[group_offsets[i], group_offsets[i + 1])`` into row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def appended(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_binary(self) -> pa.Array:
        """Return a zero-copy Arrow binary array with one value per row."""
        parts = self.offsets * self.values.itemsize, np.ascontiguousarray(self.values)
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def interleave(use_first: np.ndarray, first: Ragged, second: Ragged) -> Ragged:
    """Take the next row from ``first`` where ``use_first`` is true, otherwise from ``second``."""
    first_counts = np.cumsum(use_first)
    second_indices = np.arange(len(use_first)) - first_counts
    indices = np.where(use_first, first_counts - 1, len(first) + second_indices)
    return Ragged.stack([first, second]).take(indices)


def to_varints(values: np.ndarray) -> Ragged:
    """Encode each 64-bit integer as LEB128: seven data bits and a continuation bit per byte."""
    remaining = values.view(np.uint64)
    lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        lengths += remaining >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (remaining.astype(np.uint8) & 127) | (
            has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return Ragged(data, offsets)


def from_varints(data: Ragged) -> Ragged:
    """Decode each row of LEB128 bytes into 64-bit integers."""
    padded = np.concatenate([np.zeros(1, np.uint8), data.values, np.zeros(4, np.uint8)])
    bounds = np.flatnonzero(padded[:-4] < 128)
    # Build a four-byte window at each offset. NumPy gathers much faster from an aligned copy.
    windows = np.ndarray(len(data.values) + 1, "<u4", padded, 1, strides=1).copy()
    return Ragged(
        _read_varints(windows, bounds[:-1]), np.searchsorted(bounds, data.offsets)
    )


def _read_varints(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode varints four bytes at a time, masking off trailing bytes. Most need only one read."""
    word = windows.take(starts)
    stop_bits = ~word & 0x80808080
    word &= stop_bits ^ (stop_bits - 1)
    word = (word & 0x007F007F) | ((word & 0x7F007F00) >> 1)
    values = ((word & 0x3FFF) | (word >> 16 << 14)).astype(np.int64)
    if len(incomplete := np.flatnonzero(stop_bits == 0)):
        values[incomplete] |= _read_varints(windows, starts[incomplete] + 4) << 28
    return values
