"""Succinct integer sequences with vectorized queries.

Small batches read only the bits they need. Batches that would touch most of the data use a full
scan instead, which gives the same results and uses memory proportional to the batch size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starsift.llm.arrays.ragged import lengths_to_offsets

# Row b lists the positions of the set bits in byte b, least significant first.
_SET_BITS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, axis=1, kind="stable"
)
_WORDS_PER_BLOCK = 4
_BISECTIONS_PER_STEP = 2
# A full scan is worthwhile if it reads at most this many values or bits per query.
_SCAN_LIMIT_PER_QUERY = 32


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed unsigned integers of ``width`` bits each (at most 56)."""

    data: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the low ``width`` bits of every value."""
        packed = cls(np.zeros((len(values) + 7) // 8 * width + 8, np.uint8), width)
        # Every eighth value starts at the same bit offset within a byte.
        for lane in range(min(8, len(values)) if width else 0):
            byte, bit = divmod(lane * width, 8)
            windows = packed._windows[byte::width][: len(values[lane::8])]
            windows |= (values[lane::8].astype(windows.dtype) & packed.mask) << bit
        return packed

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1

    @cached_property
    def _windows(self) -> np.ndarray:
        """Overlapping machine words, one per byte offset. Every value fits within one of them."""
        size = next(size for size in (1, 2, 4, 8) if 8 * size >= self.width + 7)
        return np.ndarray(len(self.data) - size + 1, f"<u{size}", self.data, strides=1)

    @property
    def _capacity(self) -> int:
        """The number of readable positions, including one past the last value."""
        return (len(self.data) - 8) * 8 // self.width + 1

    @cached_property
    def _swept(self) -> np.ndarray:
        return self.between(0, self._capacity)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        if self.width and self._capacity <= _SCAN_LIMIT_PER_QUERY * len(places):
            return self._swept.take(places).astype(np.int64)
        bit_offsets = places * self.width
        return (
            self._windows[bit_offsets >> 3].astype(np.int64) >> (bit_offsets & 7)
        ) & self.mask

    def between(self, start: int, stop: int) -> np.ndarray:
        """Unpack the range ``[start, stop)``, which is cheaper than looking up each index."""
        values = np.zeros(stop - start, self._windows.dtype)
        for lane in range(8 if self.width else 0):
            byte, bit = divmod((start + lane) * self.width, 8)
            values[lane::8] = (
                self._windows[byte :: self.width][: len(values[lane::8])] >> bit
            )
        return values & self.mask


@dataclass(frozen=True)
class BitVector:
    """A bit vector with a two-level rank directory, which adds 25% space overhead."""

    words: np.ndarray
    ones_before_block: np.ndarray
    ones_within_block: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        blocks = np.zeros(
            (len(bits) // (64 * _WORDS_PER_BLOCK) + 1, _WORDS_PER_BLOCK), "<u8"
        )
        packed = np.packbits(bits, bitorder="little")
        blocks.ravel().view(np.uint8)[: len(packed)] = packed
        ranks = lengths_to_offsets(np.bitwise_count(blocks.ravel()))[:-1].reshape(
            blocks.shape
        )
        relative_ranks = (ranks - ranks[:, :1]).astype(np.uint8)
        return cls(blocks.ravel(), ranks[:, 0].astype("<u4"), relative_ranks.ravel())

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        packed = self.words.view(np.uint8)[places >> 3]
        return ((packed >> (places & 7).astype(np.uint8)) & 1).view(bool)

    def between(self, start: int, stop: int) -> np.ndarray:
        packed = self.words.view(np.uint8)[start >> 3 : (stop >> 3) + 1]
        return np.unpackbits(packed, bitorder="little")[start & 7 :][
            : stop - start
        ].view(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = places >> 6
        lower_bits = self.words[word_idx] & ~(np.int64(-1) << (places & 63)).view(
            np.uint64
        )
        block_ranks = self.ones_before_block[word_idx // _WORDS_PER_BLOCK].astype(
            np.int64
        )
        return (
            block_ranks
            + self.ones_within_block[word_idx]
            + np.bitwise_count(lower_bits)
        )

    @cached_property
    def _before_word(self) -> dict[int, np.ndarray]:
        block_ranks = np.repeat(
            self.ones_before_block.astype(np.int64), _WORDS_PER_BLOCK
        )
        word_ranks = block_ranks + self.ones_within_block
        return {0: 64 * np.arange(len(word_ranks)) - word_ranks, 1: word_ranks}

    def _sweep_for(self, ranks: np.ndarray, bit: int) -> np.ndarray | None:
        """Return all positions of ``bit``, or None if ``ranks`` is too small to justify a scan."""
        n_bits = 64 * len(self.words)
        if n_bits > _SCAN_LIMIT_PER_QUERY * len(ranks):
            return None
        return np.flatnonzero(self.between(0, n_bits) == bool(bit))

    def select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        if (all_positions := self._sweep_for(ranks, bit)) is not None:
            return all_positions.take(ranks)
        word_ranks = self._before_word[bit]
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = self.words[word_idx] if bit else ~self.words[word_idx]
        to_skip = (ranks - word_ranks[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in np.uint32, np.uint16, np.uint8:
            lower_count = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (to_skip >= lower_count).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            to_skip -= lower_count * in_upper_half
            bit_offsets += shift
            bits = (bits >> shift).astype(half_dtype)
        return (
            (word_idx << 6)
            + bit_offsets
            + _SET_BITS.take((bits.astype(np.intp) << 3) + to_skip)
        )

    def select_two(self, ranks: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``select`` for ``ranks`` and ``ranks + 1``, which usually fall in the same word."""
        if (all_positions := self._sweep_for(ranks, bit)) is not None:
            return all_positions.take(ranks), all_positions[1:].take(ranks)
        positions = self.select(ranks, bit)
        words = self.words[positions >> 6] if bit else ~self.words[positions >> 6]
        higher_bits = words >> (positions & 63).view(np.uint64) >> 1
        next_positions = positions + np.bitwise_count(higher_bits ^ (higher_bits - 1))
        in_later_word = np.flatnonzero(higher_bits == 0)
        next_positions[in_later_word] = self.select(ranks[in_later_word] + 1, bit)
        return positions, next_positions


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits identify a bucket, and buckets are
    unary-coded: a zero starts each bucket, followed by a one for each value in it.
    """

    low: PackedInts
    high: BitVector
    buckets: int
    length: int

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values[-1]) if len(values) else 0
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        # The last bucket is an empty sentinel for targets beyond the maximum value.
        n_buckets = (max_value >> width) + 2
        high = np.zeros(len(values) + n_buckets + 1, bool)
        high[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(
            PackedInts.of(values, width), BitVector.of(high), n_buckets, len(values)
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._value(self.high.select(places, 1), places)

    def with_next(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at indices ``places`` and ``places + 1``."""
        high_positions, next_high_positions = self.high.select_two(places, 1)
        return self._value(high_positions, places), self._value(
            next_high_positions, places + 1
        )

    def _value(self, high_positions: np.ndarray, places: np.ndarray) -> np.ndarray:
        return ((high_positions - places - 1) << self.low.width) | self.low[places]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self.low.width, self.buckets - 1)
        target_low = targets & self.low.mask
        bucket_start, bucket_end = self.high.select_two(bucket, 0)
        first = bucket_start - bucket
        stop = bucket_end - bucket - 1
        # Binary search the buckets that hold multiple values until each has one candidate left.
        active = np.flatnonzero(stop - first > 1)
        start = first[active]
        size = (stop - first)[active]
        low = target_low[active]
        while len(active):
            for _ in range(_BISECTIONS_PER_STEP):
                half = size >> 1
                start += half * (self.low[start + half - 1] < low)
                size -= half
            first[active] = start
            pending = np.flatnonzero(size > 1)
            active = active[pending]
            start = start[pending]
            size = size[pending]
            low = low[pending]
        candidate, exists = self.low[first], first < stop
        return first + (exists & (candidate < target_low)), exists & (
            candidate == target_low
        )


@dataclass(frozen=True)
class DirectCodes:
    """Directly addressable codes for 32-bit integers (Brisaboa, Ladra and Navarro, 2013).

    Values are split into chunks, least significant first, and level ``k`` holds the ``k``-th chunk
    of every value that has one. A continuation bitmap marks the values with more chunks, and the
    rank of a value's bit is the index of its next chunk. Small values therefore take few bits, and
    random access needs no block decoding.
    """

    levels: list[PackedInts]
    goes_on: list[BitVector]

    @classmethod
    def of(cls, values: np.ndarray) -> DirectCodes:
        *inner_widths, last_width = _best_widths(values)
        levels, continuation_bitmaps = [], []
        for width in inner_widths:
            levels.append(PackedInts.of(values, width))
            has_more = values >= 1 << width
            continuation_bitmaps.append(BitVector.of(has_more))
            values = values.compress(has_more) >> width
        return cls([*levels, PackedInts.of(values, last_width)], continuation_bitmaps)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        values = self.levels[0][places]
        shift = self.levels[0].width
        active = np.arange(len(places))
        for bitmap, level in zip(self.goes_on, self.levels[1:]):
            has_more = bitmap[places]
            active = active[has_more]
            places = bitmap.rank(places[has_more])
            values[active] |= level[places] << shift
            shift += level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the range ``[start, stop)`` using only two rank queries per level."""
        values = self.levels[0].between(start, stop).astype("<u4")
        if self.goes_on:
            bitmap = self.goes_on[0]
            next_levels = DirectCodes(self.levels[1:], self.goes_on[1:])
            high = next_levels.between(*bitmap.rank(np.array([start, stop])).tolist())
            values[np.flatnonzero(bitmap.between(start, stop))] |= (
                high << self.levels[0].width
            )
        return values


def _best_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, counting 1.25 bits per bitmap entry."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *[np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)],
    ]
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for bit in reversed(range(n_bits)):
        best[bit] = min(
            (
                counts[bit] * (end - bit + 1.25 * (end < n_bits)) + size,
                [end - bit, *widths],
            )
            for end, (size, widths) in best.items()
        )
    return best[0][1]
