"""Link near-duplicate fingerprints in large buckets without an all-pairs comparison.

If many bits vary within a bucket, they are partitioned into ``max_distance + 1`` bands. Two
fingerprints within that Hamming distance match on at least one band, so each band is a finer key.

If few bits vary, each fingerprint differs from the bucket's bitwise majority in only a few
positions. Two near duplicates become equal after clearing at most ``max_distance`` of these
differences in total. Both are then also within range of the hub: the fingerprint that reaches the
same value by clearing the fewest. Each fingerprint therefore only needs comparing with a few hubs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.arrays.ragged import lengths_to_offsets, run_starts
from starsift.llm.arrays.words import mix64

# Buckets with up to this many fingerprints use an all-pairs comparison.
_SMALL_BUCKET_SIZE = 32
# Split a bucket only if at most this fraction of its pairs is expected to remain.
_MAX_REMAINING_FRACTION = 0.8
# Use hubs only if the average number per fingerprint is within this limit.
_MAX_HUBS = 100


class CandidatePairs(NamedTuple):
    """Row pairs to compare. Pairs ``with_hubs`` represent other pairs, regardless of their key."""

    left: np.ndarray
    right: np.ndarray
    with_hubs: bool


def compute_refinement_masks(
    bit_frequencies: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's band masks and whether splitting on them prunes enough pairs.

    ``bit_frequencies`` is the fraction of ones per bucket and bit. Bits are assigned to bands in
    snake order, highest variance first, to keep the bands balanced.
    """
    match_prob = bit_frequencies**2 + (1 - bit_frequencies) ** 2
    n_bands = max_distance + 1
    cycle_pos = match_prob.argsort(axis=1, kind="stable").argsort(axis=1) % (
        2 * n_bands
    )
    in_band = (
        np.minimum(cycle_pos, 2 * n_bands - 1 - cycle_pos)[:, None]
        == np.arange(n_bands)[:, None]
    )
    remaining_fraction = (
        np.where(in_band, match_prob[:, None], 1).prod(axis=2).sum(axis=1)
    )
    return _pack_bits(in_band), remaining_fraction <= _MAX_REMAINING_FRACTION


def generate_candidate_pairs(
    fingerprints: np.ndarray,
    rows: np.ndarray,
    bucket_keys: np.ndarray,
    max_distance: int,
) -> Iterator[CandidatePairs]:
    """Yield candidate pairs of ``rows`` within each bucket. ``bucket_keys`` must be sorted.

    Candidates within ``max_distance`` give the same connected components as comparing all pairs
    in each bucket.
    """
    sizes = np.diff(np.flatnonzero(run_starts(bucket_keys)), append=len(rows))

    def select_members(bucket_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_mask = np.repeat(np.isin(np.arange(len(sizes)), bucket_indices), sizes)
        return rows[row_mask], mix64(bucket_keys[row_mask])

    use_all_pairs = np.ones(len(sizes), bool)
    large_buckets = np.flatnonzero(sizes > _SMALL_BUCKET_SIZE)
    if len(large_buckets):
        member_bits = fingerprints[select_members(large_buckets)[0]]
        starts = lengths_to_offsets(sizes[large_buckets])[:-1]
        unpacked = np.unpackbits(
            member_bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        bit_frequencies = (
            np.add.reduceat(unpacked, starts, dtype=np.int32)
            / sizes[large_buckets, None]
        )
        diff_bits = member_bits ^ np.repeat(
            _pack_bits(bit_frequencies > 0.5), sizes[large_buckets]
        )
        n_variants = np.array(
            [sum(math.comb(n, k) for k in range(max_distance + 1)) for n in range(65)]
        )
        n_hubs = (
            np.add.reduceat(
                n_variants[np.bitwise_count(diff_bits)], starts, dtype=float
            )
            / sizes[large_buckets]
        )

        use_hubs = n_hubs <= np.minimum(sizes[large_buckets] / 2, _MAX_HUBS)
        if use_hubs.any():
            selected_rows, keys = select_members(large_buckets[use_hubs])
            left, right = _find_hubs(
                diff_bits[np.repeat(use_hubs, sizes[large_buckets])], keys, max_distance
            )
            yield CandidatePairs(
                selected_rows[left], selected_rows[right], with_hubs=True
            )

        masks, should_split = compute_refinement_masks(bit_frequencies, max_distance)
        selected_rows, keys = select_members(
            split_buckets := large_buckets[should_split & ~use_hubs]
        )
        for mask in masks[should_split & ~use_hubs].T:
            refined_keys = keys ^ (
                fingerprints[selected_rows] & np.repeat(mask, sizes[split_buckets])
            )
            order = np.argsort(refined_keys)
            yield from generate_candidate_pairs(
                fingerprints, selected_rows[order], refined_keys[order], max_distance
            )
        use_all_pairs[large_buckets[should_split | use_hubs]] = False

    # Pair each remaining row with the rows at offsets 1, 2, 3, ... in the same bucket.
    left = np.flatnonzero(np.repeat(use_all_pairs, sizes))
    for offset in count(1):
        left = left[left + offset < len(rows)]
        left = left[bucket_keys[left] == bucket_keys[left + offset]]
        if not len(left):
            return
        yield CandidatePairs(rows[left], rows[left + offset], with_hubs=False)


def _find_hubs(
    diff_bits: np.ndarray, keys: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, hub) pairs for each variant with up to ``max_distance`` differing bits cleared.

    A variant's hub is the first row to produce it. Self-pairs are excluded.
    """
    levels = [(np.arange(len(diff_bits)), keys ^ diff_bits, diff_bits)]
    for _ in range(max_distance):
        (row, variant, remaining_bits), expansions = levels[-1], []
        while len(row) or not expansions:
            row = row[remaining_bits > 0]
            variant = variant[remaining_bits > 0]
            remaining_bits = remaining_bits[remaining_bits > 0]
            lowest_bit = remaining_bits & -remaining_bits
            remaining_bits = remaining_bits ^ lowest_bit
            expansions.append((row, variant ^ lowest_bit, remaining_bits))
        levels.append(tuple(map(np.concatenate, zip(*expansions))))

    row, variant, _ = map(np.concatenate, zip(*levels))
    # Arrow's dictionary encoding assigns indices in order of first appearance.
    variant_id = pa.array(mix64(variant)).dictionary_encode().indices.to_numpy()
    hub = row[run_starts(np.maximum.accumulate(variant_id))][variant_id]
    return row[row != hub], hub[row != hub]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")[..., 0]
