"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle.

Split a fingerprint into ``m`` segments that form a ring. If two fingerprints differ in at most ``d``
bits, there is a starting segment from which every chain of ``k`` consecutive segments differs in at
most ``k * d / m`` bits (Qin and Xiao, 2018). With ``m = d + 1``, the chain's first segment matches
exactly and its second differs by at most one bit. These two conditions define the blocking key.
Longer chains then prune the candidate pairs before the full Hamming distance check.

Texts generated from one template share most of their bits, which skews the buckets. Spark re-keys
an oversized bucket on the bits that vary within it until it fits in a task. See ``arrays.hamming``
for the per-task search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starsift.functions import ColumnOrName
from starsift.llm.arrays.hamming import (
    compute_refinement_masks,
    generate_candidate_pairs,
)
from starsift.llm.arrays.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from starsift.llm.arrays.words import split_words
from starsift.llm.grouping import UnionFind, filter_by_keys, with_tiles
from starsift.llm.tasks import Batches, batched_arrow_column, map_batches, sanitize_text
from starsift.operators.components import connected_components, relabel
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import ScratchTable, stage

_HASH_SEED = 42
# A chain's second segment is split into this many parts, and each blocking key omits one of them.
_KEY_PARTS = 4
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class SimHash:
    """Finds near-duplicate documents whose fingerprints differ in at most ``max_distance`` bits.

    A fingerprint is the bitwise majority of the XXH64 hashes of all ``shingle_words``-word shingles
    in the ASCII-lowercased text. A shorter text is a single shingle, and a text that is null or has
    no words gets fingerprint zero. ``tile_rows`` limits how many fingerprints a task holds at once
    and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "Shingles need a word, and the distance must be from 0 to 15"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the 64-bit SimHash fingerprint as a bigint."""

        def fingerprint(texts: pa.Array) -> pa.Array:
            return pa.array(
                _bitwise_majority(_shingle_hashes(texts, self.shingle_words))
            )

        return batched_arrow_column(
            fingerprint, "bigint", sanitize_text(text), budget=1 << 20
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        The component id is the smallest ``doc_id`` in the connected component. Only ``doc_id`` and
        ``text`` are read. There is one output row per input row, so empty input gives empty output.
        Rows with a null id are linked as usual but never supply the component id.
        """
        component_id = coalesce("first.doc_id", "identity.doc_id").alias("component_id")
        return self._grouped(documents).select(
            "identity.doc_id", "fingerprint", component_id
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Null ids sort last, and ties are broken by the text hash.
        """
        duplicates = self._grouped(documents).filter(isnotnull("first"))
        is_canonical = col("identity") == col("first")
        drop_keys = duplicates.groupBy("identity", is_canonical.alias("wins")).count()
        drop_keys = stage(drop_keys.filter("NOT wins OR count > 1"))
        deduplicated = filter_by_keys(documents, _identity(), drop_keys, "anti")
        if drop_keys.filter("wins").isEmpty():
            return deduplicated
        canonical_copies = filter_by_keys(
            documents, _identity(), drop_keys.filter("wins"), "semi"
        )
        return deduplicated.union(canonical_copies.dropDuplicates(["doc_id", "text"]))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between distinct fingerprints.

        They form the same connected components as all pairs within ``max_distance`` would.
        """
        ring = _Ring(self.max_distance)
        bits = col("fingerprint")
        blocking_keys = [
            struct(
                lit(start).cast("byte").alias("start"),
                xxhash64(lit(i), bits.bitwiseAND(_to_signed_bigint(mask))).alias(
                    "bucket"
                ),
            )
            for i, (start, mask) in enumerate(ring.key_masks())
        ]
        bucketed = fingerprints.select("fingerprint", inline(array(*blocking_keys)))
        tiled = reduce(DataFrame.union, self._tiles(bucketed))

        def find_edges(batches: Batches) -> Batches:
            return map(ring.spanning_links, _align_batches_to_tiles(batches))

        partitioned = tiled.repartition("tile").sortWithinPartitions("tile")
        return map_batches(partitioned, find_edges, "a bigint, b bigint")

    def _tiles(self, bucketed: DataFrame) -> Iterator[DataFrame]:
        """Assign rows to bounded-size tiles so each matching pair in a bucket shares a ``tile``."""

        def select_tile_columns(df: DataFrame, tile: Column, side: Column) -> DataFrame:
            return df.select(
                tile.alias("tile"), "start", side.alias("side"), "fingerprint"
            )

        def compute_bucket_masks(batches: Batches) -> Batches:
            for batch in batches:
                bit_counts = batch["ones"].flatten().to_numpy().reshape(-1, 64)
                bit_frequencies = bit_counts / batch["size"].to_numpy()[:, None]
                masks, should_refine = compute_refinement_masks(
                    bit_frequencies, self.max_distance
                )
                mask_lists = pa.array(
                    list(masks.view(np.int64)),
                    pa.list_(pa.int64()),
                    mask=~should_refine,
                )
                yield pa.record_batch({"bucket": batch["bucket"], "masks": mask_lists})

        while True:
            bucket_sizes = bucketed.groupBy("bucket").count()
            hot_buckets = stage(
                bucket_sizes.filter(col("count") > self.tile_rows).select("bucket")
            )
            unskewed_rows = lookup_join(bucketed, hot_buckets, ["bucket"], "anti")
            yield select_tile_columns(unskewed_rows, col("bucket"), lit(0).cast("byte"))
            if hot_buckets.isEmpty():
                return

            skewed_rows = stage(lookup_join(bucketed, hot_buckets, ["bucket"], "semi"))
            bit_counts = array(
                *[F.sum(getbit("fingerprint", lit(bit))) for bit in range(64)]
            )
            stats = skewed_rows.groupBy("bucket").agg(
                count("*").alias("size"), bit_counts.alias("ones")
            )
            masks = stage(
                map_batches(
                    stats, compute_bucket_masks, "bucket bigint, masks array<bigint>"
                )
            )
            with_masks = lookup_join(skewed_rows, masks, ["bucket"])
            if not masks.filter(isnull("masks")).isEmpty():
                # So few bits vary in these buckets that a large fraction of all pairs match.
                tiled = with_tiles(
                    with_masks.filter(isnull("masks")), "fingerprint", self.tile_rows
                )
                yield select_tile_columns(
                    tiled, xxhash64("bucket", "tile"), col("side")
                )
            sub_bucket = xxhash64(
                "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
            )
            bucketed = with_masks.withColumn("mask", explode("masks")).select(
                "fingerprint", "start", sub_bucket.alias("bucket")
            )

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``identity``, ``fingerprint`` and its group's canonical identity.

        The canonical identity is in ``first``, which is null for single-row groups.
        """
        hashed = stage(
            documents.select(_identity(), self.fingerprint("text").alias("fingerprint"))
        )
        with ScratchTable(hashed.select("fingerprint").distinct()) as fingerprints:
            components = connected_components(self.links(fingerprints))
        grouped = relabel(
            hashed.withColumn("group", col("fingerprint")), "group", components
        )
        canonical = min_by("identity", struct(isnull("identity.doc_id"), "identity"))
        group_stats = grouped.groupBy("group").agg(
            canonical.alias("first"), count("*").alias("size")
        )
        return lookup_join(
            grouped, stage(group_stats.filter(col("size") > 1)), ["group"], "left"
        )


def _identity() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("content")).alias("identity")


def _shingle_hashes(texts: pa.Array, shingle_size: int) -> Ragged:
    words, offsets = split_words(pc.ascii_lower(texts))
    delimited = Ragged.of_bytes(words).appended(ord(" "))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    first_word = concat_ranges(offsets[:-1], n_shingles)
    end_word = np.minimum(first_word + shingle_size, np.repeat(offsets[1:], n_shingles))
    spans = zip(
        delimited.offsets[first_word].data, (delimited.offsets[end_word] - 1).data
    )
    data = delimited.values.tobytes()
    hashes = (xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans)
    return Ragged(
        np.fromiter(hashes, "<u8", len(first_word)), lengths_to_offsets(n_shingles)
    )


def _bitwise_majority(hashes: Ragged) -> np.ndarray:
    """Return the bits set in over half of each row's hashes, counted with per-byte histograms."""
    bin_offsets = 256 * hashes.row_of_values()
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _to_signed_bigint(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("bigint")


def _even_masks(low: int, high: int, n_parts: int) -> list[int]:
    """Return masks that split the bit range ``[low, high)`` into nearly equal contiguous parts."""
    bounds = [low + (high - low) * part // n_parts for part in range(n_parts + 1)]
    return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]


class _Ring:
    def __init__(self, max_distance: int):
        self._max_distance = max_distance
        self._segments = _even_masks(0, 64, max_distance + 1)

    def _chain(self, start: int, length: int) -> int:
        return sum((self._segments * 2)[start : start + length])

    def key_masks(self) -> Iterator[tuple[int, int]]:
        """Yield the starting segment and bit mask of each blocking key.

        Any two fingerprints with a viable chain agree on at least one mask.
        """
        for start, first_segment in enumerate(self._segments):
            second_segment = self._chain(start + 1, 1)
            high = second_segment.bit_length()
            for part in _even_masks(
                high - second_segment.bit_count(), high, _KEY_PARTS
            ):
                yield start, first_segment | (second_segment & ~part)

    def close_pairs(self, xor_bits: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains are all within their distance thresholds.

        Each chain length prunes the candidates for the next. The last chain covers the whole ring,
        so it is the full Hamming distance check.
        """
        candidates = np.arange(len(xor_bits))
        n_segments = len(self._segments)
        for length in range(2, n_segments + 1):
            masks = np.array(
                [self._chain(i, length) for i in range(n_segments)], np.uint64
            )
            distances = np.bitwise_count(
                xor_bits[candidates] & masks[start[candidates]]
            )
            candidates = candidates[
                distances <= length * self._max_distance // n_segments
            ]
        return candidates

    def spanning_links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        tile, start, side, fingerprint = (column.to_numpy() for column in tiles.columns)
        union_find = UnionFind(len(tile))
        bits = fingerprint.view(np.uint64)
        rows = np.arange(len(tile))
        for left, right, with_hubs in generate_candidate_pairs(
            bits, rows, tile, self._max_distance
        ):
            xor_bits = bits[left] ^ bits[right]
            if with_hubs:
                matches = np.bitwise_count(xor_bits) <= self._max_distance
            else:
                candidates = np.flatnonzero(side[left] * side[right] <= 0)
                matches = candidates[
                    self.close_pairs(xor_bits[candidates], start[left[candidates]])
                ]
            union_find.link(left[matches], right[matches])
        non_root = fingerprint[union_find.roots()] != fingerprint
        return pa.record_batch(
            {"a": fingerprint[non_root], "b": fingerprint[union_find.roots()][non_root]}
        )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Regroup batches sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(
            np.flatnonzero(run_starts(rows["tile"].to_numpy())).max(initial=0)
        )
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending
