"""Near-duplicate vector detection using locality-sensitive hashing (LSH) with collision counting.

Similar unit vectors have similar projections on a random Gaussian direction. A window is centred
on each vector in every sorted projection, and a pair is verified only if it collides in enough
windows (Huang et al., 2015). The collision count is binomial, so the cutoff that achieves a target
recall for pairs at the similarity threshold can be computed exactly.

Unrelated vectors also collide often, so counting over a whole table would take quadratic time.
Collisions are therefore counted within the cells of a random-hyperplane hash table, using enough
tables for similar pairs to share a cell with the target probability. Spark partitions vectors into
coarse, task-sized cells, which needs few tables and so limits replication in the shuffle. Each task
then subdivides its cell, at a granularity chosen from its own vectors.

Dense groups of near-duplicates (``crowd``) would still be compared pairwise, so they are detected in
a bounded sample. By the triangle inequality, all vectors within half the threshold angle of a
group's centroid are linked, so links within a group are counted without enumerating the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from starsift.llm.arrays.projections import (
    HyperplaneLSH,
    ProjectionWindows,
    as_matrix,
    unit_vectors_by_dimension,
    project_on_principal_axis,
)
from starsift.llm.arrays.ragged import run_starts
from starsift.llm.grouping import UnionFind, with_tiles
from starsift.llm.tasks import SHUFFLE_CLEANUP_CONF
from starsift.operators.components import connected_components, relabel
from starsift.operators.scaling import lookup_join
from starsift.session import defaulting_to
from starsift.sources.scratch import ScratchTable, stage
from starsift.sources.workers import ship_library

# Block sizes chosen so that the collision counters fit in the CPU cache.
_QUERIES_PER_BLOCK, _PARTNERS_PER_BLOCK = 64, 1024
# Maximum sample sizes for detecting dense groups and tuning LSH. Both steps only affect
# performance: an undetected group is searched like any other vectors.
_SAMPLE, _SAMPLE_IN_TASK = 2048, 256
_MIN_DENSE_GROUP_HITS = 4
# Approximate cap on the total vector components in a tile, regardless of dimensionality.
_TILE_COMPONENTS = 1 << 22
# Safety margin for geometric shortcuts, so that rounding never decides whether a pair matches.
_MARGIN = 1e-9


@dataclass(frozen=True)
class LSHDeduplicator:
    """Links vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability at
    least ``recall`` at any table size, and closer pairs with higher probability. ``window`` is the
    half-width of a query window in units of the threshold distance. ``tile_rows`` limits the vectors
    a task holds at once, and ``cell_rows`` is the cell size below which splitting is not worthwhile.
    Spark processes hash tables in batches of ``cuttings_at_once`` to limit space usage.
    """

    threshold: float = 0.9
    recall: float = 0.995
    projections: int = 40
    window: float = 1.8
    cell_rows: int = 512
    tile_rows: int = 50_000
    cuttings_at_once: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1"
            )

    @property
    def _miss(self) -> float:
        """False negative budget for each stage: coarse LSH, fine LSH and collision counting."""
        return (1 - self.recall) / 3

    def min_collisions(self) -> int:
        """Return the highest cutoff within the false negative budget for pairs at the threshold."""
        p = math.erf(self.window / math.sqrt(2))
        trials = self.projections
        pmf = [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        ]
        return sum(cdf <= self._miss for cdf in accumulate(pmf))

    def cuttings(self, cosines: np.ndarray, load: float, level: int) -> HyperplaneLSH:
        """Return ``HyperplaneLSH.cheapest`` for the Spark shuffle (``level`` 1) or a task (2)."""
        return HyperplaneLSH.cheapest(
            cosines, load, self.threshold, self._miss, (self.seed, level)
        )

    def deduplicate(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

        Reads only ``vec_id`` and ``embedding``. Each input row gives one output row, so empty input
        gives empty output and duplicate rows link to each other. A component is labelled with its
        smallest id, and rows with that id are kept; the label is null only if all its ids are null.
        Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
        Vectors of different dimensions are never linked to each other.
        """
        vector = when(_is_valid_vector(col("embedding")), col("embedding"))
        hashes = [F.hex(xxhash64(lit(salt), vector)) for salt in range(2)]
        digest = when(vector.isNotNull(), concat_ws("-", *hashes))
        hashed = embeddings.select(
            "vec_id", vector.alias("vector"), digest.alias("digest")
        )

        # Collapse exact duplicates into one node with a row count before searching.
        distinct = (
            hashed.filter(isnotnull("digest"))
            .groupBy("digest")
            .agg(
                first("vector").alias("vector"),
                count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
        )
        with ScratchTable(
            distinct.withColumn("node", monotonically_increasing_id())
        ) as nodes:
            linked = stage(_summarize_components(nodes, self._links(nodes)))

        component_id = coalesce("component_id", "vec_id")
        return lookup_join(
            hashed.select("vec_id", "digest"), linked, ["digest"], "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return rows of a linked ``node``, a partial count of its ``links`` and a ``root``."""
        spark = nodes.sparkSession
        n_nodes = max(nodes.count(), 1)
        ship_library(spark)
        sample_df = nodes.filter(pmod(xxhash64("digest"), lit(n_nodes)) < _SAMPLE)
        sample = (
            sample_df.orderBy("digest")
            .limit(_SAMPLE)
            .toArrow()["vector"]
            .combine_chunks()
        )
        samples = [vectors for _, vectors in unit_vectors_by_dimension(sample)]
        max_dimensions = max((vectors.shape[1] for vectors in samples), default=1)
        tile_rows = min(self.tile_rows, _TILE_COMPONENTS // max_dimensions + 2)

        min_size = max(
            min(self.cell_rows, tile_rows) / 2 * len(sample) / n_nodes,
            _MIN_DENSE_GROUP_HITS,
        )
        centroids = [
            c for vectors in samples for c in self._crowd_centres(vectors, min_size)
        ]
        cosines = [
            _cross_group_cosines(vectors, self._crowd_of(vectors, centroids))
            for vectors in samples
        ]
        lsh = self.cuttings(
            np.concatenate([[], *cosines]), 2 * n_nodes / tile_rows, level=1
        )

        link_dfs = (
            [stage(_get_dense_group_links(self._place(nodes, centroids, lsh)))]
            if centroids
            else []
        )
        with defaulting_to(spark, SHUFFLE_CLEANUP_CONF):
            for start in range(0, lsh.count, self.cuttings_at_once):
                table_ids = range(lsh.count)[start : start + self.cuttings_at_once]
                assigned = self._place(nodes, centroids, lsh, table_ids)
                link_dfs.append(
                    stage(self._search(assigned, lsh, table_ids, tile_rows))
                )
        return reduce(DataFrame.union, link_dfs)

    def _crowd_centres(
        self, unit_vectors: np.ndarray, min_size: float
    ) -> Iterator[np.ndarray]:
        """Yield the unit centroid of each near-duplicate group of at least ``min_size`` vectors."""
        is_match = unit_vectors @ unit_vectors.T >= self.threshold
        while (
            members := is_match[is_match.sum(axis=1).argmax()].copy()
        ).sum() >= min_size:
            total = unit_vectors[members].sum(axis=0)
            yield total / np.linalg.norm(total)
            is_match[:, members] = False

    def _crowd_of(
        self, unit_vectors: np.ndarray, centroids: list[np.ndarray]
    ) -> np.ndarray:
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _MARGIN
        group_ids = np.full(len(unit_vectors), -1)
        for group_id, centroid in enumerate(centroids):
            if len(centroid) == unit_vectors.shape[1]:
                group_ids[(unit_vectors @ centroid >= min_cosine) & (group_ids < 0)] = (
                    group_id
                )
        return group_ids

    def _place(
        self,
        nodes: DataFrame,
        centroids: list[np.ndarray],
        lsh: HyperplaneLSH,
        table_ids=range(0),
    ) -> DataFrame:
        """Add each node's ``cells`` in the given hash tables and nullable dense group ``crowd``."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            cells = np.empty((len(vectors), len(table_ids)), np.int64)
            group_ids = np.full(len(vectors), -1)
            for rows, unit_vectors in unit_vectors_by_dimension(vectors):
                cells[rows] = lsh.cells(unit_vectors, table_ids).T
                group_ids[rows] = self._crowd_of(unit_vectors, centroids)
            cell_lists = pa.ListArray.from_arrays(
                len(table_ids) * np.arange(len(cells) + 1), cells.ravel()
            )
            columns = cell_lists, pa.array(group_ids, pa.int32(), mask=group_ids < 0)
            return pa.StructArray.from_arrays(columns, ["cells", "crowd"])

        assign_udf = arrow_udf(assign_cells, "struct<cells:array<bigint>,crowd:int>")
        return nodes.withColumn("place", assign_udf("vector")).select(
            *nodes.columns, "place.*"
        )

    def _search(
        self, assigned: DataFrame, lsh: HyperplaneLSH, table_ids: range, tile_rows: int
    ) -> DataFrame:
        bucketed = assigned.select(
            "*", posexplode("cells").alias("turn", "cell")
        ).select(
            "node",
            "copies",
            "vector",
            "crowd",
            (col("turn") + table_ids.start).alias("cutting"),
            xxhash64(size("vector"), "turn", "cell").alias("bucket"),
        )

        def link_tile(tile: pa.Table) -> pa.Table:
            return self._link_tile(
                tile.sort_by("node").combine_chunks().to_batches()[0], lsh
            )

        tiled = with_tiles(bucketed, "node", tile_rows, col("crowd"))
        schema = "node bigint, links bigint, root bigint"
        return tiled.groupBy("bucket", "tile").applyInArrow(link_tile, schema)

    def _link_tile(self, tile: pa.RecordBatch, coarse_lsh: HyperplaneLSH) -> pa.Table:
        ((_, unit_vectors),) = unit_vectors_by_dimension(tile["vector"])
        sample_rows = slice(None, None, len(tile) // _SAMPLE_IN_TASK + 1)
        projection = project_on_principal_axis(unit_vectors, unit_vectors[sample_rows])
        group_ids = tile["crowd"].fill_null(-1).to_numpy()
        order = np.lexsort((projection, group_ids, tile["side"].to_numpy()))
        tile, unit_vectors, projection, group_ids = (
            tile.take(order),
            unit_vectors[order],
            projection[order],
            group_ids[order],
        )
        node, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        vectors = as_matrix(tile["vector"])
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)

        cosines = _cross_group_cosines(
            unit_vectors[sample_rows], group_ids[sample_rows]
        )
        fine_lsh = self.cuttings(cosines, len(tile) / self.cell_rows, level=2)
        cells = fine_lsh.cells(unit_vectors, range(fine_lsh.count))
        # Count each pair once: in its dense group, or else in the first cell it shares.
        counted_labels = (
            [np.where(group_ids < 0, ~node, group_ids)] if group_ids.max() >= 0 else []
        )
        counted_labels += list(
            coarse_lsh.cells(unit_vectors, range(tile["cutting"][0].as_py()))
        )

        radius = math.sqrt(2 - 2 * self.threshold) + _MARGIN
        min_collisions = self.min_collisions()
        windows = ProjectionWindows(
            unit_vectors, self.projections, self.window * radius, (self.seed, 0)
        )
        union_find = UnionFind(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for table_id, left, right in _generate_candidate_blocks(
            cells, side, group_ids, projection / radius
        ):
            is_candidate = (windows.collisions(left, right) >= min_collisions) & (
                left[:, None] < right
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            is_match = is_candidate[rows][:, columns]
            norms = np.sqrt(sq_norms[left, None] * sq_norms[right])
            is_match &= vectors[left] @ vectors[right].T / norms >= self.threshold
            if not is_match.any():
                continue
            for labels in *counted_labels, *cells[:table_id]:
                is_match &= labels[left, None] != labels[right]
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            i, j = np.nonzero(
                is_match & (union_find.roots()[left, None] != union_find.roots()[right])
            )
            union_find.link(left[i], right[j])
        links = pa.table(
            {"node": node, "links": link_counts, "root": node[union_find.roots()]}
        )
        return links.filter(link_counts > 0)


def _cross_group_cosines(unit_vectors: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return pairwise cosines, using -1 within a dense group as those pairs are never compared."""
    cosines = np.where(
        (group_ids[:, None] == group_ids) & (group_ids >= 0),
        -1,
        unit_vectors @ unit_vectors.T,
    )
    return cosines[np.triu_indices(len(unit_vectors), 1)]


def _generate_candidate_blocks(
    cells: np.ndarray, side: np.ndarray, group_ids: np.ndarray, projection: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield blocks of queries and subsequent rows covering each cell's pairs, per hash table.

    Rows more than 1 apart in the principal-axis ``projection`` cannot match, so they can be pruned.
    """
    for table_id, cell in enumerate(cells):
        order = np.argsort(cell, kind="stable")
        for rows in np.split(order, np.flatnonzero(run_starts(cell[order]))[1:]):
            first_candidate, n_queries = np.searchsorted(side[rows], [0, 1])
            for query_start in range(0, n_queries, _QUERIES_PER_BLOCK):
                queries = rows[:n_queries][
                    query_start : query_start + _QUERIES_PER_BLOCK
                ]
                candidates = rows[max(query_start + 1, first_candidate) :]
                low = projection[queries].min() - 1
                high = projection[queries].max() + 1
                candidates = candidates[
                    (projection[candidates] >= low) & (projection[candidates] <= high)
                ]
                if group_ids[queries[0]] == group_ids[queries[-1]] >= 0:
                    candidates = candidates[
                        group_ids[candidates] != group_ids[queries[0]]
                    ]
                for start in range(0, len(candidates), _PARTNERS_PER_BLOCK):
                    yield table_id, queries, candidates[
                        start : start + _PARTNERS_PER_BLOCK
                    ]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _get_dense_group_links(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", "copies", "crowd").dropna()
    group_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    # Safe to broadcast: there are fewer dense groups than sampled vectors.
    return members.join(broadcast(group_stats), "crowd").select(
        "node", link_count, "root"
    )


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``digest`` with at least one link."""
    components = connected_components(
        links.select(col("node").alias("a"), links.root.alias("b"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_stats = nodes.join(link_counts, "node", "left").select(
        "digest", "node", "first_id", n_links.alias("n_links")
    )
    linked = stage(relabel(node_stats.filter(col("n_links") > 0), "node", components))
    component_ids = stage(
        linked.groupBy("node").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(linked, component_ids, ["node"]).select(
        "digest", "n_links", "component_id"
    )
