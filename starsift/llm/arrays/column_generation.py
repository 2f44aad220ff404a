"""Column generation for cutting stock over a histogram of lengths (Gilmore and Gomory, 1961).

A pattern is a set of items that fit into one sequence. The LP relaxation allows fractional pattern
counts and meets the demand for every length with the fewest sequences. There are too many patterns
to enumerate, so they are generated as needed: the simplex dual values price each length, and a
knapsack subproblem finds the patterns with negative reduced cost.
Time and memory depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays.ragged import Ragged, lengths_to_offsets

# Absolute optimality gap: stop within this many sequences of the lower bound.
CLOSE_ENOUGH = 0.25
# Also stop if the relative improvement over PATIENCE pricing rounds is below MIN_PROGRESS.
PATIENCE, MIN_PROGRESS = 20, 2e-5

# Dual values oscillate, so prices are smoothed towards the best so far (Wentges, 1997). Each weight
# is tried if the previous one finds no improving column; the last one proves that none exists.
_DUAL_SMOOTHING_WEIGHTS = (0.95, 0.5, 0.0)
# Column gains (in sequences) and pivot elements below these tolerances are numerical noise.
_MIN_GAIN = 1e-7
_MIN_PIVOT = 1e-6
# Number of basis inverse updates to buffer before applying them in one matrix product.
_MAX_PENDING_UPDATES = 96


class Relaxation(NamedTuple):
    """LP solution: ``patterns`` as length indices, their fractional ``uses``, and a lower bound."""

    patterns: list[np.ndarray]
    uses: np.ndarray
    lower_bound: float


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return the number of sequences per pattern of lengths, covering ``histogram`` exactly.

    Pattern counts are rounded down, then rounded up where the fill-weighted fractional part is at
    least 0.5 and enough items remain. The residual problem is solved the same way.
    """
    plan: Counter[tuple[int, ...]] = Counter()
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[length] for length in lengths], np.int64)
    while demand.any():
        lengths, demand = lengths[demand > 0], demand[demand > 0]
        patterns, uses, _ = solve_relaxation(lengths, demand, capacity)
        floor_uses = np.floor(uses + _MIN_PIVOT).astype(np.int64)
        fill_ratios = (
            np.array([lengths[pattern].sum() for pattern in patterns]) / capacity
        )
        rounding_order = np.argsort((floor_uses - uses) * fill_ratios, kind="stable")
        rounded_up = rounding_order[
            : max(np.count_nonzero((uses - floor_uses) * fill_ratios >= 0.5), 1)
        ]
        for row, target_uses in [
            *enumerate(floor_uses),
            *[(row, 1) for row in rounded_up],
        ]:
            items, copies = np.unique(patterns[row], return_counts=True)
            if repeats := int(min(target_uses, (demand[items] // copies).min())):
                demand[items] -= copies * repeats
                plan[tuple(np.repeat(lengths[items], copies)[::-1].tolist())] += repeats
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Relaxation:
    """Solve the LP relaxation for ascending ``lengths``, stopping when it converges or stalls."""
    simplex = _Simplex(_build_initial_columns(lengths, demand, capacity), demand)
    # Dual-feasible prices (no pattern's value exceeds 1) give a lower bound (Farley, 1990).
    best_prices = lengths / capacity
    attempt, objectives = 0, [np.inf] * PATIENCE
    while attempt < len(_DUAL_SMOOTHING_WEIGHTS):
        objectives.append(simplex.uses.sum())
        improvement = objectives[-1 - PATIENCE] - objectives[-1]
        has_stalled = improvement < max(MIN_PROGRESS * objectives[-1], CLOSE_ENOUGH / 2)
        if has_stalled or objectives[-1] - best_prices @ demand <= CLOSE_ENOUGH:
            break
        weight = _DUAL_SMOOTHING_WEIGHTS[attempt]
        prices = weight * best_prices + (1 - weight) * simplex.duals
        columns, max_value = solve_pricing_problem(lengths, prices, demand, capacity)
        if prices @ demand / max_value > best_prices @ demand:
            best_prices = prices / max_value
        attempt = 0 if simplex.improve(columns) else attempt + 1
    return Relaxation(simplex.patterns, simplex.uses, float(best_prices @ demand))


def solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[Ragged, float]:
    """Return high-value candidate patterns, with the optimal one last, and the optimal value.

    All patterns come from one bounded knapsack table, which holds the optimum for every capacity.
    Each length is split into bundles of 1, 2, 4, ... copies, which can sum to any count up to its
    demand. Each length seeds two patterns: one filled from all lengths, and one from only those
    no longer than itself.
    """
    bundles = [(0, 0)]
    for item in np.flatnonzero(prices > 0).tolist():
        max_copies = int(min(demand[item], capacity // lengths[item]))
        bundles += [
            (item, min(2**bit, max_copies + 1 - 2**bit))
            for bit in range(max_copies.bit_length())
        ]
    # backpointers[b, c] is the last bundle in the optimum for capacity c and bundles up to b, or 0.
    best_value = np.zeros(capacity + 1)
    backpointers = np.zeros(
        (len(bundles), capacity + 1), np.min_scalar_type(len(bundles))
    )
    for bundle_idx, (item, copies) in enumerate(bundles[1:], start=1):
        size = copies * int(lengths[item])
        with_bundle = best_value[:-size] + copies * prices[item]
        backpointers[bundle_idx] = backpointers[bundle_idx - 1]
        backpointers[bundle_idx, size:][with_bundle > best_value[size:]] = bundle_idx
        np.maximum(best_value[size:], with_bundle, out=best_value[size:])

    bundle_items, bundle_copies = np.array(bundles).T
    all_items = np.arange(len(lengths))
    row = np.arange(2 * len(all_items) + 1)
    free_space = capacity - np.r_[lengths, lengths, 0]
    last_allowed = np.r_[
        np.searchsorted(bundle_items, all_items, side="right") - 1,
        [-1] * (len(all_items) + 1),
    ]
    rows = [row[:-1]]
    items = [all_items, all_items]
    bundle = backpointers[last_allowed, free_space]
    while bundle.any():
        row = row[bundle > 0]
        free_space = free_space[bundle > 0]
        bundle = bundle[bundle > 0]
        rows.append(np.repeat(row, bundle_copies[bundle]))
        items.append(np.repeat(bundle_items[bundle], bundle_copies[bundle]))
        free_space = free_space - bundle_copies[bundle] * lengths[bundle_items[bundle]]
        bundle = backpointers[bundle - 1, free_space]
    row, item = np.concatenate(rows), np.concatenate(items)
    patterns = Ragged(
        item[np.lexsort((item, row))], lengths_to_offsets(np.bincount(row))
    )
    return _clip_to_demand(patterns, demand), best_value[capacity]


def _build_initial_columns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[int, np.ndarray]:
    """Build greedy longest-first patterns, each keyed by the item whose demand it exhausts."""
    remaining = demand.astype(float)
    available = np.arange(len(lengths))
    patterns = {}
    while len(available):
        pattern = []
        free_space = capacity
        candidate_lengths = lengths[available]
        while n_fitting := np.searchsorted(candidate_lengths, free_space, side="right"):
            item = available[n_fitting - 1]
            candidate_lengths = candidate_lengths[: n_fitting - 1]
            copies = min(free_space // lengths[item], demand[item])
            pattern = pattern + [item] * copies
            free_space = free_space - copies * lengths[item]
        items, copies = np.unique(pattern, return_counts=True)
        uses = remaining[items] / copies
        remaining[items] -= uses.min() * copies
        patterns[items[uses.argmin()]] = np.array(pattern)
        available = available[available != items[uses.argmin()]]
    return patterns


def _clip_to_demand(patterns: Ragged, demand: np.ndarray) -> Ragged:
    """Drop copies that exceed an item's demand from sorted patterns, so that each is feasible."""
    keys = patterns.row_of_values() * len(demand) + patterns.values
    copy_idx = np.arange(len(keys)) - np.searchsorted(keys, keys)
    return patterns.keep(copy_idx < demand[patterns.values])


class _Simplex:
    """Revised simplex state: one basic pattern per length, the primal ``uses`` and ``duals``."""

    def __init__(self, initial_columns: dict[int, np.ndarray], demand: np.ndarray):
        self.patterns = [initial_columns[item] for item in range(len(demand))]
        # The transposed basis inverse is _inverse - _rows.T @ _columns.
        self._inverse = np.zeros((len(demand), len(demand)))
        self._rows, self._columns = np.zeros((2, _MAX_PENDING_UPDATES, len(demand)))
        self._held = 0
        # No initial column uses an item that an earlier one exhausted, so the basis is triangular
        # and can be inverted by back substitution.
        for item, pattern in reversed(initial_columns.items()):
            row = -self._inverse[pattern].sum(axis=0)
            row[item] = 1
            self._inverse[item] = row / np.count_nonzero(pattern == item)
        self.uses, self.duals = np.maximum(
            demand @ self._inverse, 0
        ), self._inverse.sum(axis=1)

    def improve(self, columns: Ragged) -> bool:
        """Pivot improving ``columns`` into the basis, best first, and return whether any entered."""
        unused = np.ones(len(columns), bool)
        while True:
            gains = (
                np.add.reduceat(self.duals[columns.values], columns.offsets[:-1])
                * unused
                - 1
            )
            entering = gains.argmax()
            if gains[entering] <= _MIN_GAIN:
                return not unused.all()
            self._pivot(
                columns.values[slice(*columns.offsets[entering : entering + 2])],
                gains[entering],
            )
            unused[entering] = False

    def _pivot(self, pattern: np.ndarray, gain: float) -> None:
        rows = self._rows[: self._held]
        columns = self._columns[: self._held]
        direction = (
            self._inverse[pattern].sum(axis=0) - rows[:, pattern].sum(axis=1) @ columns
        )
        # Ratio test: among near ties, prefer the largest pivot for numerical stability.
        candidates = np.flatnonzero(direction > _MIN_PIVOT)
        leaving = candidates[
            ((self.uses[candidates] + _MIN_PIVOT) / direction[candidates]).argmin()
        ]
        pivot = direction[leaving]
        row = (self._inverse[:, leaving] - columns[:, leaving] @ rows) / pivot

        direction[leaving] -= 1
        self.uses = np.maximum(self.uses - self.uses[leaving] / pivot * direction, 0)
        self.duals = self.duals - gain * row
        self.patterns[leaving] = pattern.copy()
        self._rows[self._held], self._columns[self._held] = row, direction
        self._held = (self._held + 1) % _MAX_PENDING_UPDATES
        if not self._held:
            self._inverse -= self._rows.T @ self._columns
