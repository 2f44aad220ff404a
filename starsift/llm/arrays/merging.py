"""Vectorized byte-pair encoding (BPE) merges over batches of symbol sequences."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd

from starsift.llm.arrays.ragged import (
    Ragged,
    interleave,
    lengths_to_offsets,
    concat_ranges,
)

# Lockstep merging takes one pass per merge, so its cost is quadratic in the sequence length.
MAX_LOCKSTEP_LENGTH = 256

_POSITION_BITS = 32


class MergeTable:
    """BPE merge rules ``(left, right, merged, rank)`` over symbols in ``[0, n_symbols)``.

    In each sequence, the lowest-ranked adjacent pair is replaced by its merged symbol until no
    rule applies. Ties go to the leftmost pair.
    """

    def __init__(self, rules: Iterable[tuple[int, int, int, int]], n_symbols: int):
        left, right, merged, rank = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._n_symbols = n_symbols
        self._pairs = pd.Index(left * n_symbols + right)
        self._merged = merged.astype(np.int32)
        # Pairs without a rule map to index -1, a sentinel that ranks after every real rule.
        self._priority = np.append(rank, rank.max(initial=0) + 1) << _POSITION_BITS
        self._in_some_rule = np.zeros(n_symbols, bool)
        self._in_some_rule[np.append(left, right)] = True

    def merge(self, sequences: Ragged) -> Ragged:
        """Apply the merge rules to each sequence and return the resulting symbols."""
        # Merges never cross a symbol that appears in no rule, so split there. This keeps runs
        # short for most writing systems.
        unmergeable = np.flatnonzero(~self._in_some_rule[sequences.values])
        is_boundary = np.zeros(len(sequences.values) + 1, bool)
        is_boundary[
            np.concatenate([sequences.offsets, unmergeable, unmergeable + 1])
        ] = True
        runs = Ragged(sequences.values.astype(np.int32), np.flatnonzero(is_boundary))

        short = runs.lengths <= MAX_LOCKSTEP_LENGTH
        by_lockstep = self._merge_in_lockstep(runs.take(np.flatnonzero(short)))
        by_heap = [
            self._merge_by_heap(run.tolist())
            for run in runs.take(np.flatnonzero(~short))
        ]
        merged = interleave(short, by_lockstep, Ragged.of_lists(by_heap, np.int32))
        return merged.joined(np.searchsorted(runs.offsets, sequences.offsets))

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self._n_symbols + right)

    def _merge_in_lockstep(self, runs: Ragged) -> Ragged:
        """Merge the best pair of every active run in each pass, writing out runs as they finish."""
        output = np.full(len(runs.values), -1, np.int32)
        symbols = runs.values.copy()
        lengths = runs.lengths
        offsets = runs.offsets[:-1]
        # rules[i] is the index of the rule that merges symbols i and i + 1.
        rules = self._rules_for(symbols, np.roll(symbols, -1)).astype(np.int32)
        rules[runs.offsets[1:] - 1] = -1
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(
                self._priority[rules] | np.arange(len(rules)), starts
            )
            active = best < self._priority[-1]
            keep_mask = np.repeat(active, lengths)
            output[concat_ranges(offsets[~active], lengths[~active])] = symbols[
                ~keep_mask
            ]

            pos = best[active] & ((1 << _POSITION_BITS) - 1)
            symbols[pos] = self._merged[rules[pos]]
            rules[pos], keep_mask[pos + 1] = -1, False
            symbols = symbols[keep_mask]
            rules = rules[keep_mask]

            rel_pos = pos - starts[active]
            lengths = lengths[active] - 1
            offsets = offsets[active]
            pos = lengths_to_offsets(lengths)[:-1] + rel_pos
            changed = np.append(pos[rel_pos > 0] - 1, pos[rel_pos < lengths - 1])
            rules[changed] = self._rules_for(symbols[changed], symbols[changed + 1])
        return Ragged(output, runs.offsets).keep(output >= 0)

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(),
                zip(self._priority.tolist(), self._merged.tolist()),
            )
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long run in O(n log n) time, with the same result as lockstep merging."""
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def get_rule(pos: int) -> tuple[int, int] | None:
            if pos < 0 or symbols[pos] < 0 or next_pos[pos] == end:
                return None
            return self._by_pair.get(
                symbols[pos] * self._n_symbols + symbols[next_pos[pos]]
            )

        def push_candidate(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, (rule[0], pos, rule))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, rule = heapq.heappop(heap)
            if get_rule(pos) is rule:
                removed = next_pos[pos]
                symbols[pos], symbols[removed] = rule[1], -1
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]
