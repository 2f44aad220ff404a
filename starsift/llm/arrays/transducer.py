"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where it is common to all words using that arc. The remaining
output is then largely independent of a word's prefix, so words share suffixes as well as prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from starsift.llm.arrays.ragged import Ragged
from starsift.llm.arrays.succinct import BitVector

# End-of-word arc label. This byte never occurs in valid UTF-8.
_END = 0xFF

_Entry = tuple[bytes, tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer with its arcs stored in a bit vector.

    Bit ``256 * state + byte`` of ``arcs`` is set if that arc exists, and its rank is the arc id.
    """

    start: int
    longest_word: int
    arcs: BitVector
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, words: Mapping[bytes, tuple[int, ...]]) -> Transducer:
        """Build the states bottom-up, deduplicating states with identical arcs."""
        registry: dict[tuple, int] = {(): 0}

        def add_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                arc_entries = list(group)
                prefix = _common_prefix([ids for _, ids in arc_entries])
                target = (
                    0
                    if label == _END
                    else add_state(arc_entries, depth + 1, len(prefix))
                )
                arcs.append((label, prefix[n_emitted:], target))
            return registry.setdefault(tuple(arcs), len(registry))

        start = add_state(
            sorted((word + bytes([_END]), ids) for word, ids in words.items()), 0, 0
        )
        present = np.zeros(256 * len(registry), bool)
        present[
            [256 * state + arc[0] for arcs, state in registry.items() for arc in arcs]
        ] = True
        targets = np.array(
            [target for arcs in registry for _, _, target in arcs], "<u4"
        )
        # The trailing empty output is a sentinel that belongs to no arc.
        outputs = Ragged.of_lists(
            [*[ids for arcs in registry for _, ids, _ in arcs], ()], "<u4"
        )
        return cls(
            start,
            max(map(len, words), default=0),
            BitVector.of(present),
            targets,
            outputs,
        )

    def transduce(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the accepted words and the output ids for each accepted word."""
        terminated = words.appended(_END)
        arc_taken = np.full(len(terminated.values), len(self.targets))
        accepted = np.zeros(len(words), bool)
        active = np.flatnonzero(words.lengths <= self.longest_word)
        pos = terminated.offsets[active]
        states = np.full(len(active), self.start)
        while len(active):
            labels = terminated.values[pos]
            arc_bits = 256 * states + labels
            has_arc = self.arcs[arc_bits]
            active = active[has_arc]
            pos = pos[has_arc]
            arcs = self.arcs.rank(arc_bits[has_arc])
            arc_taken[pos] = arcs
            has_more = labels[has_arc] != _END
            accepted[active[~has_more]] = True
            active, pos = active[has_more], pos[has_more] + 1
            states = self.targets[arcs[has_more]].astype(np.int64)
        paths = Ragged(arc_taken, terminated.offsets).take(np.flatnonzero(accepted))
        return accepted, self.outputs.take(paths.values).joined(paths.offsets)


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    first, last = min(sequences), max(sequences)
    if first == last:
        return first
    return first[
        : next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
    ]
