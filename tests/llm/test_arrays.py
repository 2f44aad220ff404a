"""Test the compact data structures against their plain list equivalents."""

from __future__ import annotations

import random
from bisect import bisect_left
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.arrays import merging
from starsift.llm.arrays.files import map_arrays, write_arrays
from starsift.llm.arrays.ragged import Ragged, distinct, from_varints, to_varints
from starsift.llm.arrays.succinct import BitVector, DirectCodes, EliasFano, PackedInts
from starsift.llm.arrays.transducer import Transducer
from starsift.llm.arrays.words import hash_strings, hash_words, split_words
from tests.llm.brute_force import words_of
from tests.llm.corpus import generate_fuzz_texts

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)


def integer_lists(max_bits: int) -> st.SearchStrategy[list[int]]:
    return st.lists(
        st.integers(0, max_bits).flatmap(lambda bits: st.integers(0, 2**bits - 1))
    )


def to_lists(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in ragged]


@pytest.mark.parametrize("width", range(57))
def test_packed_ints_round_trip(width):
    values = np.random.default_rng(width).integers(0, 2**width, 37)
    packed = PackedInts.of(values, width)
    assert packed[np.arange(37)].tolist() == values.tolist()
    assert packed.between(5, 37).tolist() == values[5:].tolist()


@pytest.mark.parametrize(
    ("size", "density"), [(0, 0), (256, 1), (3000, 0.01), (3000, 0.5)]
)
def test_rank_and_select(size, density):
    bits = np.random.default_rng(0).random(size) < density
    vector = BitVector.of(bits)
    assert vector.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in 0, 1:
        indices = np.flatnonzero(bits == bit)
        assert vector.select(np.arange(len(indices)), bit).tolist() == indices.tolist()
        assert (
            vector.select_two(np.arange(len(indices) - 1), bit)[1].tolist()
            == indices[1:].tolist()
        )


@deterministic_settings
@given(integer_lists(62), integer_lists(62))
def test_elias_fano_access_and_successor(values, extra_targets):
    values, targets = sorted(values), values + extra_targets
    sequence = EliasFano.of(np.array(values, np.int64))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


@pytest.mark.parametrize("width", range(57))
def test_packed_ints_sparse_random_access(width):
    values = np.random.default_rng(width).integers(0, 2**width, 5003)
    indices = np.array([*range(9), 2500, *range(4994, 5003)])
    assert PackedInts.of(values, width)[indices].tolist() == values[indices].tolist()


@pytest.mark.parametrize("batch", [7, 20_000])
def test_elias_fano_lookups_in_small_and_large_batches(batch):
    rng = np.random.default_rng(0)
    # Cover dense buckets, duplicate values and large gaps.
    values = np.cumsum(rng.zipf(1.3, 20_001).clip(0, 10**7) - 1)
    sequence = EliasFano.of(values)
    for _ in range(1000 // batch + 1):
        indices = rng.integers(0, 20_000, batch)
        current_values, next_values = sequence.with_next(indices)
        assert (
            sequence[indices].tolist()
            == current_values.tolist()
            == values[indices].tolist()
        )
        assert next_values.tolist() == values[indices + 1].tolist()
        targets = np.append(
            values[indices] + indices % 2, rng.integers(0, 2 * values[-1], batch)
        )
        positions, is_match = sequence.successor(targets)
        assert positions.tolist() == np.searchsorted(values, targets).tolist()
        assert (
            is_match.tolist()
            == (positions < np.searchsorted(values, targets, "right")).tolist()
        )


def test_elias_fano_is_compact():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(0, 200, 50_000))
    )
    assert 8 * (sequence.low.data.nbytes + sequence.high.words.nbytes) < 9 * 50_000


@deterministic_settings
@given(integer_lists(32), st.randoms())
def test_direct_codes_random_access_and_range_reads(values, rng):
    codes = DirectCodes.of(np.array(values, "<u4"))
    indices = rng.sample(range(len(values)), len(values))
    assert codes[np.array(indices, np.int64)].tolist() == [
        values[index] for index in indices
    ]
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert codes.between(start, stop).tolist() == values[start:stop]


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(values):
    assert to_lists(from_varints(to_varints(np.array(values, np.int64)))) == [
        [v] for v in values
    ]


@deterministic_settings
@given(integer_lists(63))
def test_distinct_returns_unique_values_and_inverse_indices(values):
    uniques, inverse = distinct(np.array(values * 2, np.int64))
    assert (
        uniques.tolist() == sorted(set(values))
        and uniques[inverse].tolist() == values * 2
    )


def test_words_are_split_on_ascii_whitespace_and_hashed_by_content():
    texts = ["", *generate_fuzz_texts(2000), "a\0 a a\0\0 " + "long" * 99]
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    assert [words[a:b].to_pylist() for a, b in zip(offsets, offsets[1:])] == [
        *map(words_of, texts)
    ]
    pairs = set(zip(words.to_pylist(), hash_strings(words).tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_hash_words_matches_split_then_hash(kind):
    varied_lengths = " ".join("x" * length for length in range(1, 40))
    many_words = "\x0b".join(map(str, range(40_000)))
    texts = [
        "",
        " ",
        None,
        "\x08\t\r\x0e",
        varied_lengths,
        many_words,
        *generate_fuzz_texts(500),
        "end",
    ]
    expected = [
        hash_strings(pa.array(words_of(text or ""), kind)).tolist() for text in texts
    ]
    assert to_lists(hash_words(pa.array(["skipped", *texts], kind)[1:])) == expected
    assert to_lists(hash_words(pa.array([], kind))) == []


def test_map_arrays_is_zero_copy_and_rejects_truncated_files(tmp_path: Path):
    values = np.random.default_rng(0).zipf(1.3, 1000).clip(0, 60_000).astype("<u4")
    (folder := tmp_path / "with space").mkdir()
    write_arrays(DirectCodes.of(values), f"file:{folder}/ids.dac")
    codes = map_arrays(DirectCodes, f"{folder}/ids.dac")
    assert len(codes.levels) > 1 and not codes.levels[0].data.flags.owndata
    assert codes.between(0, 1000).tolist() == values.tolist()

    # Write a deliberately truncated copy of the file.
    (folder / "cut.dac").write_bytes((folder / "ids.dac").read_bytes()[:-3])
    with pytest.raises(ValueError, match="not a complete"):
        map_arrays(DirectCodes, f"{folder}/cut.dac")


@deterministic_settings
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abé", max_size=7)),
)
def test_transducer_matches_lexicon_lookup(lexicon, extra_words):
    transducer = Transducer.compile(
        {word.encode(): tuple(ids) for word, ids in lexicon.items()}
    )
    inputs = [*extra_words, *lexicon]
    accepted, outputs = transducer.transduce(
        Ragged.of_bytes(pa.array(inputs, pa.string()))
    )
    assert accepted.tolist() == [word in lexicon for word in inputs]
    assert to_lists(outputs) == [lexicon[word] for word in inputs if word in lexicon]


def test_transducer_shares_suffixes():
    stems = [b"walk", b"talk", b"balk"]
    suffixes = [b"ed", b"ing"]
    transducer = Transducer.compile(
        {
            stem + suffix: (i, 10 + k)
            for i, stem in enumerate(stems)
            for k, suffix in enumerate(suffixes)
        }
    )
    assert (
        len(transducer.targets) == len("wtb") + len("alk") + len("ed") + len("ing") + 1
    )


@pytest.mark.parametrize("lockstep_length", [0, 9, 256])
@pytest.mark.parametrize("seed", range(4))
def test_lockstep_and_heap_merges_match_naive_bpe(monkeypatch, lockstep_length, seed):
    monkeypatch.setattr(merging, "MAX_LOCKSTEP_LENGTH", lockstep_length)
    rng = random.Random(seed)
    randrange = rng.randrange
    rules = {
        (randrange(6), randrange(6)): (randrange(6), randrange(4)) for _ in range(14)
    }

    def naive_merge(symbols: list[int]) -> list[int]:
        pairs = list(zip(symbols, symbols[1:]))
        candidates = [
            (rules[pair][1], index) for index, pair in enumerate(pairs) if pair in rules
        ]
        if not candidates:
            return symbols
        _, index = min(candidates)
        return naive_merge(
            [*symbols[:index], rules[pairs[index]][0], *symbols[index + 2 :]]
        )

    sequences = [
        rng.choices(range(7), [9] * 6 + [1], k=randrange(25)) for _ in range(200)
    ]
    table = merging.MergeTable([(*pair, *rule) for pair, rule in rules.items()], 7)
    assert to_lists(table.merge(Ragged.of_lists(sequences, np.int32))) == [
        *map(naive_merge, sequences)
    ]
