"""Test the vectorised text and array kernels against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import text
from starcast.llm.arrays import (
    HashSet,
    Ragged,
    argsort_hashes,
    mix64,
    lengths_to_offsets,
)
from tests.llm.support import make_shingles

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \t\n\0é,1", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = text.Words.of(
        pa.array(["skipped", *texts]).slice(1), text.NON_SPACE_TABLE
    ).hashes()
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (doc or "").encode().lower()) for doc in texts
    ]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS_STRATEGY, st.integers(1, 13))
@settings(deadline=None)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    shingle_sets = text.shingles(
        text.to_code_points(pa.array(texts, pa.string())), width
    ).distinct()
    expected = [make_shingles(doc or "", width) for doc in texts]
    for i, expected_set in enumerate(expected):
        assert len(shingle_sets[i]) == len(expected_set)
        assert len(np.intersect1d(shingle_sets[i], shingle_sets[0])) == len(
            expected_set & expected[0]
        )


def test_minhash_band_collision_rate_matches_theory():
    rng = np.random.default_rng(0)
    lines = ["".join(map(chr, rng.integers(97, 123, 107))) for _ in range(3000)]
    sides = [
        pa.array([line[window] for line in lines])
        for window in (slice(97), slice(10, None))
    ]
    left, right = (
        text.minhash_bands(text.shingles(text.to_code_points(side), 8), 16, 4)
        for side in sides
    )
    collisions = (left == right).sum(axis=1)
    collision_prob = 0.8**4
    assert abs(collisions.mean() - 16 * collision_prob) < 0.15
    assert abs(collisions.var() - 16 * collision_prob * (1 - collision_prob)) < 0.4


def test_slicing_never_splits_a_text():
    texts = ["a" * 10, None, "b" * 500, "", "c" * 30]
    chunks = list(text.iter_text_slices(pa.array(texts), 100))
    assert (
        len(chunks) == 2 and sum((chunk.to_pylist() for chunk in chunks), []) == texts
    )
    assert not list(text.iter_text_slices(pa.array([], pa.string())))


def test_hash_set_finds_exactly_its_members():
    hashes = mix64(np.arange(10_000, dtype=np.uint64))
    hash_set = HashSet(hashes[::7])
    query_indices, member_indices = hash_set.find(hashes)
    assert query_indices.tolist() == list(range(0, 10_000, 7))
    assert (hash_set.members[member_indices] == hashes[query_indices]).all()
    assert not len(HashSet(hashes[:0]).find(hashes)[0])


def test_ragged_counts_values_per_row():
    rows, counts = Ragged(
        np.array([2, 1, 2, 2, 2]), lengths_to_offsets([3, 0, 2])
    ).counted()
    assert (rows.to_lists().to_pylist(), counts.tolist()) == (
        [[1, 2], [], [2]],
        [1, 2, 2],
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=4), max_size=4))
@settings(deadline=None)
def test_ragged_round_trips_through_bytes(rows):
    packed = Ragged.from_lists(pa.array(rows, pa.list_(pa.int64()))).to_bytes()
    assert Ragged.from_bytes(packed, np.int64).to_lists().to_pylist() == rows


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=60))
@settings(deadline=None)
def test_argsort_hashes_is_exact_when_only_low_bits_differ(values):
    hashes = np.array(values, dtype=np.uint64)
    assert argsort_hashes(hashes).tolist() == hashes.argsort(kind="stable").tolist()
