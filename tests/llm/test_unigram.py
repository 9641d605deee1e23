"""Test the trie and Viterbi search against reference implementations, and lossless round trips."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs, unigram
from starcast.llm.double_array import DoubleArrayTrie
from starcast.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return jobs.load_sentencepiece_model()


def reference_viterbi(text, scores, fallback_score):
    """Return the best segmentation score of a text by trying every piece at every position."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        unknown_scores = [-math.inf] * (end - 1) + [fallback_score]
        starts = range(max(end - 20, 0), end)
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:end], unknown_scores[start])
                for start in starts
            )
        )
    return best_scores[-1]


def path_score(model, ids):
    lead_byte_ids = set(model.byte_ids[:0x80]) | set(model.byte_ids[0xC0:])
    piece_score = sum(model.scores[id_] for id_ in ids if id_ not in model.byte_ids)
    return piece_score + model.fallback_score * sum(id_ in lead_byte_ids for id_ in ids)


@given(
    st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)),
    st.text("ab\0ÿ"),
    st.text("ab\0ÿ"),
)
@settings(deadline=None)
def test_trie_finds_all_matches_within_segment_boundaries(keys, left, right):
    entries = {key.encode("latin-1"): value for value, key in enumerate(keys)}
    data = (left + right).encode("latin-1")
    offsets = [0, len(left), len(left + right)]
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(data, np.uint8), np.array(offsets)
    )
    assert sorted(zip(*matches)) == [
        (start, end, entries[data[start:end]])
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
        if data[start:end] in entries and not start < len(left) < end
    ]


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abé ▁日", min_size=1, max_size=25), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_encoding_is_optimal_and_round_trips_for_any_vocabulary(pieces, texts):
    model = unigram.UnigramModel.of(
        [*pieces, *BYTE_TOKENS], [*pieces.values(), *[0] * 256]
    )
    ids = model.encode(pa.array(texts))
    assert model.decode(ids.to_lists()).to_pylist() == texts
    scores = {piece.replace("▁", " "): score for piece, score in pieces.items()}
    for i, text in enumerate(texts):
        assert path_score(model, ids[i]) == reference_viterbi(
            f" {text}", scores, model.fallback_score
        )


def test_encoding_is_optimal_for_pretrained_vocabulary(model, sample_dir):
    texts = pq.read_table(table_path(sample_dir, "benchmark"))["text"].combine_chunks()
    vocab_entries = zip(model.surfaces.to_pylist()[259:], model.scores[259:])
    scores = {surface.decode(): score for surface, score in vocab_entries}
    ids = model.encode(texts)
    assert (model.count(texts) == ids.lengths).all()
    for i, text in enumerate(texts.to_pylist()):
        expected = reference_viterbi(f" {text}", scores, model.fallback_score)
        assert path_score(model, ids[i]) == pytest.approx(expected)


def test_breaks_ties_by_longest_last_piece():
    model = unigram.UnigramModel.of(
        ["▁", "a", "b", "c", "ab", "bc", *BYTE_TOKENS], [-1] * 262
    )
    assert model.encode(pa.array(["abc"]))[0].tolist() == [0, 1, 5]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        unigram.UnigramModel.of(["a"], [-1])


def test_edge_case_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, " two ▁ markers▁ <s> <0x41> ", "", None] * 2
    encoded = unigram.encode(
        with_conflicting_columns(documents(spark, texts)), model
    ).drop("text")
    assert "Exchange" not in get_physical_plan(encoded)
    rows = collect_sorted_by_id(unigram.decode(encoded, model))
    assert [row["text"] for row in rows] == texts
    assert [(row["token_ids"], row["n_tokens"]) for row in rows[:2]] == [
        (None, 0),
        ([], 0),
    ]


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(spark, model):
    ids = [1, int(model.byte_ids[ord("a")]), None, -5, 10**6, int(model.byte_ids[0xFF])]
    decoded = unigram.decode(
        create_df(spark, [(None, ids)], "doc_id long, token_ids array<int>"), model
    )
    assert decoded.first()["text"] == "a\ufffd"


def test_sample_corpus_round_trips(spark, sample_dir):
    result = jobs.encoded_documents(spark, sample_dir)
    assert collect_rows(result.groupBy("round_trip").count()) == [(True, 1000)]


def test_empty_input(spark, model):
    assert (
        collect_rows(unigram.decode(unigram.encode(documents(spark, []), model), model))
        == []
    )
