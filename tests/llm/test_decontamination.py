"""Test benchmark decontamination against SQL and brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import decontamination, jobs
from starcast.llm.text import ALPHANUMERIC_TABLE, Words
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_ngrams = support.make_shingles(split(item_text), 10)
        width = min(len(split(item_text)), 10)
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def test_sample_corpus_matches_sql_reference_without_shuffle(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    actual = result.toArrow()
    expected = support.run_sql_definition(sample_dir, "benchmark_contamination")
    assert actual.schema.types == expected.schema.types and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("shard_bytes", [200, decontamination.SHARD_BYTES])
def test_edge_case_documents_and_items_match_brute_force(spark, shard_bytes):
    long_item = words(random.Random(4), 30)
    items = [
        (10, " ".join(long_item)),
        (9, "-".join(long_item[5:17])),
        (9, "Two words"),
        (9, "Two words"),
    ]
    items += [
        (None, "w59999"),
        (3, "école 日本語"),
        (4, None),
        (5, "?!"),
        (6, "one one"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        ", ".join(long_item[3:20]).upper() * 2,
    ]
    result = decontamination.find_contamination(
        with_conflicting_columns(documents(spark, texts * 2)),
        create_df(spark, items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts * 2)
        ],
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (None, "Née: SECRET, answer! 日本 secret answer"),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    benchmark = create_df(spark, [(1, "secret answer")], ITEM_SCHEMA)
    cleaned_df = decontamination.remove_contaminated_spans(docs, benchmark)
    filtered_df = decontamination.drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(None, "Née: ! 日本 "), *rows[1:]]
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[1:])


def test_hash_collision_is_not_a_match(monkeypatch):
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: np.zeros_like(original_window_hashes(*args)),
    )
    index = decontamination.BenchmarkNgramIndex(["1"], pa.array(["b c"]), 10)
    matches = index.occurrences(Words.of(pa.array(["a b c d"]), ALPHANUMERIC_TABLE))
    assert list(matches) == [(0, 1, 3, b"b c")]


def test_empty_tables(spark):
    empty_benchmark = create_df(spark, [], ITEM_SCHEMA)
    benchmark = create_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            documents(spark, ["a"]), empty_benchmark
        ).count()
        == 1
    )
    assert (
        collect_rows(
            decontamination.find_contamination(documents(spark, []), benchmark)
        )
        == []
    )
