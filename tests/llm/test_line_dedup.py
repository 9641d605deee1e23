"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.llm import set_similarity
from starcast.llm.line_dedup import (
    LineLSHConfig,
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def brute_force_line_dedup(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        key: support.make_shingles(line.encode().strip().lower().decode(), 8)
        for key, line in lines.items()
    }
    roots = support.jaccard_components(shingle_sets, 80)
    for doc_id, text in enumerate(texts):
        line_keys = [key for key in lines if key[0] == doc_id]
        retained_lines = [lines[key] for key in line_keys if roots[key] == key]
        yield doc_id, text and "\n".join(retained_lines), len(line_keys) - len(
            retained_lines
        )


@pytest.mark.parametrize("block_weight", [2500, set_similarity.BLOCK_WEIGHT])
def test_keeps_one_line_per_connected_component(spark, monkeypatch, block_weight):
    monkeypatch.setattr(set_similarity, "BLOCK_WEIGHT", block_weight)
    rng = random.Random(3)
    base_lines = [words(rng, rng.randint(3, 30)) for _ in range(8)]

    def generate_line():
        variant = replace_random_words(rng, rng.choice(base_lines), rng.randrange(3))
        return rng.choice(
            [
                " ".join(variant),
                " ".join(variant).upper() + "\r",
                " ".join(words(rng, 6)),
                "",
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1], "same\n" * 50]
    expected = list(brute_force_line_dedup(texts))
    assert sum(n_removed for *_, n_removed in expected) > 200
    assert_same_rows(dedup_lines(documents(spark, texts)), expected)


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "shared\nown"),
        (5, "shared\nshared"),
        (5, "shared\nshared"),
        (6, "Shared\n"),
        (7, None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string").withColumn(
        "n_chars", F.lit(99)
    )
    deduped_df = drop_duplicate_lines(with_conflicting_columns(docs))
    assert (
        deduped_df.schema.simpleString()
        == with_conflicting_columns(docs).schema.simpleString()
    )
    assert_same_rows(
        deduped_df.select(docs.columns),
        [(None, "own", 3), (5, "shared", 6), (5, "shared", 6), (7, None, 99)],
    )


def test_blank_document_filter_does_not_resplit_text_per_line(spark):
    deduped_df = drop_duplicate_lines(
        documents(spark, ["one\ntwo", "two\nthree", "one"])
    )
    assert not re.search(r"lambdafunction\([^,]*split\(", get_physical_plan(deduped_df))
    assert_same_rows(deduped_df, [(0, "one\ntwo"), (1, "three")])


def test_duplicate_line_references_retained_line(spark):
    line = "the quick brown fox jumps over the lazy dog and then runs far away"
    docs = documents(spark, [f"title\n{line}", f"{line}!"])
    assert collect_rows(find_duplicate_lines(docs)) == [(1, 0, 0, 1)]


def test_empty_input(spark):
    assert collect_rows(dedup_lines(documents(spark, []))) == []


def test_banding_has_high_recall_at_threshold():
    assert LineLSHConfig().miss_probability(0.8) < 3e-4


@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("abcde", min_size=1)), max_size=12)
)
@example([(0, "abcd"), (0, "abcde"), (1, "abc"), (1, "abcd"), (2, "abcd")])
@settings(deadline=None)
def test_verification_is_exact_for_any_block_size(lines):
    expected = {}
    for block in {block for block, _ in lines}:
        shingle_sets = {
            line_id: set(line)
            for line_id, (line_block, line) in enumerate(lines)
            if line_block == block
        }
        roots = support.jaccard_components(shingle_sets, 80)
        expected |= {
            line_id: root for line_id, root in roots.items() if line_id != root
        }
    rows = [
        {"block": block, "id": line_id, "text": line}
        for line_id, (block, line) in enumerate(lines)
    ]
    schema = pa.schema({"block": pa.int64(), "id": pa.int64(), "text": pa.string()})
    links = (
        LineLSHConfig(shingle_chars=1)
        .similarity()
        .verify(pa.Table.from_pylist(rows, schema))
    )
    assert {link["id"]: link["root"] for link in links.to_pylist()} == expected
