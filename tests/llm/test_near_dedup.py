"""Test near-duplicate detection with tensored LSH against a brute-force all-pairs comparison."""

import random

import pytest

from starcast.llm import jobs, set_similarity, shared_keys
from starcast.llm.near_dedup import (
    TensoredLSHConfig,
    drop_near_duplicates,
    find_near_duplicates,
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
from tests.support import assert_same_rows, assert_scalable, collect_rows


def brute_force_near_dedup(texts):
    shingle_sets = {
        i: support.make_shingles((text or "").encode().lower().split(), 5)
        for i, text in enumerate(texts)
    }
    roots = support.jaccard_components(shingle_sets, 75)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets]


def test_sample_corpus_matches_sql_reference(spark, sample_dir, stored_plans):
    actual = jobs.duplicate_documents(spark, sample_dir).toArrow()
    expected = support.run_sql_definition(sample_dir, "duplicate_documents")
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert_scalable(*stored_plans)


def test_edge_case_texts_transitive_chains_and_threshold_boundary(spark):
    rng = random.Random(1)
    source_words = words(rng, 200)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 105)
    chain = [source_words[start : start + 100] for start in range(0, 101, 10)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " tail"]
    texts += map(
        " ".join,
        [
            *chain,
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:79],
        ],
    )
    expected = brute_force_near_dedup(texts)
    assert [is_retained for *_, is_retained in expected[-4:]] == [
        True,
        False,
        True,
        True,
    ]
    assert_same_rows(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts))),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_oversized_candidate_groups_match_brute_force(spark, monkeypatch, stored_plans):
    monkeypatch.setattr(set_similarity, "BLOCK_WEIGHT", 12_000)
    monkeypatch.setattr(shared_keys, "KEYS_PER_BLOCK", 20_000)
    rng = random.Random(2)
    original = words(rng, 120)
    boilerplate = words(rng, 60)
    variants = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(200)
    ]
    derived_variants = [
        replace_random_words(rng, rng.choice(variants), rng.randint(1, 4))
        for _ in range(150)
    ]
    templated = [boilerplate + words(rng, rng.randint(2, 40)) for _ in range(200)]
    texts = list(
        map(" ".join, [*variants, *derived_variants, *templated, *[variants[0]] * 300])
    )
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)), brute_force_near_dedup(texts)
    )
    assert any("is_apart" in plan for plan in stored_plans)
    assert_scalable(*stored_plans)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (7, "other"),
        (None, "alone"),
        (9, None),
        (8, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    assert_same_rows(
        find_near_duplicates(docs),
        [(None, 1, 7, False), *[(7, 1, 7, True)] * 3, (None, 1, None, True)]
        + [(9, 0, 9, True), (8, 0, 8, True)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[2:])


def test_empty_input(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_tensored_lsh_derives_many_tables_from_few_minhashes():
    config = TensoredLSHConfig()
    similarity = config.similarity()
    assert (similarity.n_bands * similarity.band_size, len(similarity.tables)) == (
        36,
        153,
    )
    assert config.miss_probability(0.75) < 1e-5
