"""Test product-quantised embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from starcast.llm.embedding_dedup import (
    IndexSettings,
    measure_recall,
    find_near_duplicate_vectors,
)
from starcast.llm.product_quantiser import ProductQuantiser, normalize_rows
from tests.llm.support import create_df, find_component_roots, with_conflicting_columns
from tests.support import assert_same_rows, assert_scalable, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    noise = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def brute_force_embedding_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def search(spark, vectors, settings=IndexSettings()):
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    return sorted(collect_rows(find_near_duplicate_vectors(vectors_df, settings)))


def test_high_recall_and_no_false_positives_near_threshold(spark, stored_plans):
    rng = np.random.default_rng(7)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base, rng.uniform(0.89, 0.91, 2000))]
    )
    found_counts, exact_counts = (
        np.array([row[1] for row in rows])
        for rows in (search(spark, vectors), brute_force_embedding_dedup(vectors))
    )
    assert (
        found_counts <= exact_counts
    ).all() and found_counts.sum() >= 0.98 * exact_counts.sum() > 1500
    assert_scalable(*stored_plans)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_cluster_with_small_tiles_counts_each_link_once(spark):
    rng = np.random.default_rng(8)
    base = normalize_rows(rng.normal(size=(500, 20)))
    dense_cluster = rotate_vectors(rng, base[[0] * 400], rng.uniform(0.9, 1, 400))
    vectors = rng.permutation(
        np.vstack([base, dense_cluster, dense_cluster[[0] * 300], 3 * base[:50]])
    )
    settings = IndexSettings(
        recall=1.0, max_lists=6, hosts_per_tile=64, guests_per_tile=256
    )
    assert search(spark, vectors, settings) == brute_force_embedding_dedup(vectors)


def test_asymmetric_distances_match_distances_to_decoded_vectors():
    vectors = normalize_rows(np.random.default_rng(9).normal(size=(3000, 32)))
    index = ProductQuantiser.fit(vectors, 64, 0.9, 0.99)
    list_ids = index.probes(vectors)[:, 0]
    codes, errors = index.encode(vectors, list_ids)
    expected = ((index.decode(list_ids, codes)[:, None] - vectors[:5]) ** 2).sum(axis=2)
    assert index.asymmetric_distances(vectors[:5], list_ids, codes) == pytest.approx(
        expected, abs=1e-4
    )
    assert codes.shape == (3000, 4) and errors.mean() < 0.55 and 1 < index.n_probes < 20


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300, 0.0]),
    ]
    rows += [
        (22, [2.0, 2.0]),
        (22, [2.0, 2.0]),
        (None, [5.0, 5.0]),
        (None, [-1.0, 0.0]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
        ),
        [(vec_id, 0, vec_id, True) for vec_id in range(12)]
        + [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 22, 22, None)]
        + [(None, 0, None, True)],
    )


def test_empty_input(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)))
        == []
    )


@pytest.mark.parametrize("guests_per_tile", [16, 10**4])
def test_measure_recall_counts_all_true_links_of_sampled_queries(
    spark, guests_per_tile
):
    rng = np.random.default_rng(10)
    centres = normalize_rows(rng.normal(size=(30, 16)))[rng.integers(30, size=400)]
    vectors = rotate_vectors(rng, centres, rng.uniform(0.9, 1, 400))
    exact_counts = [row[:2] for row in brute_force_embedding_dedup(vectors)]
    halved_counts = [(vec_id, n_links // 2) for vec_id, n_links in exact_counts]
    rows = [*enumerate(vectors.tolist()), (400, None), (420, [0.0]), (None, [math.nan])]
    report = measure_recall(
        with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA)),
        create_df(spark, halved_counts, "vec_id long, n_links long"),
        IndexSettings(guests_per_tile=guests_per_tile),
    )
    n_true, n_found = (
        sum(n_links for _, n_links in counts[::20])
        for counts in (exact_counts, halved_counts)
    )
    assert 0 < n_found < n_true
    assert_same_rows(report, [(n_true, n_found, n_found / n_true)])


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(0, [1.0, 0.0]), (20, [0.0, 1.0])]]
)
def test_recall_is_null_without_true_links(spark, rows):
    link_counts = create_df(
        spark, [(vec_id, 0) for vec_id, _ in rows], "vec_id long, n_links long"
    )
    report = measure_recall(
        create_df(spark, rows, VECTOR_SCHEMA),
        link_counts,
        IndexSettings(guests_per_tile=1),
    )
    assert collect_rows(report) == [(0, 0, None)]
