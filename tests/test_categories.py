"""Tests for the category vocabulary, embedding and nearest neighbours against dense NumPy references."""

import numpy as np
import pytest

from starcast.operators.embedding import CategoryEmbedding, fit_embedding
from starcast.operators.nearest import nearest_neighbours
from starcast.plans import categories
from starcast.sources.storage import require_version
from starcast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import pandas_to_rows
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    write_tables,
)


def write_businesses(data_dir, *category_lists):
    rows = [
        {"line_no": line_no, "business_id": f"b{line_no}", "categories": category_list}
        for line_no, category_list in enumerate(category_lists, 1)
    ]
    return write_tables(data_dir, businesses=rows)


def test_vocabulary_and_multi_hot_matrix_match_source_records(spark, data_dir):
    business_categories = run_sql_definition(data_dir, "listed_categories")
    aggregations = [([], "count_all"), ("business_id", "count_distinct")]
    category_counts = business_categories.group_by("category").aggregate(aggregations)
    vocabulary = categories.category_vocabulary(spark, data_dir).toArrow()
    assert_same_rows(vocabulary.drop_columns("column_no"), category_counts)

    column_index = dict(collect_rows(vocabulary.select(["category", "column_no"])))
    assert sorted(column_index.values()) == list(range(len(category_counts)))
    expected = [
        (*row, column_index[row[-1]], len(column_index))
        for row in collect_rows(business_categories)
    ]
    assert_same_rows(categories.category_multi_hot(spark, data_dir), expected)


def test_embedding_scores_match_svd(spark, data_dir):
    expected = pandas_to_rows(brute_force.embedding(data_dir).reset_index())
    assert_same_rows(categories.category_embedding(spark, data_dir), expected)


def test_saved_components_match_pca_and_embed_delivered_businesses(
    spark, data_dir, tmp_path
):
    indicators, loadings, variances = brute_force.principal_components(data_dir)
    means = indicators.mean()
    expected = [
        (component_no, name, loading, means[name], variance, variance / variances.sum())
        for component_no, (component, variance) in enumerate(
            zip(loadings, variances), 1
        )
        for name, loading in loadings[component].items()
    ]
    assert_same_rows(
        categories.category_components(spark, data_dir, str(tmp_path)), expected
    )

    expected_by_id = {}
    for row in (
        run_sql_definition(data_dir, "load_businesses_json")
        .sort_by("line_no")
        .to_pylist()
    ):
        names = set((row["categories"] or "").split(", "))
        scores = (means.index.isin(names) - means) @ loadings
        expected_by_id[row["business_id"]] = (
            row["business_id"],
            len(names - set(means.index)),
            *scores,
        )
    embedded = categories.embed_delivered_businesses(spark, data_dir, str(tmp_path))
    assert_same_rows(embedded, list(expected_by_id.values()))


def assert_same_embedding(iterative, dense):
    assert_same_rows(iterative.table, dense.table, tolerance=1e-8)
    np.testing.assert_allclose(iterative.centre, dense.centre, atol=1e-8)
    np.testing.assert_allclose(iterative.variances, dense.variances, atol=1e-10)
    assert iterative.total_variance == pytest.approx(dense.total_variance)


def test_iterative_fit_matches_dense_fit_for_large_vocabulary(spark, sample_dir):
    businesses = read_table(spark, sample_dir, "businesses")
    assert_same_embedding(
        fit_embedding(businesses, max_dense=20), fit_embedding(businesses)
    )


@pytest.mark.parametrize("lists", [["😀, Tea", None, "Tea", "￮"], ["Tea, Cafes"] * 3])
def test_iterative_fit_handles_low_rank_and_constant_data(spark, tmp_path, lists):
    businesses = read_table(spark, write_businesses(tmp_path, *lists), "businesses")
    assert_same_embedding(
        fit_embedding(businesses, max_dense=1), fit_embedding(businesses)
    )


def test_components_beyond_data_rank_score_zero(spark, tmp_path):
    data_dir = write_businesses(tmp_path, "Cafes, Tea", None, "Tea", "")
    leading_scores = [
        (-0.952845, 0.393174),
        (0.747378, 0.062658),
        (-0.541911, -0.518491),
    ]
    expected = [
        (f"b{n}", *scores, *[0.0] * 6)
        for n, scores in enumerate([*leading_scores, leading_scores[1]], 1)
    ]
    assert_same_rows(
        categories.category_embedding(spark, data_dir), expected, tolerance=1e-6
    )
    assert categories.category_components(spark, data_dir).count() == 2 * 3


def test_tied_loadings_make_first_category_positive(spark, tmp_path):
    scores = categories.category_embedding(spark, write_businesses(tmp_path, "😀", "￮"))
    assert_same_rows(
        scores.select("business_id", "cat1"), [("b1", -(0.5**0.5)), ("b2", 0.5**0.5)]
    )


@pytest.mark.parametrize("lists", [[], ["Tea"], ["Tea, Cafes", "Cafes, Tea, Tea"]])
def test_fit_save_and_transform_handle_zero_variance_data(spark, tmp_path, lists):
    data_dir = write_businesses(tmp_path / "data", *lists)
    assert categories.category_components(
        spark, data_dir, f"{tmp_path}/saved"
    ).isEmpty()
    unseen_df = spark.createDataFrame(
        [("b", "Zoo")], "business_id string, categories string"
    )
    version_path = require_version(spark, f"{tmp_path}/saved")
    embedded = CategoryEmbedding.load(spark, version_path).transform(unseen_df)
    assert collect_rows(embedded) == [("b", 1, *[0.0] * 8)]


def assert_nearest_neighbours(actual, points, k):
    ids = list(points)
    matrix = np.array(list(points.values()))
    neighbours_by_id = {id_: [] for id_ in ids}
    for id_, *entry in sorted(collect_rows(actual)):
        neighbours_by_id[id_].append(entry)
    for id_, entries in neighbours_by_id.items():
        distances = dict(zip(ids, np.linalg.norm(matrix - points[id_], axis=1)))
        del distances[id_]
        expected = sorted(distances.values())[:k]
        assert [rank for rank, _, _ in entries] == list(range(1, len(expected) + 1))
        assert [distance for _, _, distance in entries] == pytest.approx(
            expected, abs=1e-7
        )
        assert [
            distances.pop(neighbour) for _, neighbour, _ in entries
        ] == pytest.approx(expected, abs=1e-7)


def test_similar_businesses_match_exact_nearest_neighbours(spark, data_dir):
    points = dict(brute_force.embedding(data_dir).T.items())
    points = {id_: point.to_numpy() for id_, point in points.items()}
    assert_nearest_neighbours(
        categories.similar_businesses_approx(spark, data_dir), points, 10
    )


@pytest.mark.parametrize(
    ("n_points", "per_cell"), [(1, 8), (4, 1), (900, 4), (900, 64)]
)
def test_neighbours_are_exact_across_cells_and_duplicate_points(
    spark, n_points, per_cell
):
    matrix = np.random.default_rng(5).normal(size=(n_points, 3)).round(1)
    matrix[: n_points // 3] = 0.0
    matrix[-1] = 500.0
    points = {f"p{i}": point for i, point in enumerate(matrix)}
    df = spark.createDataFrame(
        [(id_, *p.tolist()) for id_, p in points.items()], list("pxyz")
    )
    assert_nearest_neighbours(
        nearest_neighbours(df, "p", list("xyz"), 5, per_cell), points, 5
    )
