"""Tests that the recommenders avoid shuffling data that cannot affect the result."""

import re

import pytest

from starcast.operators import factors, recommend, skew
from starcast.sources.storage import materialize
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_non_candidate_businesses_are_not_replicated_to_tiles(spark, monkeypatch):
    replicated_counts = []

    def join_in_tiles_spy(partitioned_df, replicated_df, **kwargs):
        replicated_counts.append(replicated_df.count())
        return skew.join_in_tiles(partitioned_df, replicated_df, **kwargs)

    def create_factors_df(id_col, n_rows):
        columns = (
            f"string(id) AS {id_col}",
            "double(id) AS bias",
            "array(0.01D) AS factors",
        )
        return materialize(spark.range(n_rows).selectExpr(*columns))

    monkeypatch.setattr(recommend, "join_in_tiles", join_in_tiles_spy)
    model = factors.FactorModel(
        3.0, 1, create_factors_df("user_id", 2), create_factors_df("business_id", 500)
    )
    rated_df = spark.createDataFrame(
        [("0", "499")], "user_id string, business_id string"
    )
    recommendations = recommend.recommend(model, rated_df, k=1, shortlist_size=5)
    assert_same_rows(
        recommendations.select("user_id", "business_id"), [("0", "498"), ("1", "499")]
    )
    assert replicated_counts == [0]


def test_fit_factors_shuffles_ratings_instead_of_factor_products(spark, stored_plans):
    columns = (
        "string(id % 97) user_id",
        "string(id % 89) business_id",
        "double(id % 5) stars",
    )
    factors.fit_factors(materialize(spark.range(2000).selectExpr(*columns)), sweeps=2)
    shuffle_column_counts = re.findall(
        r"Exchange\nInput \[(\d+)\]", "".join(stored_plans)
    )
    assert max(map(int, shuffle_column_counts)) <= 4


def test_sum_wide_terms_merges_partial_sums_for_hot_keys(spark):
    df = materialize(
        spark.range(4000).selectExpr("id", "if(id % 2 = 0, 0, id % 101) AS key")
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert hot_keys
    sums = skew.sum_wide_terms(df, "key", {"total": "id"}, hot_keys)
    assert_same_rows(sums, df.groupBy("key").sum("id"))
