"""Tests for factor models and recommendations against brute-force references and held-out ratings."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starcast.operators.factors import FactorModel, fit_factors
from starcast.operators.recommend import recommend
from starcast.sources.storage import materialize, require_version
from tests.support import (
    run_sql_definition,
    collect_rows,
)


def brute_force_components(data_dir):
    neighbours = defaultdict(set)
    for user, business, _ in collect_rows(
        run_sql_definition(data_dir, "current_ratings")
    ):
        neighbours["user", user].add(("business", business))
        neighbours["business", business].add(("user", user))
    rows = []
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - members
        business_ids = [
            id_ for entity_type, id_ in members if entity_type == "business"
        ]
        rows += [
            (
                *node,
                min(business_ids),
                len(members) - len(business_ids),
                len(business_ids),
            )
            for node in members
        ]
    return rows


def parameters(df):
    return {id_: (bias, np.array(factors)) for id_, bias, factors in collect_rows(df)}


@pytest.mark.usefixtures("as_if_large")
def test_latent_factors_capture_interactions_that_biases_cannot(spark):
    rng = np.random.default_rng(4)
    stars = 3 + np.outer(rng.choice([-1.5, 1.5], 80), rng.choice([-1, 1], 60))
    rows = [(f"u{u}", f"b{b}", float(value)) for (u, b), value in np.ndenumerate(stars)]
    random.Random(4).shuffle(rows)
    schema = "user_id string, business_id string, stars double"
    model = fit_factors(materialize(spark.createDataFrame(rows[800:], schema)))
    held_out = model.predict(spark.createDataFrame(rows[:800], schema)).toPandas()
    assert np.sqrt(np.mean((held_out.prediction - held_out.stars) ** 2)) < 0.4


def assert_best_unrated(actual, model, rated, k):
    recommendations = defaultdict(list)
    businesses = parameters(model.businesses)
    for user, *entry in sorted(collect_rows(actual)):
        recommendations[user].append(entry)
    for user, (user_bias, user_factors) in parameters(model.users).items():
        scores = {
            business: model.mean
            + user_bias
            + business_bias
            + user_factors @ business_factors
            for business, (business_bias, business_factors) in businesses.items()
            if (user, business) not in rated
        }
        top_scores, entries = sorted(scores.values(), reverse=True)[
            :k
        ], recommendations.pop(user, [])
        assert [rank for rank, _, _ in entries] == list(range(1, len(top_scores) + 1))
        assert [score for _, _, score in entries] == pytest.approx(top_scores)
        assert [scores.pop(business) for _, business, _ in entries] == pytest.approx(
            top_scores
        )
    assert not recommendations


@pytest.mark.parametrize("shortlist_size", [3, 40])
def test_recommendations_are_exact_top_k_regardless_of_shortlist_size(
    spark, shortlist_size
):
    rng = np.random.default_rng(6)

    def create_factors_df(id_col, n_rows):
        rows = [
            (str(n), rng.normal(), rng.normal(0, rng.random(), 4).tolist())
            for n in range(n_rows)
        ]
        return materialize(spark.createDataFrame(rows, [id_col, "bias", "factors"]))

    model = FactorModel(
        3.0, 4, create_factors_df("user_id", 80), create_factors_df("business_id", 300)
    )
    rated = {("0", str(n)) for n in range(300)} | {("1", str(n)) for n in range(297)}
    rated |= {(str(rng.integers(80)), str(rng.integers(300))) for _ in range(2000)}
    rated_df = spark.createDataFrame(
        sorted(rated), "user_id string, business_id string"
    )
    assert_best_unrated(recommend(model, rated_df, 5, shortlist_size), model, rated, 5)
