"""Tests that vectorized tree scoring matches MLlib's row-by-row predictions."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from starcast.operators import boosting
from tests.support import (
    assert_same_rows,
    with_line_numbers,
    get_physical_plan,
    collect_rows,
    stopping,
)

SETTINGS = replace(
    boosting.QUICK_MODEL_SETTINGS, n_trees=3, max_depth=4, min_leaf_rows=400
)


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples that span multiple scoring blocks and include nulls, NaNs and infinities."""
    missing_values = {0: None, 1: math.nan, 2: math.inf, 3: -math.inf}
    rows = with_line_numbers(
        (
            missing_values.get(n % 19, n % 7 / 2),
            n % 5 if n % 11 else None,
            1 + n % 7 / 3 + n % 5 / 3,
        )
        for n in range(5000)
    )
    df = spark.createDataFrame(rows, "line_no bigint, a double, b bigint, star double")
    id_exprs = "string(line_no) AS user_id", "'b' AS business_id"
    return boosting.prepare_training_examples(df.selectExpr("*", *id_exprs).coalesce(1))


@pytest.fixture(scope="module")
def model(examples):
    return boosting.fit_trees(examples, SETTINGS, ["a", "b"])


@pytest.fixture(scope="module")
def expected(model, examples):
    """Return the (line_no, score) pair that MLlib predicts for each example."""
    vectors_df = examples.withColumn("_vector", array_to_vector(model.inputs()))
    return sorted(
        collect_rows(model.trees.transform(vectors_df).select("line_no", "score"))
    )


@pytest.fixture
def walked_plans(examples, monkeypatch):
    """Capture the physical plan of each DataFrame passed to NumPy via ``mapInArrow``."""
    plans = []
    map_in_arrow = type(examples).mapInArrow

    def record_plan(df, *args):
        plans.append(get_physical_plan(df))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(examples), "mapInArrow", record_plan)
    return plans


def assert_no_interpreted_lambdas(*plans):
    """Assert that no plan contains a lambda function.

    Spark evaluates lambdas and their inputs in interpreted mode, one value at a time.
    """
    assert plans and not any("lambdafunction" in plan for plan in plans)


def compute_rmse(scores, examples):
    labels = dict(collect_rows(examples.select("line_no", "star")))
    return np.sqrt(
        np.mean([(np.clip(score, 1, 5) - labels[n]) ** 2 for n, score in scores])
    )


@pytest.fixture
def reloaded(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    return boosting.RatingModel.load(spark, str(tmp_path))


def test_reloaded_model_scores_from_saved_nodes(
    reloaded, examples, expected, monkeypatch
):
    with stopping(monkeypatch, GBTRegressionModel, "load"):
        scores, single_result, empty_result = (
            collect_rows(
                reloaded.score(examples.filter(predicate)).select("line_no", "score")
            )
            for predicate in ("line_no > 0", "line_no = 77", "line_no < 0")
        )
    assert_same_rows(scores, expected)
    assert single_result == [(77, dict(scores)[77])] and empty_result == []


def test_large_unsaved_model_uses_vectorized_scoring(
    model, examples, expected, monkeypatch
):
    unsaved_model = boosting.RatingModel(model.settings, model.fill_values, model.trees)
    monkeypatch.setattr(boosting, "FEW_NODES", model.trees.totalNumNodes - 1)
    with stopping(monkeypatch, GBTRegressionModel, "transform"):
        assert_same_rows(
            unsaved_model.score(examples).select("line_no", "score"), expected
        )


def test_saved_nodes_are_read_once(reloaded, examples, monkeypatch):
    first_result = reloaded.judge(examples)
    with stopping(monkeypatch, boosting.RatingModel, "nodes"):
        assert reloaded.judge(examples) == first_result


@pytest.fixture
def fits(monkeypatch):
    """Stub ``GBTRegressor.fit`` to record each (estimator, DataFrame) call without training."""
    calls = []
    monkeypatch.setattr(GBTRegressor, "fit", lambda *args: calls.append(args))
    return calls


def test_training_features_match_scoring_inputs_and_use_codegen(examples, fits):
    features_col = boosting.fit_trees(examples, SETTINGS, ["a", "b"]).inputs()
    ((_, vectors_df),) = fits
    assert_no_interpreted_lambdas(get_physical_plan(vectors_df))
    training_rows = collect_rows(vectors_df.select("star", vector_to_array("_vector")))
    assert sorted(training_rows) == sorted(
        collect_rows(examples.select("star", features_col))
    )


def test_checkpoint_interval_grows_with_row_count(examples, fits):
    for n_rows in (5_000, 8_000_000, 40_000_000, 4_000_000_000):
        boosting.fit_trees(examples, SETTINGS, ["a", "b"], n_rows, dealt=True)
    assert [estimator.getCheckpointInterval() for estimator, _ in fits] == [
        4,
        8,
        20,
        20,
    ]


def test_checkpoint_interval_does_not_affect_scores(examples):
    settings = replace(SETTINGS, n_trees=22, max_depth=1)
    train_df = boosting.repartition_for_training(examples, 5_000, ["a", "b"])
    short_interval_df, long_interval_df = (
        boosting.fit_trees(train_df, settings, ["a", "b"], n_rows, dealt=True).score(
            examples
        )
        for n_rows in (5_000, 40_000_000)
    )
    assert_same_rows(short_interval_df, long_interval_df)
