"""Tests that generated code stays small for wide feature rows without changing results."""

import math
import re
from contextlib import ExitStack
from dataclasses import replace

import pytest

from starcast import session
from starcast.operators import boosting
from tests.support import SimulatedJobFailure, with_line_numbers, get_physical_plan

STUMP = replace(boosting.QUICK_MODEL_SETTINGS, n_trees=1, max_depth=1)


def capture_plans(spark, monkeypatch, action):
    """Patch the DataFrame method ``action`` and return a list that collects each call's plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original = getattr(dataframe_cls, action)

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return original(df)

    monkeypatch.setattr(dataframe_cls, action, record_plan)
    return plans


def test_fill_values_are_computed_with_single_avg_aggregate(spark, monkeypatch):
    values = [1.0, 0.0, 0.0, None, math.nan, math.inf, -math.inf]
    rows = with_line_numbers(
        (value, None, n or None, 1e308, 3.0) for n, value in enumerate(values)
    )
    schema = "line_no bigint, gappy double, empty double, whole bigint, huge double, star double"
    examples_df = spark.createDataFrame(rows, schema)
    plans = capture_plans(spark, monkeypatch, "collect")
    model = boosting.fit_trees(examples_df, STUMP, examples_df.columns[1:-1])
    expected = [("gappy", 0.333333), ("empty", 0.0), ("whole", 3.5), ("huge", 0.0)]
    assert list(model.fill_values.items()) == expected
    assert "".join(plans).count("partial_avg(") == 1


def test_codegen_max_fields_is_unset_after_overlapping_and_failing_contexts(spark):
    with pytest.raises(
        SimulatedJobFailure
    ), ExitStack() as first, ExitStack() as second:
        first.enter_context(session.wide_steps_apart(spark))
        second.enter_context(session.wide_steps_apart(spark))
        first.close()
        with session.wide_steps_apart(spark):
            raise SimulatedJobFailure
    assert spark.conf.get(session.CODEGEN_MAX_FIELDS_SETTING, None) is None


def test_user_configured_codegen_max_fields_is_preserved(spark):
    with session.session_settings(spark, {session.CODEGEN_MAX_FIELDS_SETTING: "200"}):
        with session.wide_steps_apart(spark):
            limit_in_context = spark.conf.get(session.CODEGEN_MAX_FIELDS_SETTING)
        assert (
            limit_in_context
            == spark.conf.get(session.CODEGEN_MAX_FIELDS_SETTING)
            == "200"
        )
