"""Tests that every job with a SQL definition returns the same result as that SQL."""

import pytest

from starcast.cli import discover_jobs
from starcast.definitions import list_sql_names
from tests.support import (
    assert_matches_sql_definition,
    assert_scalable,
    get_physical_plan,
)

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in list_sql_names() if name in JOBS]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition_with_scalable_plan(
    spark, data_dir, stored_plans, name
):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql_definition(result, data_dir, name)
    assert_scalable(*stored_plans, get_physical_plan(result))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql_definition(JOBS[name](spark, empty_dir), empty_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "category_multi_hot",
        "embed_delivered_businesses",
        "encoded_ratings",
        "similar_businesses_approx",
        "training_matrix",
    ],
)
def test_job_without_sql_definition_returns_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
