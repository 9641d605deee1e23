"""Tests that job results are unaffected by repeated loss of shuffle outputs and cached blocks."""

from dataclasses import replace

import pytest

from starcast.cli import discover_jobs
from starcast.operators.boosting import QUICK_MODEL_SETTINGS
from tests.support import assert_matches_sql_definition, losing_the_executor

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("name", ["point_in_time_features"])
def test_jobs_recompute_lost_partitions(spark, awkward_dir, name):
    with losing_the_executor(spark):
        assert_matches_sql_definition(
            discover_jobs()[name](spark, awkward_dir), awkward_dir, name
        )
