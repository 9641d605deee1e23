"""Tests for jobs that fit several models on shared training data, concurrently when memory allows."""

import threading
import time
from dataclasses import replace

import pytest

from starcast.operators import boosting
from tests.support import with_line_numbers, write_tables

STUMP = replace(boosting.QUICK_MODEL_SETTINGS, n_trees=1, max_depth=1)


@pytest.fixture
def few_ratings(tmp_path):
    ratings = with_line_numbers((f"u{n}", "b", 2.0) for n in range(40))
    return write_tables(
        tmp_path, train_ratings=ratings, holdout_pairs=[(1, "u0", "c", 3.0)]
    )


@pytest.fixture
def copies(spark, monkeypatch):
    """Record the DataFrames that are checkpointed during the test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_fits_run_concurrently_only_when_memory_allows(spark):
    lock = threading.Lock()

    def check_runs_exclusively():
        was_unlocked = not lock.locked()
        with lock:
            time.sleep(0.2)
        return was_unlocked

    assert (
        boosting.run_fits_concurrently(spark, [check_runs_exclusively] * 3, 10**10)
        == [True] * 3
    )
    barrier = threading.Barrier(3, timeout=60)
    assert sorted(boosting.run_fits_concurrently(spark, [barrier.wait] * 3, 10)) == [
        0,
        1,
        2,
    ]
