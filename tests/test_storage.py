"""Tests that scratch tables are cleaned up after use without affecting other tables."""

import pytest

from starcast.sources import storage


def table_exists(df):
    return storage.exists(df.sparkSession, df.inputFiles()[0])


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark, tmp_path):
    before_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        outer_df = storage.materialize(before_df)
        with storage.scratch_scope(spark):
            inner_df = storage.materialize(outer_df)
            published_df = storage.publish_table(inner_df, str(tmp_path))
        assert table_exists(outer_df) and not table_exists(inner_df)
        storage.release(storage.materialize(outer_df))
    after_df = storage.materialize(published_df)
    assert not table_exists(outer_df)
    assert before_df.count() == published_df.count() == after_df.count() == 3


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), storage.scratch_scope(spark):
        scratch_df = storage.materialize(spark.range(3))
        raise RuntimeError("stopped")
    assert not table_exists(scratch_df)


def test_release_rejects_non_scratch_table(spark, tmp_path):
    published_df = storage.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(KeyError):
        storage.release(published_df)
    assert table_exists(published_df)
