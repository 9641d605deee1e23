"""Tests that training limits its partition count, since each task shuffles its own histograms."""

from starcast.operators import boosting
from starcast.session import session_settings


def test_partition_count_plateaus_until_partitions_are_full(spark):
    row_counts = 1, 7_000, 70_000, 700_000, 7_000_000, 40_000_000, 400_000_000
    assert [boosting._num_training_partitions(spark, n) for n in row_counts] == [
        1,
        2,
        8,
        8,
        12,
        12,
        100,
    ]


def test_task_count_config_allows_more_partitions(spark):
    with session_settings(spark, {boosting.TASK_COUNT_CONF_KEY: "48"}):
        assert [
            boosting._num_training_partitions(spark, n) for n in (700_000, 7_000_000)
        ] == [8, 48]
