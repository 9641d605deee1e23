"""Tests that updates to persisted tables are atomic and idempotent."""

import json
import random

import pytest
from starcast.sources.keyed_table import KeyedTable


def test_upserts_apply_exactly_once_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected, rng = {}, random.Random(3)
    for batch_id, batch_size in enumerate([4000, 5, 5, 5, 0, 3000, 5]):
        keys = rng.sample(range(batch_size + 3), batch_size)
        updates = {key: rng.choice([None, rng.random()]) for key in keys}
        updates_df = spark.createDataFrame(
            list(updates.items()), "key int, value double"
        ).coalesce(1)
        table.upsert(updates_df, f"change-{batch_id}")
        table.upsert(updates_df.selectExpr("key", "0D AS value"), f"change-{batch_id}")
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert table.read().count() == len(expected)
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
