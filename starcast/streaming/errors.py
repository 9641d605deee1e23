"""Compute a changelog of prediction errors from streams of scores and true ratings.

A later line supersedes a pair's earlier one, and a stream-stream join cannot retract its output.
Instead, the state store holds each pair's latest score and stars. Each stateful group costs one
Python call, so pairs are hashed into shards, and a micro-batch reads only the shards it touches.
"""

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starcast.functions.numbers import finite_or_null, sanitize_prediction
from starcast.operators.evaluation import error_bucket
from starcast.operators.records import PAIR_KEYS

HISTOGRAM_SCHEMA = "bucket int, n bigint, squares double"

# Each shard must fit in a task's memory. The shard count cannot change once a stream has started.
N_SHARDS = 1 << 14

# The latest values per pair: (score line_no, stars line_no, score, stars).
_EMPTY_PAIR_STATE = None, None, math.nan, math.nan


def error_changes(
    scores_df: DataFrame, labels_df: DataFrame, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return (error, sign) rows: -1 retracts a pair's previous error and 1 adds its new one."""

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each batch's latest line per pair and side, to reduce skew before the shuffle."""
        for batch in batches:
            yield batch.sort_values("line_no").drop_duplicates(
                ["pair", "side"], keep="last"
            )

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pair_states = json.loads(state.get[0]) if state.exists else {}
        old_errors = {}
        for batch in batches:
            columns = (
                batch[name].tolist() for name in ("pair", "side", "line_no", "value")
            )
            for pair, side, line_no, value in zip(*columns):
                latest = pair_states.setdefault(pair, list(_EMPTY_PAIR_STATE))
                if latest[side] is None or line_no > latest[side]:
                    old_errors.setdefault(pair, latest[2] - latest[3])
                    latest[side], latest[side + 2] = line_no, value
        state.update((json.dumps(pair_states),))
        errors = [
            *old_errors.values(),
            *(pair_states[pair][2] - pair_states[pair][3] for pair in old_errors),
        ]
        if errors:
            yield pd.DataFrame(
                {
                    "error": errors,
                    "sign": [-1] * len(old_errors) + [1] * len(old_errors),
                }
            )

    pair_key = F.to_json(F.array(*PAIR_KEYS)).alias("pair")
    sides = [
        (scores_df, sanitize_prediction("score")),
        (labels_df, finite_or_null("stars")),
    ]
    score_events_df, label_events_df = (
        df.select(pair_key, F.lit(side).alias("side"), "line_no", value.alias("value"))
        for side, (df, value) in enumerate(sides)
    )
    state_schema = "pairs string"
    return (
        score_events_df.union(label_events_df)
        .mapInPandas(
            deduplicate_batches, "pair string, side int, line_no bigint, value double"
        )
        .withColumn("shard", F.pmod(F.xxhash64("pair"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            "error double, sign bigint",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .dropna()
    )


def apply_error_changes(histogram_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge a batch of :func:`error_changes` rows into a table with ``HISTOGRAM_SCHEMA``."""
    deltas_df = changes_df.select(
        error_bucket(), "sign", F.col("sign") * F.col("error") ** 2
    )
    totals = (F.sum(name).alias(name) for name in ("n", "squares"))
    return (
        deltas_df.toDF(*histogram_df.columns)
        .union(histogram_df)
        .groupBy("bucket")
        .agg(*totals)
    )
