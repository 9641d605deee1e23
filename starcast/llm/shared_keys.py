"""Find, for each row, the hashed keys that also occur in other rows.

Equivalent to "explode, count by key, join back" without materialising a Spark row per key. Each
block of rows pre-aggregates its key counts and sends one array to each shard of the key space. The
shards sum the counts and return only keys that occur at least twice. This avoids skew: a hot key
contributes one entry per block, and its rows are never shuffled to a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import HashSet, Ragged, argsort_hashes, run_offsets

KEYS_PER_BLOCK = 500_000

_KEY_COUNTS_SCHEMA = (
    "block long, shard long, keys binary, counts binary, leaders binary"
)


@dataclass(frozen=True)
class SharedKeys:
    """The ``keys`` that each row of a block shares with other rows, out of its ``n_keys`` total.

    For each shared key, ``counts`` holds the number of rows containing it and ``leaders`` holds
    their minimum id.
    """

    keys: Ragged
    counts: np.ndarray
    leaders: np.ndarray
    n_keys: np.ndarray


def _pack_key_counts(
    group_by: str, labels: dict[str, np.ndarray], *tallies: np.ndarray
) -> pa.Table:
    """Pack the arrays into one row per run of equal values in ``labels[group_by]``."""
    offsets = run_offsets(labels[group_by])
    columns = [labels[name][offsets[:-1]] for name in ("block", "shard")]
    columns += [Ragged(values, offsets).to_bytes() for values in tallies]
    return pa.table(columns, names=["block", "shard", "keys", "counts", "leaders"])


def _unpack_key_counts(tallies: pa.Table) -> tuple[np.ndarray, ...]:
    packed = tallies.select(["keys", "counts", "leaders"]).columns
    keys, counts, min_ids = (Ragged.from_bytes(column, np.int64) for column in packed)
    block_ids = np.repeat(tallies["block"].to_numpy(), keys.lengths)
    return keys.values.view(np.uint64), counts.values, min_ids.values, block_ids


def _aggregate_key_counts(tallies: pa.Table) -> pa.Table:
    """Sum a shard's key counts and return the shared keys, grouped by source block."""
    keys, counts, min_ids, block_ids = _unpack_key_counts(tallies)
    order = argsort_hashes(keys)
    offsets = run_offsets(keys[order])
    group_ids = np.empty_like(order)
    group_ids[order] = Ragged(order, offsets).rows
    totals = np.add.reduceat(counts[order], offsets[:-1])
    global_min_ids = np.minimum.reduceat(min_ids[order], offsets[:-1])
    shared = np.flatnonzero((totals > 1)[group_ids])
    labels = {
        "block": block_ids[shared],
        "shard": np.full(len(shared), tallies["shard"][0].as_py()),
    }
    return _pack_key_counts(
        "block",
        labels,
        keys[shared],
        totals[group_ids[shared]],
        global_min_ids[group_ids[shared]],
    )


def map_with_shared_keys(
    rows: DataFrame,
    n_keys: int,
    key_fn: Callable[[pa.Table], Ragged],
    map_fn: Callable[[pa.Table, SharedKeys], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of ``rows`` and its shared keys.

    ``rows`` must have a unique ``id``, and ``n_keys`` is the approximate total number of keys.
    ``key_fn`` must return each row's keys as distinct, uniformly distributed 64-bit hashes.
    """
    n_blocks = max(2, math.ceil(n_keys / KEYS_PER_BLOCK))
    shard_width = np.uint64(2**64 // n_blocks + 1)

    def count_keys(block: pa.Table) -> pa.Table:
        keys = key_fn(block)
        order = argsort_hashes(keys.values)
        offsets = run_offsets(keys.values[order])
        distinct_keys = keys.values[order[offsets[:-1]]]
        row_ids = np.repeat(block["id"].to_numpy(), keys.lengths)[order]
        labels = {
            "block": np.full(len(distinct_keys), block["block"][0].as_py()),
            "shard": (distinct_keys // shard_width).view(np.int64),
        }
        min_ids = np.minimum.reduceat(row_ids, offsets[:-1])
        return _pack_key_counts(
            "shard", labels, distinct_keys, np.diff(offsets), min_ids
        )

    def map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        keys = key_fn(block)
        shared_keys, counts, min_ids, _ = _unpack_key_counts(totals)
        positions, sorted_indices = HashSet(shared_keys).find(keys.values)
        indices = shared_keys.argsort()[sorted_indices]
        return map_fn(
            block,
            SharedKeys(
                keys.at(positions), counts[indices], min_ids[indices], keys.lengths
            ),
        )

    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    ).groupBy("block")
    totals = (
        blocks.applyInArrow(count_keys, _KEY_COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_aggregate_key_counts, _KEY_COUNTS_SCHEMA)
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(map_block, schema)
