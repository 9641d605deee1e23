"""Distributed union-find for the connected components of a graph with 64-bit node ids.

In each round, tasks merge blocks of edges in memory. When blocks assign an id to different roots,
edges between those roots are passed to the next round. Roots are chosen by a hash reseeded every
round, which eliminates a constant fraction of them, so even a long chain converges in a
logarithmic number of rounds.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import mix64
from starcast.llm.frames import store
from starcast.operators.skew import skew_join

LINKS_PER_BLOCK = 250_000
EDGE_SCHEMA = "id long, root long"


def compute_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (n_rows := n_rows + len(batch)) >= size:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], size: int, seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each id with its block-local root: the minimum by hash, or by id if unseeded."""
    for block in _iter_blocks(batches, size):
        endpoints = np.concatenate([column.to_numpy() for column in block.columns])
        ranks = (
            endpoints
            if seed is None
            else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        )
        _, first_idx, nodes = np.unique(ranks, return_index=True, return_inverse=True)
        roots = compute_roots(nodes[: len(block)], nodes[len(block) :], len(first_idx))
        yield pa.record_batch(
            {"id": endpoints[first_idx], "root": endpoints[first_idx][roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node in the (id, root) ``edges`` to its component's minimum id, as (id, root)."""
    merge = partial(_merge_blocks, size=LINKS_PER_BLOCK)
    edges = store(edges.select("id", "root"))
    round_mappings = []
    while (n_blocks := math.ceil(edges.count() / LINKS_PER_BLOCK)) > 1:
        contract = partial(merge, seed=len(round_mappings))
        # Merge before the shuffle so that even a high-degree node has at most one edge per block.
        star_edges = edges.mapInArrow(contract, EDGE_SCHEMA).filter(
            F.col("id") != F.col("root")
        )
        merged = star_edges.repartition(2 * n_blocks, "id").mapInArrow(
            contract, EDGE_SCHEMA
        )
        candidate_roots = store(
            merged.groupBy("id").agg(F.collect_set("root").alias("roots"))
        )
        min_root = F.array_min("roots").alias("root")
        round_mappings.append(candidate_roots.select("id", min_root))
        conflicts = candidate_roots.filter(F.size("roots") > 1).select(
            "roots", min_root
        )
        edges = conflicts.select(F.explode("roots").alias("id"), "root").filter(
            "id != root"
        )

    roots = edges.coalesce(1).mapInArrow(partial(merge, seed=None), EDGE_SCHEMA)
    for mapping in reversed(round_mappings):
        joined = skew_join(mapping, roots.toDF("root", "above"), ["root"])
        roots = store(joined.select("id", F.coalesce("above", "root").alias("root")))
    if round_mappings:
        min_ids = roots.groupBy("root").agg(F.min("id").alias("least"))
        roots = skew_join(roots, min_ids, ["root"]).select(
            "id", F.col("least").alias("root")
        )
    return store(roots)
