"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

A k-d tree partitions the space into cells with similar point counts. Each point first searches its
own cell to get a search radius, then searches only the other cells that intersect that radius.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ordering import top_k_per_key
from starcast.operators.skew import skew_join, repartition_for_parallelism
from starcast.sources.storage import materialize

POINTS_PER_CELL = 1024
SAMPLES_PER_CELL = 32
QUERIES_PER_GROUP = 65_536
MAX_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _Cells:
    """A balanced k-d tree in heap order: node i splits on ``axes[i]`` at ``cuts[i]``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, points: DataFrame, columns: Sequence[str], points_per_cell: int
    ) -> "_Cells":
        """Build the tree by repeatedly splitting a sample at its highest-variance axis's median.

        The depth grows with the number of points, but is capped so that the collected sample fits
        within ``spark.driver.maxResultSize``.
        """
        n_points = max(points.count(), 1)
        depth = max(0, math.ceil(math.log2(n_points / points_per_cell)))
        spark_conf = points.sparkSession.sparkContext._jsc.sc().conf()
        max_bytes = (
            spark_conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or math.inf
        )
        while depth and 2 * 8 * len(columns) * (SAMPLES_PER_CELL << depth) > max_bytes:
            depth -= 1
        sample_size = SAMPLES_PER_CELL << depth
        sample = points.select(*columns).sample(
            min(1.0, sample_size / n_points), seed=0
        )
        axes = np.zeros(1 << depth, dtype=int)
        cuts = np.zeros(1 << depth)
        points_by_node = {
            1: np.column_stack(sample.limit(2 * sample_size).toArrow().columns)
        }
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, cuts)

    def within_reach(self, points: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return a row per point and ``cell``: its own cell and any closer than its ``radius``."""
        depth = self.depth
        axes = self.axes
        cuts = self.cuts

        def traverse_tree(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coordinates = np.column_stack([batch[name] for name in columns])
                sq_radius = batch["radius"].to_numpy() ** 2
                row = np.arange(len(batch))
                node = np.ones(len(batch), dtype=int)
                sq_offsets = np.zeros_like(coordinates)
                for _ in range(depth):
                    offset = coordinates[row, axes[node]] - cuts[node]
                    near_child = 2 * node + (offset > 0)
                    far_sq_offsets = sq_offsets.copy()
                    far_sq_offsets[np.arange(len(row)), axes[node]] = offset**2
                    crosses_split = far_sq_offsets.sum(axis=1) < sq_radius[row]
                    row = np.concatenate([row, row[crosses_split]])
                    node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
                    sq_offsets = np.concatenate(
                        [sq_offsets, far_sq_offsets[crosses_split]]
                    )
                yield batch.take(row).append_column("cell", pa.array(node))

        return points.mapInArrow(
            traverse_tree, points.withColumn("cell", F.lit(0).cast("long")).schema
        )


def _search_cells(
    queries: DataFrame, targets: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Return up to ``k`` nearest targets within the query's ``radius``, per query and cell."""

    def search_cell(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        query_coords, target_coords = (
            np.column_stack([side[c] for c in columns])
            for side in (query_table, target_table)
        )
        n_neighbours = min(k, len(target_coords))
        nearest = np.zeros((len(query_coords), n_neighbours), dtype=int)
        half_sq_norms = (target_coords**2).sum(axis=1) / 2
        batch_size = max(1, MAX_DISTANCES_PER_BATCH // max(len(target_coords), 1))
        for start in range(0, len(query_coords) if n_neighbours else 0, batch_size):
            distance_proxy = (
                half_sq_norms
                - query_coords[start : start + batch_size] @ target_coords.T
            )
            nearest[start : start + batch_size] = distance_proxy.argpartition(
                n_neighbours - 1, axis=1
            )[:, :n_neighbours]
        distance = np.linalg.norm(
            target_coords[nearest] - query_coords[:, None], axis=2
        )
        row, col = np.nonzero(distance < query_table["radius"].to_numpy()[:, None])
        return pa.table(
            {
                "id": query_table["id"].take(row),
                "neighbour_id": target_table["id"].take(nearest[row, col]),
                "distance": distance[row, col],
            }
        )

    # Hash each cell's queries into groups of bounded size and replicate its targets to every group.
    n_groups = F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("n_groups")
    group_counts = materialize(queries.groupBy("cell").agg(n_groups))
    hashed_group = F.pmod(F.xxhash64("id"), F.col("n_groups"))
    all_groups = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_groups") - 1))
    query_groups = skew_join(queries, group_counts, ["cell"], "inner").withColumn(
        "group", hashed_group
    )
    target_groups = skew_join(targets, group_counts, ["cell"], "inner").withColumn(
        "group", all_groups
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    keys = ("cell", "group")
    target_groups = target_groups.select(
        *(F.col(name).alias(name) for name in (*keys, "id", *columns))
    )
    query_groups, target_groups = (
        repartition_for_parallelism(side, *keys).groupBy(*keys)
        for side in (query_groups, target_groups)
    )
    schema = "id string, neighbour_id string, distance double"
    return query_groups.cogroup(target_groups).applyInArrow(search_cell, schema)


def nearest_neighbours(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 10,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each row's exact ``k`` nearest neighbours as (key, place, neighbour_id, distance).

    Distances are Euclidean, and a row is never its own neighbour. Any number of rows may have the
    same coordinates. Each distinct point is queried once, and only ``k + 1`` of its rows are kept
    as candidates, since no neighbour list can use more.
    """
    points_df = materialize(points.select(F.col(key).alias("id"), *columns))
    candidates = materialize(top_k_per_key(points_df, columns, ["id"], k + 1))
    kd_tree = _Cells.fit(candidates, columns, points_per_cell)
    targets = materialize(
        kd_tree.within_reach(candidates.withColumn("radius", F.lit(0.0)), columns)
    )
    queries = targets.filter(F.col("place") == 1).drop("place", "radius")

    unbounded_queries = queries.withColumn("radius", F.lit(math.inf))
    same_cell_matches = materialize(
        _search_cells(unbounded_queries, targets, columns, k + 1)
    )
    radius = F.when(F.count("*") > k, F.max("distance")).otherwise(math.inf)
    radii = same_cell_matches.groupBy("id").agg(radius.alias("radius"))
    bounded_queries = queries.withColumnRenamed("cell", "home").join(radii, "id")
    cross_cell_queries = materialize(
        kd_tree.within_reach(bounded_queries, columns).filter(
            F.col("cell") != F.col("home")
        )
    )
    cross_cell_matches = _search_cells(cross_cell_queries, targets, columns, k + 1)

    neighbour_lists = (
        top_k_per_key(
            same_cell_matches.unionByName(cross_cell_matches),
            ["id"],
            ["distance", "neighbour_id"],
            k + 1,
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
        .join(queries, "id")
        .select(*columns, "nearest")
    )
    excluding_self = F.filter(
        "nearest", lambda entry: entry["neighbour_id"] != F.col("id")
    )
    return (
        skew_join(points_df, neighbour_lists, columns, "inner")
        .select(F.col("id").alias(key), F.posexplode(F.slice(excluding_self, 1, k)))
        .select(
            key, (F.col("pos") + 1).alias("place"), "col.neighbour_id", "col.distance"
        )
    )
