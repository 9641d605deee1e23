"""Top-k recommendations of unrated businesses from a factor model, without scoring every pair.

For a given user, businesses are ranked by ``appeal``: the business bias plus the dot product of the
user and business factors. Each user is first scored against a shared, fixed-size shortlist, which
sets a score threshold (``bar``). The remaining businesses are bucketed into cells by bias and
factor norm. Each cell's maxima give an upper bound on ``appeal`` for any user (Cauchy-Schwarz), so
a user is joined only with the cells that could exceed the threshold. The result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import lists_to_matrix, split_into_lists
from starcast.operators.factors import FactorModel, dot
from starcast.operators.ordering import top_k_per_key
from starcast.operators.records import PAIR_KEYS
from starcast.operators.skew import join_in_tiles, repartition_for_parallelism
from starcast.sources.storage import materialize

SHORTLIST_SIZE = 1024
BIAS_BANDS = 128
NORM_BANDS = 16
USER_BATCH_SIZE = 1024


def _band_index(name: str, low: float, high: float, bands: int) -> Column:
    return F.floor((F.col(name) - low) / ((high - low) or 1.0) * (bands - 1))


def _assign_cells(businesses: DataFrame) -> DataFrame:
    min_bias, max_bias, max_norm = businesses.agg(
        *map(F.zeroifnull, (F.min("bias"), F.max("bias"), F.max("length")))
    ).first()
    bias_band = _band_index("bias", min_bias, max_bias, BIAS_BANDS)
    norm_band = _band_index("length", 0.0, max_norm, NORM_BANDS)
    return businesses.withColumn("cell", bias_band * NORM_BANDS + norm_band)


def _score_shortlist(
    users: DataFrame, shortlist: pa.Table, cell_bounds: pa.Table, k: int
) -> DataFrame:
    """Add each user's top shortlist ``picks``, threshold (``bar``) and candidate ``cells``."""
    business_ids = shortlist["business_id"].combine_chunks()
    biases = shortlist["bias"].to_numpy()
    business_factors = np.array(shortlist["factors"].to_pylist())
    cell_ids, max_bias, max_norm = (
        cell_bounds[name].to_numpy() for name in ("cell", "bias", "length")
    )
    n_picks = min(k, len(business_ids))

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        user_factors = lists_to_matrix(batch["tastes"])
        scores = biases + user_factors @ business_factors.T
        user_indices = np.repeat(
            np.arange(len(batch)), batch["rated"].value_lengths().fill_null(0)
        )
        scores[user_indices, batch["rated"].flatten().to_numpy()] = -np.inf
        top_indices = scores.argpartition(-n_picks, axis=1)[:, -n_picks:]
        top_indices = np.take_along_axis(
            top_indices, np.argsort(-np.take_along_axis(scores, top_indices, 1)), 1
        )
        top_scores = np.take_along_axis(scores, top_indices, 1)
        threshold = top_scores[:, -1] if n_picks == k else np.full(len(batch), -np.inf)
        is_unrated = np.isfinite(top_scores)
        picks = pa.StructArray.from_arrays(
            [business_ids.take(top_indices[is_unrated]), top_scores[is_unrated]],
            ["business_id", "appeal"],
        )
        is_candidate = (
            max_bias + np.outer(np.linalg.norm(user_factors, axis=1), max_norm)
            > threshold[:, None]
        )
        candidate_cells = cell_ids[np.nonzero(is_candidate)[1]]
        return (
            batch.drop_columns("rated")
            .append_column("picks", split_into_lists(picks, is_unrated.sum(axis=1)))
            .append_column("bar", pa.array(threshold))
            .append_column(
                "cells", split_into_lists(candidate_cells, is_candidate.sum(axis=1))
            )
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), USER_BATCH_SIZE):
                yield score_batch(batch.slice(start, USER_BATCH_SIZE))

    return users.select("user_id", "level", "tastes", "rated").mapInArrow(
        score_partition,
        """user_id string, level double, tastes array<double>,
        picks array<struct<business_id: string, appeal: double>>,
        bar double, cells array<bigint>""",
    )


def _explode_top_picks(scored_users: DataFrame) -> DataFrame:
    exploded = scored_users.select("user_id", "level", F.posexplode("picks"))
    return exploded.select(
        "user_id", "level", "col.*", (F.col("pos") + 1).alias("place")
    )


def _find_candidates_above_threshold(
    scored_users: DataFrame, remaining_businesses: DataFrame, rank: int
) -> DataFrame:
    """Return the businesses in each user's candidate cells that exceed the user's threshold.

    A cell's businesses are replicated according to how many users have it as a candidate. Cells
    with no such users are dropped.
    """
    user_cells = scored_users.select(
        "user_id", "level", "tastes", "bar", F.explode("cells").alias("cell")
    )
    users_per_cell = F.broadcast(
        materialize(user_cells.groupBy("cell").agg(F.count("*").alias("n_visits")))
    )
    sides = (
        side.join(users_per_cell, "cell") for side in (user_cells, remaining_businesses)
    )
    return (
        join_in_tiles(*sides, key="cell", group_size="n_visits", divide_by="user_id")
        .withColumn("appeal", F.col("bias") + dot("tastes", "factors", rank))
        .filter(F.col("appeal") > F.col("bar"))
        .select("user_id", "level", "business_id", "appeal")
    )


def recommend(
    model: FactorModel,
    rated_pairs: DataFrame,
    k: int = 10,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` businesses for every user in the model, excluding ``rated_pairs``.

    The output columns are (user_id, place, business_id, score).
    """
    norm = F.sqrt(dot("factors", "factors", model.rank))
    businesses = model.businesses.withColumn("length", norm)
    upper_bound = (
        F.col("bias") + F.col("length") * model.users.agg(F.avg(norm)).first()[0]
    )
    shortlist = (
        businesses.orderBy(upper_bound.desc(), "business_id")
        .limit(shortlist_size)
        .toArrow()
    )
    shortlist_index = shortlist.select(["business_id"]).append_column(
        "slot", [np.arange(len(shortlist))]
    )
    shortlist_index = F.broadcast(
        rated_pairs.sparkSession.createDataFrame(shortlist_index)
    )
    remaining_businesses = _assign_cells(businesses).join(
        shortlist_index, "business_id", "left_anti"
    )
    bound_aggs = F.max("bias").alias("bias"), F.max("length").alias("length")
    cell_bounds = remaining_businesses.groupBy("cell").agg(*bound_aggs).toArrow()

    rated_indices = (
        rated_pairs.join(shortlist_index, "business_id")
        .groupBy("user_id")
        .agg(F.collect_set("slot").alias("rated"))
    )
    users = model.users.select(
        "user_id",
        (F.col("bias") + model.mean).alias("level"),
        F.col("factors").alias("tastes"),
    )
    users = repartition_for_parallelism(users, "user_id").join(
        rated_indices, "user_id", "left"
    )
    scored_users = materialize(_score_shortlist(users, shortlist, cell_bounds, k))

    resolved_users = scored_users.filter(F.size("cells") == 0)
    pending_users = scored_users.filter(F.size("cells") > 0)
    candidates = _find_candidates_above_threshold(
        pending_users, remaining_businesses, model.rank
    )
    unrated_candidates = candidates.join(
        rated_pairs.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti"
    )
    all_candidates = (
        _explode_top_picks(pending_users).drop("place").unionByName(unrated_candidates)
    )
    reranked = top_k_per_key(
        all_candidates, ["user_id"], [F.desc("appeal"), "business_id"], k
    )
    score = (F.col("level") + F.col("appeal")).alias("score")
    return (
        _explode_top_picks(resolved_users)
        .unionByName(reranked)
        .select("user_id", "place", "business_id", score)
    )
