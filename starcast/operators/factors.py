"""Bias and matrix factorization models, fitted by alternating business and user updates.

MLlib's ``ALS`` has no bias terms, needs 32-bit ids and holds all ratings of a business in one task.
Here each update is a salted join followed by an aggregation, which spreads hot keys across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import clamp_stars, hash_to_unit_interval
from starcast.operators.batches import matrix_to_lists, lists_to_matrix
from starcast.operators.records import PAIR_KEYS, SIDE_ID_COLUMNS, union_all
from starcast.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    join_users_and_businesses,
    sum_wide_terms,
)
from starcast.sources import storage

# Sweeps in one query reuse the ratings shuffles; materializing the result then truncates lineage.
SWEEPS_PER_QUERY = 2


def _run_alternating_updates(
    ratings: DataFrame,
    initial_params: dict[str, Column],
    update_fn: Callable[[DataFrame, str, HotKeys], DataFrame],
    sweeps: int,
) -> tuple[DataFrame, DataFrame]:
    """Update businesses and then users, ``sweeps`` times, and return (users, businesses).

    ``update_fn`` receives the ratings joined to the other side's parameters, the id column to fit
    and its hot keys. ``initial_params`` provides the user parameters for the first update.
    """
    hot_keys = {key: find_hot_keys(ratings, [key]) for key in PAIR_KEYS}

    def join_params(key: str, params: DataFrame) -> DataFrame:
        return skew_join(
            ratings, params.select(key, *initial_params), [key], hot=hot_keys[key]
        )

    businesses = update_fn(
        ratings.withColumns(initial_params), "business_id", hot_keys["business_id"]
    )
    for sweep in range(1, sweeps + 1):
        if sweep % SWEEPS_PER_QUERY == 0 or sweep == sweeps:
            businesses = storage.materialize(businesses)
        users = update_fn(
            join_params("business_id", businesses), "user_id", hot_keys["user_id"]
        )
        if sweep < sweeps:
            businesses = update_fn(
                join_params("user_id", users), "business_id", hot_keys["business_id"]
            )
    return users, businesses


def _mean_stars(ratings: DataFrame) -> float | None:
    return ratings.agg(F.avg("stars")).first()[0]


def fit_biases(ratings: DataFrame, damping: float = 3.0, sweeps: int = 10) -> DataFrame:
    """Fit user and business biases relative to the global mean, each controlling for the other.

    ``ratings`` must be materialized, with one row per pair. ``damping`` acts like that many extra
    zero-bias ratings. Returns (side, entity_id, n_ratings, bias, global_mean).
    """
    global_mean = F.lit(_mean_stars(ratings)).cast("double")

    def update_biases(df: DataFrame, key: str, _: HotKeys) -> DataFrame:
        bias = F.sum(F.col("stars") - global_mean - F.col("bias")) / (
            F.count("*") + damping
        )
        return df.groupBy(key).agg(F.count("*").alias("n_ratings"), bias.alias("bias"))

    bias_tables = _run_alternating_updates(
        ratings, {"bias": F.lit(0.0)}, update_biases, sweeps
    )
    return union_all(
        table.select(
            F.lit(side).alias("side"),
            F.col(key).alias("entity_id"),
            "n_ratings",
            "bias",
        )
        for (side, key), table in zip(SIDE_ID_COLUMNS.items(), bias_tables)
    ).withColumn("global_mean", global_mean)


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two arrays of length ``rank``, unrolled to allow codegen."""
    return sum(F.col(left)[index] * F.col(right)[index] for index in range(rank))


@dataclass(frozen=True)
class FactorModel:
    """The global mean rating, plus (id, bias, factors) tables for users and businesses."""

    mean: float
    rank: int
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known_user``, ``known_business`` and ``prediction``. Unseen ids contribute zero."""
        users = self.users.toDF("user_id", "user_bias", "tastes")
        businesses = self.businesses.toDF("business_id", "business_bias", "traits")
        terms = (
            F.col("user_bias"),
            F.col("business_bias"),
            dot("tastes", "traits", self.rank),
        )
        return join_users_and_businesses(pairs, users, businesses).select(
            *pairs.columns,
            F.col("user_bias").isNotNull().alias("known_user"),
            F.col("business_bias").isNotNull().alias("known_business"),
            clamp_stars(self.mean + sum(map(F.zeroifnull, terms))).alias("prediction"),
        )

    def save(self, folder: str) -> "FactorModel":
        """Write both tables to a new folder and return a model backed by the saved tables."""
        metadata = {"mean": self.mean, "rank": self.rank}
        users = storage.write_table(
            self.users.withMetadata("bias", metadata), f"{folder}/users"
        )
        businesses = storage.write_table(self.businesses, f"{folder}/businesses")
        return FactorModel(self.mean, self.rank, users, businesses)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Load a model written by :meth:`save`."""
        users = spark.read.parquet(f"{folder}/users")
        metadata = users.schema["bias"].metadata
        businesses = spark.read.parquet(f"{folder}/businesses")
        return cls(metadata["mean"], metadata["rank"], users, businesses)


def _solve_ridge_batch(
    grams: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve a batch of small ridge regressions, robust to the magnitude of the ratings.

    With an extreme rating, the penalty is lost to rounding error. Each system is therefore scaled
    to a unit diagonal and given a jitter just above rounding error. Overflowed systems yield zeros.
    """
    is_finite = np.isfinite(grams).all(axis=(1, 2)) & np.isfinite(moments).all(axis=1)
    systems = grams[is_finite] + np.diag(penalties)
    scale = systems.diagonal(axis1=1, axis2=2) ** -0.5
    scaled = systems * scale[:, :, None] * scale[:, None, :] + 1e-12 * np.eye(
        len(penalties)
    )
    solutions = np.zeros_like(moments)
    targets = (moments[is_finite] * scale)[:, :, None]
    solutions[is_finite] = scale * np.linalg.solve(scaled, targets)[:, :, 0]
    return solutions


def fit_factors(
    ratings: DataFrame,
    rank: int = 8,
    bias_penalty: float = 2.0,
    factor_penalty: float = 8.0,
    sweeps: int = 3,
) -> FactorModel:
    """Fit biases and factors by alternating least squares, one ridge regression per id and update.

    ``ratings`` must be materialized, with one row per pair.
    """
    global_mean = _mean_stars(ratings)
    if global_mean is None:
        raise ValueError("there is no rating with finite stars to learn from")
    row_idx, col_idx = np.triu_indices(rank + 1)
    penalties = np.array([bias_penalty, *[factor_penalty] * rank])
    regressors = ["1.0D", *(f"factors[{index}]" for index in range(rank))]
    gram_terms = {
        f"gram_{i}_{j}": f"{regressors[i]} * {regressors[j]}"
        for i, j in zip(row_idx, col_idx)
    }
    moment_terms = {
        f"moment_{i}": f"{term} * target" for i, term in enumerate(regressors)
    }
    array_exprs = (
        f"array({', '.join(gram_terms)}) AS gram",
        f"array({', '.join(moment_terms)}) AS moments",
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            systems = np.empty((len(batch), rank + 1, rank + 1))
            upper_triangle = lists_to_matrix(batch["gram"])
            systems[:, row_idx, col_idx] = systems[:, col_idx, row_idx] = upper_triangle
            solution = _solve_ridge_batch(
                systems, lists_to_matrix(batch["moments"]), penalties
            )
            fitted = batch.select([0]).append_column("bias", pa.array(solution[:, 0]))
            yield fitted.append_column("factors", matrix_to_lists(solution[:, 1:]))

    def update_factors(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
        df = df.withColumn("target", F.col("stars") - global_mean - F.col("bias"))
        return (
            sum_wide_terms(df, key, gram_terms | moment_terms, hot_keys)
            .selectExpr(key, *array_exprs)
            .mapInArrow(
                solve_partition, f"{key} string, bias double, factors array<double>"
            )
        )

    initial_factors = F.array(
        *(hash_to_unit_interval("user_id", F.lit(index)) - 0.5 for index in range(rank))
    )
    initial_params = {"bias": F.lit(0.0), "factors": initial_factors}
    return FactorModel(
        global_mean,
        rank,
        *_run_alternating_updates(ratings, initial_params, update_factors, sweeps),
    )
