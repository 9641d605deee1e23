"""Feature statistics over a design matrix. Null and non-finite values count as missing.

A feature belongs to either the user or the business, so its distribution over the matrix equals its
distribution over that side's feature table, weighted by each id's row count. All univariate
statistics are computed that way, without building the matrix.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.numbers import finite_or_null
from starcast.operators.ordering import running_totals
from starcast.operators.records import PAIR_KEYS, create_literal_df, union_all
from starcast.session import run_concurrently
from starcast.sources.storage import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _feature_names(users: DataFrame, businesses: DataFrame) -> DataFrame:
    names = [
        name for name in (*users.columns, *businesses.columns) if name not in PAIR_KEYS
    ]
    return create_literal_df(users.sparkSession, feature=names)


def _weighted_feature_values(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame, **weights: Column
) -> DataFrame:
    """Return (feature, value) rows for each id in ``pairs``, with ``weights`` aggregated per id."""

    def unpivot_features(key: str, table: DataFrame) -> DataFrame:
        feature_cols = [name for name in table.columns if name != key]
        id_weights = pairs.groupBy(key).agg(
            *(expr.alias(name) for name, expr in weights.items())
        )
        values = F.array(*(F.col(name).cast("double") for name in feature_cols))
        return (
            materialize(id_weights.join(table, key, "left"))
            .select(*weights, F.posexplode(values))
            .withColumns(
                {
                    "feature": F.get(F.lit(feature_cols), "pos"),
                    "value": finite_or_null("col"),
                }
            )
            .drop("pos", "col")
        )

    jobs = [
        lambda: unpivot_features("user_id", users),
        lambda: unpivot_features("business_id", businesses),
    ]
    return union_all(run_concurrently(pairs.sparkSession, jobs))


def _weight_if_not_null(weight_col: str) -> Column:
    return F.when(F.col("value").isNotNull(), F.col(weight_col)).otherwise(0)


def _pearson(co_moment: Column, sum_sq_a: Column, sum_sq_b: Column) -> Column:
    ratio = finite_or_null(F.try_divide(co_moment, F.sqrt(sum_sq_a) * F.sqrt(sum_sq_b)))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def summarise_features(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute each feature's counts, mean, standard deviation, range and label correlation.

    Uses two passes, means and then deviations, to avoid losing precision on large values.
    """
    stars = finite_or_null("stars")
    values = _weighted_feature_values(
        ratings,
        users,
        businesses,
        rows=F.count("*"),
        labels=F.count(stars),
        label_mean=F.avg(stars),
        label_variance=F.var_pop(stars),
        label_min=F.min(stars),
        label_max=F.max(stars),
    )
    value = F.col("value")
    n_rows = _weight_if_not_null("rows")
    n_labels = _weight_if_not_null("labels")
    means = values.groupBy("feature").agg(
        F.try_divide(F.sum(n_rows * value), F.sum(n_rows)).alias("mean_value"),
        F.try_divide(F.sum(n_labels * value), F.sum(n_labels)).alias("value_centre"),
        F.try_divide(F.sum(n_labels * F.col("label_mean")), F.sum(n_labels)).alias(
            "label_centre"
        ),
    )

    def has_variance(min_col: str, max_col: str) -> Column:
        return F.min(F.when(n_labels > 0, F.col(min_col))) < F.max(
            F.when(n_labels > 0, F.col(max_col))
        )

    dx = value - F.col("value_centre")
    dy = F.col("label_mean") - F.col("label_centre")
    label_sum_sq = F.sum(n_labels * (dy * dy + F.col("label_variance")))
    correlation = _pearson(
        F.sum(n_labels * dx * dy), F.sum(n_labels * dx * dx), label_sum_sq
    )
    both_vary = has_variance("value", "value") & has_variance("label_min", "label_max")
    sum_sq = F.when(
        F.min(value) < F.max(value), F.sum(n_rows * (value - F.col("mean_value")) ** 2)
    )
    stddev = F.when(
        F.sum(n_rows) > 1, F.sqrt(F.zeroifnull(sum_sq) / (F.sum(n_rows) - 1))
    )
    summary = (
        values.join(F.broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.sum(n_rows).alias("n_present"),
            (F.sum("rows") - F.sum(n_rows)).alias("n_missing"),
            F.max("mean_value").alias("mean_value"),
            stddev.alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.when(both_vary, correlation).alias("label_corr"),
        )
    )
    full_summary = _feature_names(users, businesses).join(summary, "feature", "left")
    return full_summary.fillna(0, ["n_present", "n_missing"])


def _with_cumulative_weights(
    counts: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Drop null values and add each weight's exclusive running sum (``below_``) and ``total_``."""
    non_null = counts.filter(F.col("value").isNotNull())
    totals = non_null.groupBy("feature").agg(
        *(F.sum(c).alias(f"total_{c}") for c in weight_cols)
    )
    running_sum_cols = {f"below_{name}": F.col(name) for name in weight_cols}
    cumulative = running_totals(non_null, ["feature"], ["value"], running_sum_cols)
    return cumulative.join(F.broadcast(totals), "feature")


def compute_quantiles(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles per feature: the lowest value with that share at or below it."""
    values = _weighted_feature_values(ratings, users, businesses, rows=F.count("*"))
    counts = materialize(
        values.groupBy("feature", "value").agg(F.sum("rows").alias("rows"))
    )
    scaled_rank = 100 * (F.col("below_rows") + F.col("rows"))
    total = F.col("total_rows")
    quantiles = [
        F.min(F.when(scaled_rank >= p * total, F.col("value"))) for p in percentiles
    ]
    per_feature = (
        _with_cumulative_weights(counts, ["rows"])
        .groupBy("feature")
        .agg(F.array(*quantiles).alias("cuts"), F.sum("rows").alias("n_present"))
    )
    return (
        _feature_names(users, businesses)
        .join(per_feature, "feature", "left")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("pos", "percentile"))
        .select(
            "feature",
            "percentile",
            F.get("cuts", "pos").alias("cut_value"),
            "n_present",
        )
        .fillna(0, ["n_present"])
    )


def compute_drift(
    ratings: DataFrame, pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute each feature's missing rate and mean in the training and scoring sets, and the exact
    Kolmogorov-Smirnov distance between them on values rounded to six decimals.
    """
    all_pairs = union_all(
        df.select(*PAIR_KEYS, F.lit(is_train).alias("trains"))
        for df, is_train in ((ratings, True), (pairs, False))
    )
    weights = {"train": F.count_if("trains"), "score": F.count_if(~F.col("trains"))}
    counts = materialize(
        _weighted_feature_values(all_pairs, users, businesses, **weights)
        .withColumnRenamed("value", "exact")
        .groupBy("feature", F.round("exact", 6).alias("value"))
        .agg(
            *(F.sum(name).alias(name) for name in weights),
            *(
                F.sum(F.col(name) * F.col("exact")).alias(f"{name}_sum")
                for name in weights
            ),
        )
    )
    n_present = {name: F.sum(_weight_if_not_null(name)) for name in weights}
    summary = counts.groupBy("feature").agg(
        *(
            F.try_divide(F.sum(c) - n_present[c], F.sum(c)).alias(f"{c}_missing")
            for c in weights
        ),
        *(
            F.try_divide(F.sum(f"{c}_sum"), n_present[c]).alias(f"{c}_mean")
            for c in weights
        ),
    )
    train_cdf, score_cdf = (
        F.try_divide(F.col(f"below_{c}") + F.col(c), f"total_{c}") for c in weights
    )
    distances = (
        _with_cumulative_weights(counts, list(weights))
        .groupBy("feature")
        .agg(F.max(F.abs(train_cdf - score_cdf)).alias("ks_distance"))
    )
    feature_names = _feature_names(users, businesses)
    return feature_names.join(summary, "feature", "left").join(
        distances, "feature", "left"
    )


def compute_correlations(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both are present.

    Each task reduces its partition to one set of moments per feature pair. Rows with the same
    missing-value pattern form one dense block, and blocks are merged by their means and deviations
    (Chan's update), which keeps the variance of a constant feature exactly zero.
    """
    n_features = len(features)
    idx_a, idx_b = np.triu_indices(n_features, 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] holds the statistic for feature a over the rows where a and b are present.
        n, mean, sum_sq, co_moment = np.zeros((4, n_features, n_features))
        for batch in batches:
            rows = np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            )
            is_finite = np.isfinite(rows)
            patterns = np.packbits(is_finite, axis=1)
            order = np.lexsort(patterns.T)
            boundaries = (
                np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
            )
            for block_idx in np.split(order, boundaries) if len(order) else ():
                feature_mask = is_finite[block_idx[0]]
                block = np.where(feature_mask, rows[block_idx], 0.0)
                block_mean = block[0] + (block - block[0]).mean(axis=0)
                block -= block_mean
                scatter = block.T @ block
                pair_mask = np.outer(feature_mask, feature_mask)
                delta = pair_mask * (block_mean[:, None] - mean)
                block_weight = len(block_idx) / (n + len(block_idx))
                sum_sq += (
                    pair_mask * np.diag(scatter)[:, None]
                    + delta * delta * n * block_weight
                )
                co_moment += scatter + delta * delta.T * n * block_weight
                mean += delta * block_weight
                n += pair_mask * len(block_idx)
        stats = {"n": n, "mean_a": mean, "mean_b": mean.T}
        stats |= {"squares_a": sum_sq, "squares_b": sum_sq.T, "product": co_moment}
        pairs = {"pair": np.arange(len(idx_a))}
        yield pa.record_batch(
            pairs | {name: stat[idx_a, idx_b] for name, stat in stats.items()}
        )

    partial_moments = matrix.select(
        *(F.col(name).cast("double") for name in features)
    ).mapInArrow(
        compute_partition_moments,
        """pair bigint, n double, mean_a double, mean_b double,
        squares_a double, squares_b double, product double""",
    )
    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    mean_deltas = {
        f"shift_{suffix}": F.col(f"mean_{suffix}")
        - F.sum(n * F.col(f"mean_{suffix}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for suffix in "ab"
    }

    def merge_sum_sq(suffix: str) -> Column:
        has_variance = (F.max(f"squares_{suffix}") > 0) | (
            F.min(f"mean_{suffix}") < F.max(f"mean_{suffix}")
        )
        return F.when(
            has_variance,
            F.sum(F.col(f"squares_{suffix}") + n * F.col(f"shift_{suffix}") ** 2),
        )

    co_moment = F.sum(F.col("product") + n * F.col("shift_a") * F.col("shift_b"))
    correlations = (
        partial_moments.filter(n > 0)
        .withColumns(mean_deltas)
        .groupBy("pair")
        .agg(
            F.sum(n).cast("long").alias("n"),
            _pearson(co_moment, merge_sum_sq("a"), merge_sum_sq("b")).alias(
                "correlation"
            ),
        )
    )
    feature_pairs = create_literal_df(
        matrix.sparkSession,
        pair=range(len(idx_a)),
        feature_a=[features[index] for index in idx_a],
        feature_b=[features[index] for index in idx_b],
    )
    return (
        feature_pairs.join(correlations, "pair", "left").fillna(0, ["n"]).drop("pair")
    )
