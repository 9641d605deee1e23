"""Jobs that profile the 49 user and business features, excluding the two encoded ids."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import feature_stats, features
from starcast.operators.matrix import MEASUREMENTS
from starcast.operators.skew import join_users_and_businesses
from starcast.sources.tables import read_table, read_tables


def _build_feature_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        features.user_features(*read_tables(spark, data_dir, *features.USER_SOURCES)),
        features.business_features(
            *read_tables(spark, data_dir, *features.BUSINESS_SOURCES)
        ),
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each training feature: missing values, range, spread and label correlation."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return feature_stats.summarise_features(
        ratings, *_build_feature_tables(spark, data_dir)
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven percentiles of each feature over the training matrix, to show its tails."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return feature_stats.compute_quantiles(
        ratings, *_build_feature_tables(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training ratings and the pairs to score."""
    ratings, pairs = read_tables(spark, data_dir, "train_ratings", "holdout_pairs")
    return feature_stats.compute_drift(
        ratings, pairs, *_build_feature_tables(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over the training matrix to find redundant features."""
    ratings = read_table(spark, data_dir, "train_ratings")
    matrix = join_users_and_businesses(ratings, *_build_feature_tables(spark, data_dir))
    return feature_stats.compute_correlations(matrix, MEASUREMENTS)
