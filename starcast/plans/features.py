"""Jobs that build the feature tables, the design matrices and additional candidate features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.maps import map_size_or_zero, max_entry_by_value, sum_map_values
from starcast.functions.numbers import mean_or_zero
from starcast.operators import features, rating_features
from starcast.operators.matrix import FeatureTables
from starcast.operators.records import get_latest_per_key
from starcast.sources.storage import (
    resolve_output_folder,
    publish_table,
    create_scratch_folder,
)
from starcast.sources.tables import read_inputs, read_table, read_tables


def business_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 22 business features: profile, check-ins, tips, photos, votes and categories."""
    features_df = features.business_features(
        *read_tables(spark, data_dir, *features.BUSINESS_SOURCES)
    )
    return publish_table(
        features_df, resolve_output_folder(spark, "business_features", output)
    )


def user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 27 user features: profile, tenure, friends, compliments, tips and votes."""
    features_df = features.user_features(
        *read_tables(spark, data_dir, *features.USER_SOURCES)
    )
    return publish_table(
        features_df, resolve_output_folder(spark, "user_features", output)
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: 51 ordered features and a label for each training rating."""
    inputs = read_inputs(spark, data_dir)
    return FeatureTables.build(inputs, create_scratch_folder(spark)).training_matrix(
        inputs.train_ratings
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring matrix with the same 51 features as training, including cold starts."""
    inputs = read_inputs(spark, data_dir)
    return FeatureTables.build(inputs, create_scratch_folder(spark)).scoring_matrix(
        inputs.holdout_pairs
    )


def checkin_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each business's latest check-in record: total, mean and peak hour of the week."""
    checkins = read_table(spark, data_dir, "checkins").withColumn(
        "peak", max_entry_by_value("time_slots")
    )
    summaries = checkins.select(
        "line_no",
        "business_id",
        map_size_or_zero("time_slots").alias("n_slots"),
        sum_map_values("time_slots").alias("total_visits"),
        F.col("peak.key").alias("peak_slot"),
        F.col("peak.value").alias("peak_visits"),
    )
    mean_visits = mean_or_zero("total_visits", "n_slots").alias("mean_visits")
    return get_latest_per_key(summaries, ["business_id"]).select(
        "business_id",
        "n_slots",
        "total_visits",
        mean_visits,
        "peak_slot",
        "peak_visits",
    )


def user_favourite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's most frequently rated category and summarise their ratings for it."""
    tables = read_tables(spark, data_dir, "train_ratings", "businesses")
    return rating_features.favourite_categories(*tables)


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and business mean ratings for each training row, excluding its own pair."""
    return rating_features.leave_one_out_means(
        read_table(spark, data_dir, "train_ratings")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and business features as of just before each review was posted."""
    return rating_features.point_in_time_features(
        read_table(spark, data_dir, "reviews")
    )


def friend_rating_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair to score, aggregate the ratings that the user's friends gave the business."""
    tables = read_tables(
        spark, data_dir, "holdout_pairs", "user_profiles", "train_ratings"
    )
    return rating_features.friend_ratings(*tables)
