"""Jobs that encode ids as integers and represent the ratings as a sparse matrix."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import baskets
from starcast.operators.codes import build_codes, decode_ids, encode_ids
from starcast.operators.records import PAIR_KEYS
from starcast.sources.storage import (
    new_version,
    resolve_output_folder,
    publish_table,
    write_table,
)
from starcast.sources.tables import read_tables

_RATINGS_AND_PAIRS = ("train_ratings", "holdout_pairs")


def id_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save zero-based integer codes for all users and businesses in the ratings or holdout pairs."""
    codes = build_codes(*read_tables(spark, data_dir, *_RATINGS_AND_PAIRS))
    return publish_table(codes, resolve_output_folder(spark, "id_codes", output))


def encoded_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the integer-encoded ratings and id mappings, then read back and decode the ratings."""
    ratings, pairs = read_tables(spark, data_dir, *_RATINGS_AND_PAIRS)
    with new_version(
        spark, resolve_output_folder(spark, "encoded_ratings", output)
    ) as folder:
        codes = write_table(build_codes(ratings, pairs), f"{folder}/codes")
        encoded_df = encode_ids(ratings, codes).select("line_no", "uid", "bid", "stars")
        saved_df = write_table(encoded_df, f"{folder}/ratings")
    return decode_ids(saved_df, codes).select(*encoded_df.columns, *PAIR_KEYS)


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated businesses and stars into two arrays, empty if scoring-only."""
    return baskets.build_user_baskets(
        *read_tables(spark, data_dir, *_RATINGS_AND_PAIRS)
    )


def user_basket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user baskets in long format, for when a basket is too large for a single row."""
    ratings, pairs = read_tables(spark, data_dir, *_RATINGS_AND_PAIRS)
    return baskets.build_basket_entries(
        ratings, pairs, owner="user_id", member="business_id"
    )


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters and stars in long format, as basket sizes can be very skewed."""
    ratings, pairs = read_tables(spark, data_dir, *_RATINGS_AND_PAIRS)
    return baskets.build_basket_entries(
        ratings, pairs, owner="business_id", member="user_id"
    )
