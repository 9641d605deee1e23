"""Data quality jobs that report missing records, duplicates, leakage and skew in input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import finite_or_null
from starcast.operators.categories import join_categories
from starcast.operators.codes import id_universe
from starcast.operators.records import (
    PAIR_KEYS,
    SIDE_ID_COLUMNS,
    explode_by_side,
    labelled,
    get_latest_per_key,
    find_superseded_records,
    union_all,
)
from starcast.operators.skew import find_hot_keys, skew_join
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table

# Maps each side to its profile table and that table's average stars column.
_PROFILE_SOURCES = {
    "user": ("user_profiles", "average_stars"),
    "business": ("businesses", "stars"),
}
_ENTITY_KEYS = ["side", "entity_id"]

# A heavy hitter has at least 1% of the rows. The cutoff is set lower to cover the sketch's error.
HEAVY_HITTER_SHARE = 0.009
HEAVY_HITTER_SKETCH_SIZE = 3_000

# The HyperLogLog sketch for category reach has 2**14 registers, for a standard error of 0.8%.
REACH_SKETCH_PRECISION = 14


def _read_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, table).select(
            F.lit(side).alias("side"),
            F.col(SIDE_ID_COLUMNS[side]).alias("entity_id"),
            "line_no",
            finite_or_null(stars_col).alias("stated_stars"),
            F.col("review_count").alias("stated_count"),
        )
        for side, (table, stars_col) in _PROFILE_SOURCES.items()
    )


def _filter_missing_profiles(ids: DataFrame, data_dir: str) -> DataFrame:
    profile_ids = (
        _read_profile_records(ids.sparkSession, data_dir)
        .select(*_ENTITY_KEYS)
        .distinct()
    )
    return ids.join(profile_ids, _ENTITY_KEYS, "left_anti").select(*ids.columns)


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose activity is excluded from the feature tables because they have no profile."""
    sides_by_table = {
        "checkins": ["business"],
        "tips": SIDE_ID_COLUMNS,
        "photos": ["business"],
        "reviews": SIDE_ID_COLUMNS,
    }
    activity_ids = union_all(
        read_table(spark, data_dir, table)
        .select(F.lit(table), F.lit(side), SIDE_ID_COLUMNS[side])
        .toDF("table_name", *_ENTITY_KEYS)
        for table, sides in sides_by_table.items()
        for side in sides
    )
    counts = activity_ids.groupBy("table_name", *_ENTITY_KEYS).agg(
        F.count("*").alias("n_rows")
    )
    return _filter_missing_profiles(counts, data_dir)


def cold_start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List training or holdout ids without a profile, with counts of the rows missing features."""
    ratings = read_table(spark, data_dir, "train_ratings")
    pairs = read_table(spark, data_dir, "holdout_pairs")
    return _filter_missing_profiles(id_universe(ratings, pairs), data_dir)


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records superseded by a later one with the same key, and whether their values differ."""
    keys_by_table = {
        "businesses": ["business_id"],
        "user_profiles": ["user_id"],
        "checkins": ["business_id"],
        "train_ratings": PAIR_KEYS,
    }
    tables = {name: read_table(spark, data_dir, name) for name in keys_by_table}
    tables["train_ratings"] = labelled(tables["train_ratings"])
    return union_all(
        find_superseded_records(tables[name], keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in keys_by_table.items()
    )


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout pairs leaked into training data or reviews, which understates holdout error."""
    holdout = read_table(spark, data_dir, "holdout_pairs")
    ratings = read_table(spark, data_dir, "train_ratings").select(*PAIR_KEYS, "stars")
    reviews = read_table(spark, data_dir, "reviews").select(
        *PAIR_KEYS, "stars", "review_id"
    )
    holdout_keys = materialize(holdout.select(*PAIR_KEYS).distinct())
    ratings, reviews = (
        skew_join(df, holdout_keys, PAIR_KEYS, "left_semi") for df in (ratings, reviews)
    )
    counts_by_label = materialize(
        union_all([ratings, reviews.distinct()])
        .groupBy(*PAIR_KEYS, finite_or_null("stars").alias("stars"))
        .agg(
            F.count_if(F.isnull("review_id")).alias("train_rows"),
            F.count("review_id").alias("n_reviews"),
        )
    )
    counts_by_pair = counts_by_label.groupBy(*PAIR_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("train_rows", "n_reviews"))
    )
    exposed_labels = counts_by_label.select(
        *PAIR_KEYS, "stars", F.lit(True).alias("label_exposed")
    )
    hot_keys = find_hot_keys(holdout, PAIR_KEYS)
    leaked_df = skew_join(holdout, counts_by_pair, PAIR_KEYS, "inner", hot_keys)
    flagged_df = skew_join(
        leaked_df, exposed_labels, [*PAIR_KEYS, "stars"], hot=hot_keys
    ).fillna(False, ["label_exposed"])
    return flagged_df.select("line_no", *counts_by_pair.columns, "label_exposed")


def profile_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profile's stars and review count with its ratings to detect stale profiles."""
    observed_stats = (
        explode_by_side(labelled(read_table(spark, data_dir, "train_ratings")), "stars")
        .groupBy(*_ENTITY_KEYS)
        .agg(F.avg("stars").alias("seen_stars"), F.count("*").alias("seen_count"))
    )
    return (
        get_latest_per_key(_read_profile_records(spark, data_dir), _ENTITY_KEYS)
        .drop("line_no")
        .join(observed_stats, _ENTITY_KEYS, "left")
        .fillna(0, ["seen_count"])
        .withColumn("gap", F.col("stated_stars") - F.col("seen_stars"))
        .withColumn("undercounted", F.col("seen_count") > F.col("stated_count"))
    )


def heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ids that account for 1% or more of the ratings, reviews or tips.

    A frequent-items sketch needs only one scan and avoids shuffling the long tail of ids.
    """
    max_items = int(1 / HEAVY_HITTER_SHARE) + 1
    sketches = [
        F.struct(
            F.lit(side).alias("side"),
            F.expr(
                f"approx_top_k({key}, {max_items}, {HEAVY_HITTER_SKETCH_SIZE})"
            ).alias("top"),
        )
        for side, key in SIDE_ID_COLUMNS.items()
    ]
    per_table = union_all(
        read_table(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"),
            F.array(*sketches).alias("sides"),
            F.count("*").alias("table_rows"),
        )
        for table in ("train_ratings", "reviews", "tips")
    )
    return (
        per_table.select("table_name", F.inline("sides"), "table_rows")
        .select("*", F.inline("top").alias("entity_id", "approx_rows"))
        .select("table_name", "side", "entity_id", "approx_rows", "table_rows")
        .filter(F.col("approx_rows") >= HEAVY_HITTER_SHARE * F.col("table_rows"))
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with a rating in each category.

    HyperLogLog sketches are built per business and merged per category, which avoids joining
    individual ratings to categories.
    """
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), REACH_SKETCH_PRECISION)
    per_business = (
        labelled(read_table(spark, data_dir, "train_ratings"))
        .groupBy("business_id")
        .agg(F.count("*").alias("n_ratings"), user_sketch.alias("raters"))
    )
    return (
        join_categories(
            per_business, read_table(spark, data_dir, "businesses"), one_row_each=True
        )
        .groupBy("category")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_users"),
        )
    )
