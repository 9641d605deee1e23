"""Build the user and business feature tables.

Activity is aggregated per id before it is joined to profiles, so every join here is one-to-one. An
entity with a profile but no activity gets zeros; activity without a matching profile is dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.maps import map_size_or_zero, sum_map_values
from starcast.functions.numbers import mean_or_zero
from starcast.functions.text import days_since, count_csv_fields
from starcast.operators.embedding import CategoryEmbedding, fit_embedding, score_columns
from starcast.operators.records import get_latest_per_key, union_all

# Tenure is measured to a fixed date, not the current date, so features are reproducible.
TENURE_REFERENCE_DATE = date(2022, 4, 1)

# Vote types that a review can receive.
VOTE_TYPES = ("useful", "funny", "cool")

# Compliment counters mapped to c1 to c11. The feature layout repeats "cute" and omits "list".
COMPLIMENT_TYPES = (
    "hot",
    "more",
    "profile",
    "cute",
    "cute",
    "note",
    "plain",
    "cool",
    "funny",
    "writer",
    "photos",
)

# Source tables of each feature table, in the argument order of the function that builds it.
USER_SOURCES = ("user_profiles", "tips", "reviews")
BUSINESS_SOURCES = ("businesses", "checkins", "tips", "photos", "reviews")

USER_VOTE_FEATURES = [
    f"u_{vote}_{stat}" for vote in VOTE_TYPES for stat in ("sum", "avg")
]
BUSINESS_VOTE_FEATURES = [
    f"b_{vote}_{stat}" for vote in VOTE_TYPES for stat in ("sum", "avg")
]
USER_RATING_FEATURES = ["u_star", "u_rate_num"]
USER_SOCIAL_FEATURES = [
    *("u_since", "u_useful", "u_friend", "u_funny", "u_cool", "u_fans", "u_elite"),
    *(f"c{number}" for number in range(1, len(COMPLIMENT_TYPES) + 1)),
]
USER_PROFILE_FEATURES = [*USER_RATING_FEATURES, *USER_SOCIAL_FEATURES]
BUSINESS_PROFILE_FEATURES = ["b_star", "b_rate_num", "b_categories", "b_time"]
CHECKIN_FEATURES = ["b_checkin_sum", "b_checkin_avg"]
BUSINESS_ACTIVITY_FEATURES = [
    *CHECKIN_FEATURES,
    "b_tip",
    "b_photo",
    *BUSINESS_VOTE_FEATURES,
]

USER_FEATURES = [
    *USER_RATING_FEATURES,
    "u_tip",
    *USER_VOTE_FEATURES,
    *USER_SOCIAL_FEATURES,
]
BUSINESS_FEATURES = [
    *BUSINESS_PROFILE_FEATURES,
    *BUSINESS_ACTIVITY_FEATURES,
    *score_columns(),
]


def _select_with_counter(
    df: DataFrame, key: str, counter_col: str, *measures: Column
) -> DataFrame:
    return df.select(key, F.lit(1).cast("long").alias(counter_col), *measures)


def _vote_columns(prefix: str) -> list[Column]:
    return [F.col(vote).alias(f"{prefix}_{vote}_sum") for vote in VOTE_TYPES]


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column per key in one shuffle. Nulls count as 0."""
    combined = union_all(dfs)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name != key
    )
    return combined.groupBy(key).agg(*totals)


def aggregate_business_activity(
    tips: DataFrame, photos: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count tips, photos and reviews and sum each vote type per business."""
    return sum_by_key(
        "business_id",
        _select_with_counter(tips, "business_id", "b_tip"),
        _select_with_counter(photos, "business_id", "b_photo"),
        _select_with_counter(reviews, "business_id", "b_reviews", *_vote_columns("b")),
    )


def aggregate_user_activity(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count tips and reviews and sum each vote type per user."""
    return sum_by_key(
        "user_id",
        _select_with_counter(tips, "user_id", "u_tip"),
        _select_with_counter(reviews, "user_id", "u_reviews", *_vote_columns("u")),
    )


def with_vote_means(totals: DataFrame, prefix: str) -> DataFrame:
    """Add each vote type's mean per review to the user ("u") or business ("b") activity totals."""
    return totals.withColumns(
        {
            f"{prefix}_{vote}_avg": mean_or_zero(
                f"{prefix}_{vote}_sum", f"{prefix}_reviews"
            )
            for vote in VOTE_TYPES
        }
    )


def build_checkin_features(checkins: DataFrame) -> DataFrame:
    """Compute total check-ins and mean per listed time slot from each business's latest record."""
    checkin_totals = checkins.select(
        "line_no",
        "business_id",
        sum_map_values("time_slots").alias("b_checkin_sum"),
        map_size_or_zero("time_slots").alias("n_slots"),
    )
    return get_latest_per_key(checkin_totals, ["business_id"]).select(
        "business_id",
        "b_checkin_sum",
        mean_or_zero("b_checkin_sum", "n_slots").alias("b_checkin_avg"),
    )


def build_business_profile_features(businesses: DataFrame) -> DataFrame:
    """Compute the four profile features for every business record, keeping ``categories``."""
    return businesses.select(
        "line_no",
        "business_id",
        F.col("stars").alias("b_star"),
        F.col("review_count").alias("b_rate_num"),
        count_csv_fields("categories").alias("b_categories"),
        map_size_or_zero("open_hours").alias("b_time"),
        "categories",
    )


def build_user_profile_features(
    users: DataFrame,
    as_of: date = TENURE_REFERENCE_DATE,
    compliments: Sequence[str] = COMPLIMENT_TYPES,
) -> DataFrame:
    """Compute the 20 profile features for every user record, reducing friend lists to counts."""
    return users.select(
        "line_no",
        "user_id",
        F.col("average_stars").alias("u_star"),
        F.col("review_count").alias("u_rate_num"),
        days_since("member_since", as_of).alias("u_since"),
        count_csv_fields("friends").alias("u_friend"),
        count_csv_fields("elite").alias("u_elite"),
        *(F.col(name).alias(f"u_{name}") for name in (*VOTE_TYPES, "fans")),
        *(
            F.col(f"compliment_{kind}").alias(f"c{n}")
            for n, kind in enumerate(compliments, 1)
        ),
    )


def join_activity(profiles: DataFrame, key: str, *totals: DataFrame) -> DataFrame:
    """Left join per-id totals to the profiles, filling missing totals with zero."""
    for table in totals:
        metric_cols = [name for name in table.columns if name != key]
        profiles = profiles.join(table, key, "left").fillna(0, metric_cols)
    return profiles


def business_features(
    businesses: DataFrame,
    checkins: DataFrame,
    tips: DataFrame,
    photos: DataFrame,
    reviews: DataFrame,
    embedding: CategoryEmbedding | None = None,
) -> DataFrame:
    """Build one row of 22 features per business with a profile. Fits ``embedding`` if omitted."""
    embedding = embedding or fit_embedding(businesses)
    profiles = get_latest_per_key(
        build_business_profile_features(businesses), ["business_id"]
    )
    enriched = join_activity(
        embedding.transform(profiles),
        "business_id",
        build_checkin_features(checkins),
        aggregate_business_activity(tips, photos, reviews),
    )
    return with_vote_means(enriched, "b").select(
        "business_id",
        *BUSINESS_PROFILE_FEATURES,
        *BUSINESS_ACTIVITY_FEATURES,
        *embedding.columns,
    )


def user_features(
    users: DataFrame,
    tips: DataFrame,
    reviews: DataFrame,
    as_of: date = TENURE_REFERENCE_DATE,
    compliments: Sequence[str] = COMPLIMENT_TYPES,
) -> DataFrame:
    """Build one row of 27 features per user with a profile."""
    profiles = get_latest_per_key(
        build_user_profile_features(users, as_of, compliments), ["user_id"]
    )
    enriched = join_activity(
        profiles, "user_id", aggregate_user_activity(tips, reviews)
    )
    return with_vote_means(enriched, "u").select("user_id", *USER_FEATURES)
