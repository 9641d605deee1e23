"""Jaccard similarity self-join on user baskets, using prefix filtering (Xiao et al., WWW 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import hash_to_unit_interval
from starcast.operators.ordering import running_totals
from starcast.operators.records import PAIR_KEYS, labelled
from starcast.operators.skew import (
    find_hot_keys,
    join_in_tiles,
    skew_join,
    join_users_and_businesses,
)
from starcast.sources.storage import materialize


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, with a tolerance so that floating-point error cannot inflate the result."""
    return F.ceil(value - 1e-6)


def _rank_entries_by_rarity(ratings: DataFrame, min_basket: int) -> DataFrame:
    """Rank basket entries rarest first, adding basket ``size`` and ``remaining`` (suffix length)."""
    entries = materialize(labelled(ratings).select(*PAIR_KEYS).distinct())
    basket_sizes = entries.groupBy("user_id").agg(F.count("*").alias("size"))
    popularity = entries.groupBy("business_id").agg(F.count("*").alias("n_raters"))
    eligible_users = basket_sizes.filter(F.col("size") >= min_basket)
    entries_with_counts = join_users_and_businesses(
        entries, eligible_users, popularity, "inner"
    )
    ranked = running_totals(
        entries_with_counts.withColumn(
            "rank", F.col("n_raters") + hash_to_unit_interval("business_id")
        ),
        ["user_id"],
        ["rank", "business_id"],
        {"before": F.lit(1)},
        find_hot_keys(entries, ["user_id"]),
    )
    remaining = (F.col("size") - F.col("before")).alias("remaining")
    return materialize(ranked.select(*PAIR_KEYS, "n_raters", "size", remaining))


def find_similar_user_pairs(
    ratings: DataFrame, min_jaccard: float = 0.5, min_basket: int = 5
) -> DataFrame:
    """Return every (user_a, user_b, n_shared, jaccard) pair at or above ``min_jaccard``.

    The result is exact. With baskets sorted by ascending business frequency, two sufficiently
    similar baskets must share an entry in their prefixes. Only the prefixes are joined, so a very
    popular business sorts last and generates no candidates, whereas MinHash would put all its
    raters in one bucket. Candidates are then verified by joining their full baskets.
    """
    entries = _rank_entries_by_rarity(ratings, min_basket)
    other_entries = entries.withColumnsRenamed(
        {"user_id": "other", "size": "other_size", "remaining": "other_remaining"}
    )
    size = F.col("size")
    other_size = F.col("other_size")
    min_overlap_ratio = min_jaccard / (1 + min_jaccard)
    index_prefixes = entries.filter(
        F.col("remaining") >= _ceil_with_tolerance(2 * min_overlap_ratio * size)
    )
    probe_prefixes = other_entries.filter(
        F.col("other_remaining") >= _ceil_with_tolerance(min_jaccard * other_size)
    )
    candidates = (
        join_in_tiles(
            probe_prefixes,
            index_prefixes,
            "business_id",
            group_size="n_raters",
            divide_by="other",
        )
        .filter(
            (size < other_size)
            | ((size == other_size) & (F.col("user_id") < F.col("other")))
        )
        .filter(
            F.least("remaining", "other_remaining")
            >= _ceil_with_tolerance(min_overlap_ratio * (size + other_size))
        )
        .select("user_id", "other", (size + other_size).alias("both_sizes"))
        .distinct()
    )
    jaccard = F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
    return (
        skew_join(entries.select(*PAIR_KEYS), candidates, ["user_id"], "inner")
        .join(other_entries, ["other", "business_id"], "left_semi")
        .groupBy("user_id", "other", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .filter(jaccard >= min_jaccard)
        .select(
            F.least("user_id", "other").alias("user_a"),
            F.greatest("user_id", "other").alias("user_b"),
            "n_shared",
            jaccard.alias("jaccard"),
        )
    )
