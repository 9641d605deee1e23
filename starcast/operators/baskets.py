"""The sparse rating matrix, grouped by user or business. Ids without ratings get empty baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ordering import running_totals
from starcast.operators.records import current_ratings, union_all
from starcast.operators.skew import find_hot_keys, skew_join
from starcast.sources.storage import materialize


def _distinct_ids(ratings: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    return ratings.select(key).union(pairs.select(key)).distinct()


def build_user_baskets(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (user_id, basket_size, business_ids, stars) per user, with arrays sorted by business.

    Each basket is a single row, so it must fit in one task's memory. If a user may have rated tens
    of millions of businesses, use :func:`build_basket_entries`, which has no such limit.
    """
    entries = F.sort_array(F.collect_list(F.struct("business_id", "stars")))
    baskets = current_ratings(ratings).groupBy("user_id").agg(entries.alias("entries"))
    entries_or_empty = F.coalesce("entries", F.array())
    return (
        _distinct_ids(ratings, pairs, "user_id")
        .join(baskets, "user_id", "left")
        .select(
            "user_id",
            F.size(entries_or_empty).cast("long").alias("basket_size"),
            entries_or_empty["business_id"].alias("business_ids"),
            entries_or_empty["stars"].alias("stars"),
        )
    )


def build_basket_entries(
    ratings: DataFrame, pairs: DataFrame, owner: str, member: str
) -> DataFrame:
    """Return one (owner, entry_no, member, stars, basket_size) row per entry, for any basket size.

    Entries are numbered from 1 in ``member`` order. An empty basket is one row with ``entry_no`` 0.
    """
    entries = materialize(current_ratings(ratings))
    hot_keys = find_hot_keys(entries, [owner])
    basket_sizes = entries.groupBy(owner).agg(F.count("*").alias("basket_size"))
    numbered = running_totals(
        entries, [owner], [member], {"before": F.lit(1)}, hot_keys
    )
    non_empty_baskets = skew_join(
        numbered, basket_sizes, [owner], hot=hot_keys
    ).withColumn("entry_no", F.col("before") + 1)
    empty_baskets = _distinct_ids(ratings, pairs, owner).join(
        basket_sizes, owner, "left_anti"
    )
    return (
        union_all([non_empty_baskets, empty_baskets])
        .fillna(0, ["entry_no", "basket_size"])
        .select(owner, "entry_no", member, "stars", "basket_size")
    )
