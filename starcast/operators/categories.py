"""Business category vocabulary and sparse multi-hot encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import split_categories
from starcast.operators.ordering import add_global_row_number
from starcast.operators.records import get_latest_per_key
from starcast.operators.skew import HotKeys, skew_join
from starcast.sources.storage import materialize


def listed_categories(businesses: DataFrame) -> DataFrame:
    """Explode each business record into one (line_no, business_id, category) row per category."""
    category = F.explode(split_categories("categories")).alias("category")
    return businesses.select("line_no", "business_id", category)


def join_categories(
    df: DataFrame, businesses: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Inner join each row to its business's latest profile and explode it by ``category``.

    Set ``one_row_each`` if ``business_id`` is unique in ``df``, to skip hot key detection.
    """
    profiles = get_latest_per_key(businesses, ["business_id"]).select(
        "business_id", split_categories("categories").alias("category")
    )
    hot_keys = HotKeys() if one_row_each else None
    joined = skew_join(df, profiles, ["business_id"], "inner", hot_keys)
    return joined.withColumn("category", F.explode_outer("category"))


def vocabulary(businesses: DataFrame) -> DataFrame:
    """Return (category, column_no, n_records, n_businesses) for each category in any record."""
    category_counts = (
        listed_categories(businesses)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("business_id").alias("n_businesses"),
        )
        .withColumn("hash", F.xxhash64("category"))
    )
    return add_global_row_number(
        materialize(category_counts), ["hash", "category"], "number"
    ).select(
        "category",
        (F.col("number") - 1).cast("int").alias("column_no"),
        "n_records",
        "n_businesses",
    )


def build_multi_hot_entries(businesses: DataFrame) -> DataFrame:
    """Return the nonzero multi-hot entries: (line_no, business_id, category, column_no, width)."""
    category_indices = vocabulary(businesses).select("category", "column_no")
    return skew_join(
        listed_categories(businesses), category_indices, ["category"]
    ).select(
        "line_no",
        "business_id",
        "category",
        "column_no",
        F.lit(category_indices.count()).alias("width"),
    )
