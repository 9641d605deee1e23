"""Record helpers and deduplication. For duplicate keys, the highest ``line_no`` is kept."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from starcast.functions.maps import sorted_map_entries
from starcast.functions.numbers import is_finite
from starcast.operators.skew import skew_join

PAIR_KEYS = ("user_id", "business_id")

# Maps each side of a rating (user or business) to its id column.
SIDE_ID_COLUMNS = {"user": "user_id", "business": "business_id"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small DataFrame of literals, for rows a report must include even without data."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few computed rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], struct_type)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=struct_type.names), struct_type
    )


def explode_by_side(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each pair into (side, entity_id) rows for its user and its business, in one scan."""
    side_structs = [
        F.struct(F.lit(side).alias("side"), F.col(key).alias("entity_id"))
        for side, key in SIDE_ID_COLUMNS.items()
    ]
    return pairs.select(F.inline(F.array(*side_structs)), *columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``line_no`` per key, plus any extra aggregates.

    Null values in that row are preserved. This uses an aggregation rather than a window, so
    duplicates are combined before the shuffle and the same code works for streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "line_no")]
    return df.groupBy(*keys).agg(
        F.max("line_no").alias("line_no"),
        *(F.max_by(name, "line_no").alias(name) for name in value_cols),
        *aggregates,
    )


def labelled(ratings: DataFrame) -> DataFrame:
    """Return the ratings with finite stars, without deduplicating pairs."""
    return ratings.filter(is_finite("stars"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The rating matrix: (user_id, business_id, stars) with each pair's last finite stars."""
    return get_latest_per_key(labelled(ratings), PAIR_KEYS).select(*PAIR_KEYS, "stars")


def to_comparable_record(df: DataFrame, columns: Sequence[str]) -> Column:
    """Pack columns into a comparable struct. Nulls and NaNs equal themselves; map order is ignored."""

    def to_comparable(name: str) -> Column:
        is_map = isinstance(df.schema[name].dataType, MapType)
        return (sorted_map_entries(F.col(name)) if is_map else F.col(name)).alias(name)

    return F.struct(*map(to_comparable, columns))


def find_superseded_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (line_no, kept_line_no, differs) for rows superseded by a later row with their key."""
    value_cols = [name for name in df.columns if name not in (*keys, "line_no")]
    versions = df.select(
        *keys, "line_no", to_comparable_record(df, value_cols).alias("content")
    )
    latest_versions = (
        get_latest_per_key(versions, keys, F.count("*").alias("n_versions"))
        .filter(F.col("n_versions") > 1)
        .select(
            *keys,
            F.col("line_no").alias("kept_line_no"),
            F.col("content").alias("kept"),
        )
    )
    return (
        skew_join(versions, latest_versions, keys, "inner")
        .filter(F.col("line_no") != F.col("kept_line_no"))
        .select(
            "line_no",
            "kept_line_no",
            (F.col("content") != F.col("kept")).alias("differs"),
        )
    )
