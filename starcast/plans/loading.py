"""Jobs that validate the raw delivery and load it into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.json_values import json_type
from starcast.functions.maps import map_size
from starcast.operators.ordering import add_global_row_number
from starcast.operators.records import PAIR_KEYS, union_all
from starcast.operators.skew import skew_join
from starcast.session import run_concurrently
from starcast.sources import layouts
from starcast.sources.delivery import load_stored
from starcast.sources.storage import materialize, resolve_output_folder, publish_table
from starcast.sources.tables import read_table


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered ratings. Headers are dropped, and unparseable stars become null."""
    return load_stored(
        spark,
        data_dir,
        layouts.RATINGS,
        resolve_output_folder(spark, "ratings", output),
    )


def load_pairs_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered pairs to score, with ``row_no`` as their position in the request."""
    folder = resolve_output_folder(spark, "pairs", output)
    pairs = load_stored(spark, data_dir, layouts.PAIRS, f"{folder}/loaded")
    requests = add_global_row_number(pairs, ["line_no"], "row_no").select(
        "line_no", "row_no", *PAIR_KEYS
    )
    return publish_table(requests, f"{folder}/requests")


def load_businesses_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered business profiles, storing opening hours but returning only their count."""
    folder = resolve_output_folder(spark, "businesses", output)
    businesses = load_stored(spark, data_dir, layouts.BUSINESSES, folder)
    return businesses.withColumn("hours_entries", map_size("open_hours")).drop(
        "open_hours"
    )


def load_users_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered user profiles, keeping the twenty fields used to build features."""
    return load_stored(
        spark, data_dir, layouts.USERS, resolve_output_folder(spark, "users", output)
    )


def load_checkins_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered check-in records and explode them into one row per time slot."""
    folder = resolve_output_folder(spark, "checkins", output)
    slots = F.explode_outer("time_slots").alias("slot", "visits")
    return load_stored(spark, data_dir, layouts.CHECKINS, folder).select(
        "line_no", "business_id", slots
    )


def load_activity_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ids and votes of the delivered tips, photos and reviews, one table per kind."""
    folder = resolve_output_folder(spark, "activity", output)

    def load_activity(kind: str, layout: layouts.Layout) -> DataFrame:
        records = load_stored(spark, data_dir, layout, f"{folder}/{kind}")
        return records.select(
            "line_no", F.lit(kind).alias("kind"), *layout.fields.names
        )

    layouts_by_kind = {
        "tip": layouts.TIPS,
        "photo": layouts.PHOTOS,
        "review": layouts.REVIEWS,
    }
    return union_all(
        run_concurrently(
            spark, [partial(load_activity, *item) for item in layouts_by_kind.items()]
        )
    )


def validate_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each file's lines by validation result, and write the invalid lines to a report."""
    known_layouts = layouts.LAYOUTS.values()
    validated_dfs = [
        layouts.validate_csv_lines(
            read_table(spark, data_dir, "csv_lines"), known_layouts
        ),
        layouts.validate_json_lines(
            read_table(spark, data_dir, "json_lines"), known_layouts
        ),
    ]
    is_invalid = ~F.col("verdict").isin("ok", "header")
    invalid_line = F.when(is_invalid, F.col("raw_line")).alias("raw_line")
    lines = materialize(
        union_all(
            df.select("file_name", "line_no", "verdict", invalid_line)
            for df in validated_dfs
        )
    )
    publish_table(
        lines.filter(is_invalid),
        resolve_output_folder(spark, "delivery_report", output),
    )
    file_total = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return (
        lines.groupBy("file_name", "verdict")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .withColumn("share", F.col("n_lines") / file_total)
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON file's top-level keys by value type, to detect schema drift."""
    parsed = layouts.with_json_members(read_table(spark, data_dir, "json_lines"))
    # Append a null sentinel key to each line to count the file's lines in the same pass.
    keys = F.array_append(F.map_keys("members"), F.lit(None).cast("string"))
    types = F.transform(F.map_values("members"), json_type)
    members = F.inline(F.arrays_zip(keys, types)).alias("json_key", "json_type")
    counts = materialize(
        parsed.select("file_name", members)
        .groupBy("file_name", "json_key", "json_type")
        .agg(F.count("*").alias("n_lines"))
    )
    is_total = F.isnull("json_key")
    totals = counts.filter(is_total).select(
        "file_name", F.col("n_lines").alias("file_lines")
    )
    return (
        skew_join(counts.filter(~is_total), totals, ["file_name"])
        .withColumn("share", F.col("n_lines") / F.col("file_lines"))
        .drop("file_lines")
    )


def check_declared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile required fields to catch renamed keys before a model trains on empty features."""
    return layouts.count_field_states(
        read_table(spark, data_dir, "json_lines"), layouts.LAYOUTS.values()
    )
