"""Schemas and readers for the stored Parquet tables."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from starcast import __version__
from starcast.sources import storage

_RATING_SCHEMA = "line_no bigint, user_id string, business_id string, stars double"
_RAW_LINE_SCHEMA = "line_no bigint, file_name string, raw_line string"

SCHEMAS = {
    "train_ratings": _RATING_SCHEMA,
    "holdout_pairs": _RATING_SCHEMA,
    "outside_scores": "line_no bigint, user_id string, business_id string, score double",
    "businesses": """
        line_no bigint, business_id string, business_name string, stars double,
        review_count bigint, categories string, open_hours map<string,string>""",
    "user_profiles": """
        line_no bigint, user_id string, average_stars double, review_count bigint,
        member_since string, friends string, elite string,
        useful bigint, funny bigint, cool bigint, fans bigint,
        compliment_hot bigint, compliment_more bigint, compliment_profile bigint,
        compliment_cute bigint, compliment_list bigint, compliment_note bigint,
        compliment_plain bigint, compliment_cool bigint, compliment_funny bigint,
        compliment_writer bigint, compliment_photos bigint""",
    "checkins": "line_no bigint, business_id string, time_slots map<string,bigint>",
    "reviews": """
        review_id string, user_id string, business_id string, stars double,
        useful bigint, funny bigint, cool bigint, posted_at timestamp_ntz, review_text string""",
    "tips": "user_id string, business_id string, posted_at timestamp_ntz, tip_text string",
    "photos": "photo_id string, business_id string, caption string",
    "csv_lines": _RAW_LINE_SCHEMA,
    "json_lines": _RAW_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a stored table, either a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several stored tables."""
    return [read_table(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class Inputs:
    """The eight inputs for rating prediction, loaded from stored tables or raw files."""

    train_ratings: DataFrame
    holdout_pairs: DataFrame
    businesses: DataFrame
    user_profiles: DataFrame
    checkins: DataFrame
    tips: DataFrame
    photos: DataFrame
    reviews: DataFrame

    def pick(self, names: Sequence[str]) -> list[DataFrame]:
        """Return the named inputs in the given order."""
        return [getattr(self, name) for name in names]


INPUT_TABLES = tuple(field.name for field in fields(Inputs))


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the eight stored input tables."""
    return Inputs(**{name: read_table(spark, data_dir, name) for name in INPUT_TABLES})


def inputs_fingerprint(
    spark: SparkSession,
    data_dir: str,
    settings: object,
    table_names: Sequence[str] = INPUT_TABLES,
) -> str:
    """Return a short hash of the input files, the settings and the library version.

    It is the cache key for saved results, so they are never resumed or reused after an input
    changes. Only file names, sizes and modification times are read.
    """
    digest = hashlib.sha256(repr((__version__, settings)).encode())
    for name in table_names:
        path = table_path(data_dir, name)
        files = sorted(spark.read.format("binaryFile").load(path).inputFiles())
        digest.update(repr((files, storage.get_size_and_mtime(spark, path))).encode())
    return digest.hexdigest()[:20]
