"""Schemas of the eight raw files, with line parsing and validation.

Parsing takes (line_no, raw_line) rows and drops none of them. It adds the typed columns and a
``status`` column used to route each line. Validation adds a more detailed ``verdict`` column.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from starcast.functions.json_values import (
    parse_json_with_checksum,
    extract_verified_object,
    strict_cast_variant,
    strict_cast_variants,
)
from starcast.functions.numbers import finite_or_null
from starcast.functions.text import parse_double
from starcast.operators.records import create_literal_df

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
DROPPED = "dropped"
FIELD_STATES = ("absent", "null", "unusable", "usable")

# Any CSV line with this prefix is treated as a header, regardless of its position in the file.
HEADER_PREFIX = "user_id"


@dataclass(frozen=True)
class Layout(ABC):
    """The name of a raw file and the schema of the fields read from it."""

    file_name: str
    schema: str

    @property
    def fields(self) -> StructType:
        """The declared schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    @abstractmethod
    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields and ``status`` to every line."""

    def records(self, parsed_df: DataFrame) -> DataFrame:
        """Select ``line_no`` and the typed fields of the accepted lines."""
        return parsed_df.filter(F.col("status") == ACCEPTED).select(
            "line_no", *self.fields.names
        )


@dataclass(frozen=True)
class CsvLayout(Layout):
    """Unquoted, positional CSV fields. IDs are read verbatim and extra fields are ignored."""

    def _values(self) -> dict[str, Column]:
        fields = self.fields
        tokens = F.split("raw_line", ",", len(fields) + 1)
        columns = {}
        for index, struct_field in enumerate(fields):
            token = F.get(tokens, index)
            is_numeric = struct_field.dataType == DoubleType()
            columns[struct_field.name] = (
                finite_or_null(parse_double(token)) if is_numeric else token
            )
        return columns

    def parse(self, lines_df: DataFrame) -> DataFrame:
        status = _classify_csv_line(header=DROPPED, malformed=QUARANTINED).otherwise(
            ACCEPTED
        )
        return lines_df.withColumns(self._values() | {"status": status})

    def verdict(self) -> Column:
        """Classify ``raw_line`` as "header", "malformed", "incomplete" or "ok"."""
        is_incomplete = reduce(or_, map(F.isnull, self._values().values()))
        error_type = _classify_csv_line(header="header", malformed="malformed").when(
            is_incomplete, "incomplete"
        )
        return error_type.otherwise("ok")


def _classify_csv_line(header: str, malformed: str) -> Column:
    line = F.col("raw_line")
    return F.when(line.startswith(HEADER_PREFIX), header).when(
        ~line.contains(","), malformed
    )


@dataclass(frozen=True)
class JsonLayout(Layout):
    """One JSON object per line. The ``ids`` are required strings; other invalid fields become null.

    ``keys`` maps a field name to its JSON key where the two differ.
    """

    ids: tuple[str, ...]
    keys: Mapping[str, str] = field(default_factory=dict)

    def names_by_type(self) -> dict[DataType, list[str]]:
        """Group the field names by data type, so that each type can be read in one loop.

        A separate expression per field would generate a method too large for the JVM to compile.
        """
        groups = defaultdict(list)
        for struct_field in self.fields:
            groups[struct_field.dataType].append(struct_field.name)
        return groups

    def json_keys(self, field_names: Sequence[str]) -> Column:
        """Return the JSON keys of the given fields as an array column."""
        return F.lit([self.keys.get(name, name) for name in field_names]).cast(
            "array<string>"
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        group_columns, columns = {}, {}
        for data_type, names in self.names_by_type().items():
            group_name = f"_group{len(group_columns)}"
            group_columns[group_name] = strict_cast_variants(
                _get_member_values(self.json_keys(names)), data_type
            )
            columns |= {
                name: F.get(group_name, index) for index, name in enumerate(names)
            }
        is_missing_id = reduce(or_, (columns[name].isNull() for name in self.ids))
        columns["status"] = F.when(is_missing_id, QUARANTINED).otherwise(ACCEPTED)
        parsed_df = (
            with_json_members(lines_df).withColumns(group_columns).withColumns(columns)
        )
        return parsed_df.drop("members", *group_columns)


def _get_member_values(keys: Column) -> Column:
    return F.transform(keys, lambda key: F.col("members")[key])


def _select_by_file(columns_by_file: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("file_name") == name, column)
            for name, column in columns_by_file.items()
        )
    )


def validate_csv_lines(lines_df: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Add a ``verdict`` to each line using its file's layout, or "unknown_file" if it has none."""
    verdicts = {
        layout.file_name: layout.verdict()
        for layout in layouts
        if isinstance(layout, CsvLayout)
    }
    return lines_df.withColumn(
        "verdict", F.coalesce(_select_by_file(verdicts), F.lit("unknown_file"))
    )


def _json_layouts_by_file(layouts: Iterable[Layout]) -> dict[str, JsonLayout]:
    return {
        layout.file_name: layout for layout in layouts if isinstance(layout, JsonLayout)
    }


def _keys_by_type(json_layouts: Mapping[str, JsonLayout]) -> dict[DataType, Column]:
    """Map each data type to a column of the JSON keys of that type in a line's file, or null."""
    keys = defaultdict(dict)
    for file_name, layout in json_layouts.items():
        for data_type, names in layout.names_by_type().items():
            keys[data_type][file_name] = layout.json_keys(names)
    return {
        data_type: _select_by_file(keys_by_file)
        for data_type, keys_by_file in keys.items()
    }


def _id_keys(json_layouts: Mapping[str, JsonLayout]) -> Column:
    return _select_by_file(
        {name: layout.json_keys(layout.ids) for name, layout in json_layouts.items()}
    )


def _is_missing_id(json_layouts: Mapping[str, JsonLayout]) -> Column:
    return F.exists(
        strict_cast_variants(_get_member_values(_id_keys(json_layouts)), StringType()),
        F.isnull,
    )


def validate_json_lines(lines_df: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Add a ``verdict`` to the lines of all JSON files in one pass.

    The verdict is "unknown_file", "malformed", "no_id", "incomplete" if a field is absent or has
    the wrong type (an explicit null is allowed), or "ok".
    """
    json_layouts = _json_layouts_by_file(layouts)

    def has_invalid_field(data_type: DataType, keys: Column) -> Column:
        return F.exists(
            _get_member_values(keys),
            lambda value: strict_cast_variant(value, data_type).isNull()
            & ~F.is_variant_null(value),
        )

    verdict = (
        F.when(~F.col("file_name").isin(*json_layouts), "unknown_file")
        .when(F.isnull("members"), "malformed")
        .when(_is_missing_id(json_layouts), "no_id")
        .when(
            reduce(
                or_, starmap(has_invalid_field, _keys_by_type(json_layouts).items())
            ),
            "incomplete",
        )
        .otherwise("ok")
    )
    return with_json_members(lines_df).withColumn("verdict", verdict)


def count_field_states(lines_df: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Count the lines on which each declared JSON field is absent, null, unusable or usable.

    ID fields are counted on every line that is a JSON object, and other fields on accepted lines
    only. ``is_missing`` is true if at least one line was counted and none contains the field.
    """
    json_layouts = _json_layouts_by_file(layouts)

    def classify_fields(data_type: DataType, keys: Column) -> Column:
        def classify_field(key: Column) -> Column:
            value = F.col("members")[key]
            state = (
                F.when(value.isNull(), "absent")
                .when(F.is_variant_null(value), "null")
                .when(strict_cast_variant(value, data_type).isNull(), "unusable")
                .otherwise("usable")
            )
            return F.struct(key.alias("field"), state.alias("state"))

        return F.transform(F.coalesce(keys, F.array()), classify_field)

    field_states = F.concat(
        *starmap(classify_fields, _keys_by_type(json_layouts).items())
    )
    state_counts = [
        F.count_if(F.col("state") == state).alias(f"n_{state}")
        for state in FIELD_STATES
    ]
    counts_df = (
        with_json_members(lines_df.filter(F.col("file_name").isin(*json_layouts)))
        .filter(F.isnotnull("members"))
        .withColumn("lacks_id", _is_missing_id(json_layouts))
        .select("file_name", "lacks_id", F.inline(field_states))
        .filter(
            ~F.col("lacks_id")
            | F.array_contains(_id_keys(json_layouts), F.col("field"))
        )
        .groupBy("file_name", "field")
        .agg(F.count("*").alias("n_lines"), *state_counts)
    )
    file_names, keys = zip(
        *(
            (file_name, layout.keys.get(name, name))
            for file_name, layout in json_layouts.items()
            for name in layout.fields.names
        )
    )
    declared_df = create_literal_df(
        lines_df.sparkSession, file_name=file_names, field=keys
    )
    is_missing = (F.col("n_lines") > 0) & (F.col("n_lines") == F.col("n_absent"))
    report_df = declared_df.join(counts_df, declared_df.columns, "left").fillna(0)
    return report_df.withColumn("is_missing", is_missing)


def with_json_members(lines_df: DataFrame) -> DataFrame:
    """Add ``members``, a line's top-level keys and values, or null if it is not one JSON object.

    As a side effect, this configures the session to keep the last value of a duplicate JSON key.
    The variant parser would otherwise reject the line.
    """
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("raw_line")
    # Exploding a one-element array blocks filter pushdown, which would parse the line again.
    members = F.explode(F.array(extract_verified_object(F.col("sealed"), line)))
    parsed_df = lines_df.withColumn("sealed", parse_json_with_checksum(line))
    return parsed_df.withColumn("members", members).drop("sealed")


RATINGS = CsvLayout("train.csv", "user_id string, business_id string, stars double")
PAIRS = CsvLayout("pairs.csv", "user_id string, business_id string")
BUSINESSES = JsonLayout(
    "business.json",
    """business_id string, stars double, review_count bigint, categories string,
    open_hours map<string,string>""",
    ids=("business_id",),
)
USERS = JsonLayout(
    "user.json",
    """user_id string, average_stars double, review_count bigint, member_since string,
    friends string, elite string, useful bigint, funny bigint, cool bigint, fans bigint,
    compliment_hot bigint, compliment_more bigint, compliment_profile bigint,
    compliment_cute bigint, compliment_note bigint, compliment_plain bigint,
    compliment_cool bigint, compliment_funny bigint, compliment_writer bigint,
    compliment_photos bigint""",
    ids=("user_id",),
)
CHECKINS = JsonLayout(
    "checkin.json",
    "business_id string, time_slots map<string,bigint>",
    ids=("business_id",),
)
TIPS = JsonLayout(
    "tip.json", "user_id string, business_id string", ids=("user_id", "business_id")
)
PHOTOS = JsonLayout("photo.json", "business_id string", ids=("business_id",))
REVIEWS = JsonLayout(
    "review.json",
    "user_id string, business_id string, useful bigint, funny bigint, cool bigint",
    ids=("user_id", "business_id"),
)

# The raw file layout for each of the eight input tables.
LAYOUTS: Mapping[str, Layout] = {
    "train_ratings": RATINGS,
    "holdout_pairs": PAIRS,
    "businesses": BUSINESSES,
    "user_profiles": USERS,
    "checkins": CHECKINS,
    "tips": TIPS,
    "photos": PHOTOS,
    "reviews": REVIEWS,
}
