"""Tests for column expressions against hand-computed values."""

import math
from datetime import date

from pyspark.sql import functions as F

from starcast.functions import maps, numbers, text
from tests.support import assert_same_rows


def check(spark, data_type, expression, cases):
    """Assert the result of ``expression`` for each (value of column ``x``, expected) pair in ``cases``."""
    df = spark.createDataFrame(
        list(enumerate(x for x, _ in cases)), f"n int, x {data_type}"
    )
    assert_same_rows(df.select("n", expression), list(enumerate(y for _, y in cases)))


def test_count_csv_fields_returns_zero_only_for_null(spark):
    cases = [(None, 0), ("", 1), ("None", 1), ("a,b,", 3), ("A,B, C", 3), ("茶,😀", 2)]
    check(spark, "string", text.count_csv_fields("x"), cases)


def test_split_categories_uses_comma_space_delimiter(spark):
    cases = [
        (None, [""]),
        ("A,B, C", ["A,B", "C"]),
        ("T, t,  T, T, ", ["T", "t", " T", ""]),
    ]
    check(spark, "string", text.split_categories("x"), cases)


def test_has_category_requires_exact_match(spark):
    cases = [("Cafes, Tea", 1), ("Teahouses, tea", 0), ("Cafes,Tea", 0), (None, 0)]
    check(spark, "string", text.has_category("x", "Tea"), cases)


def test_split_friends_removes_blanks_duplicates_and_self_references(spark):
    cases = [(None, []), ("None", []), (" a ,me,, a,\tb,none,", ["a", "\tb", "none"])]
    check(spark, "string", text.split_friends("x", F.lit("me")), cases)


def test_days_since_requires_valid_year_month_day(spark):
    invalid_dates = [
        "2021-02-29",
        "2020",
        "2020-02",
        "2020/02/09",
        "2020-02-09 10:00",
        "20-2-9",
        None,
    ]
    cases = [
        ("2022-03-01", 31),
        ("2020-02-29", 762),
        ("2020-2-9", 782),
        ("2022-04-02", -1),
    ]
    cases += [
        (value, None)
        for value in [*invalid_dates, "2020-02-09\n", "0000-01-01", "٢٠٢٠-1-1"]
    ]
    check(spark, "string", text.days_since("x", date(2022, 4, 1)), cases)


def test_parse_double_is_stricter_than_cast(spark):
    cases = [
        ("4", 4),
        (" +4.5 ", 4.5),
        ("4e0", 4),
        (".5", 0.5),
        ("5.", 5),
        ("-1E-1", -0.1),
    ]
    cases += [
        (value, None)
        for value in ["4f", "4d", "NaN", "inf", "0x4p0", "", ".", "4\t", "1_0"]
    ]
    check(spark, "string", text.parse_double(F.col("x")), cases)


def test_clamp_preserves_null_and_nan_while_sanitize_maps_nan_to_null(spark):
    cases = [(0.2, 1), (5.7, 5), (3.25, 3.25), (math.inf, 5), (-math.inf, 1)]
    check(
        spark,
        "double",
        numbers.clamp_stars("x"),
        [*cases, (None, None), (math.nan, math.nan)],
    )
    check(spark, "double", numbers.sanitize_prediction("x"), [*cases, (math.nan, None)])


def test_null_map_values_count_as_entries_with_value_zero(spark):
    map_type = "map<string,bigint>"
    check(
        spark,
        map_type,
        maps.map_size_or_zero("x"),
        [(None, 0), ({}, 0), ({"a": None, "b": 2}, 2)],
    )
    check(
        spark,
        map_type,
        maps.sum_map_values("x"),
        [(None, 0), ({}, 0), ({"a": None, "b": 2}, 2)],
    )
    max_entry_cases = [
        ({}, None),
        ({"b": 2, "a": 2, "c": 1}, "a"),
        ({"a": -(2**63), "b": None}, "b"),
    ]
    check(spark, map_type, maps.max_entry_by_value("x")["key"], max_entry_cases)
