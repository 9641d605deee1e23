"""Expressions for parsing lists and dates stored as strings in profiles."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def count_csv_fields(text: Column | str) -> Column:
    """Count comma-separated fields, including empty ones. Only null input yields 0."""
    n_commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.coalesce(n_commas + 1, F.lit(0)).cast("long")


def split_categories(text: Column | str) -> Column:
    """Split a category list into distinct, unnormalised names. Null or empty text yields [""]."""
    return F.array_distinct(F.split(F.coalesce(text, F.lit("")), ", "))


def has_category(text: Column | str, category: str) -> Column:
    """Return an indicator: 1 if the list contains an exact match for ``category``, otherwise 0."""
    return F.array_contains(split_categories(text), category).cast("int")


def split_friends(text: Column | str, user_id: Column | str) -> Column:
    """Split a friend list into distinct ids, excluding blanks, "None" and the user's own id."""
    friend_ids = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x)
    )
    return F.array_except(friend_ids, F.array(F.lit(""), F.lit("None"), user_id))


def days_since(date_col: str, as_of: date) -> Column:
    """Return the number of days from a year-month-day date string to ``as_of``.

    Zero-padding of the month and day is optional. Any other format yields null.
    """
    parsed_date = F.when(
        F.col(date_col).rlike(_DATE_PATTERN), F.col(date_col).try_cast("date")
    )
    return F.datediff(F.lit(as_of.isoformat()).cast("date"), parsed_date).cast("long")


def parse_double(text: Column) -> Column:
    """Parse a string as a double. Unlike a plain cast, rejects "4f", "NaN" and hexadecimals."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
