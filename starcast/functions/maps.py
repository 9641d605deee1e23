"""Expressions for map columns such as opening hours and check-in counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_size(map_col: str) -> Column:
    """Count the entries, including those with null values. Returns null for a null map."""
    return F.when(F.col(map_col).isNotNull(), F.size(map_col)).cast("long")


def map_size_or_zero(map_col: str) -> Column:
    """Count the entries, including those with null values. Returns 0 for a null map."""
    return F.coalesce(map_size(map_col), F.lit(0))


def sum_map_values(map_col: str) -> Column:
    """Sum a map's values, treating nulls as 0. Returns 0 for a null map."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        F.map_values(map_col), zero, lambda acc, x: acc + F.coalesce(x, zero)
    )
    return F.coalesce(total, zero)


def max_entry_by_value(map_col: str) -> Column:
    """Return the entry with the highest value, treating null as 0. Ties go to the smallest key."""
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    ranked_entries = F.transform(
        F.map_entries(map_col),
        lambda entry: F.struct(
            F.bitwise_not(F.coalesce(entry["value"], F.lit(0))).alias("rank"),
            entry["key"].alias("key"),
            F.coalesce(entry["value"], F.lit(0)).alias("value"),
        ),
    )
    return F.array_min(ranked_entries)


def sorted_map_entries(map_col: Column) -> Column:
    """Convert a map to a sorted array of entries for order-independent comparison."""
    return F.sort_array(F.map_entries(map_col))
