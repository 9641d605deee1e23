"""Expressions for ratings, scores and other numeric columns that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the star rating scale.
MIN_STARS = 1.0
MAX_STARS = 5.0


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, returning null for null input.

    NaN yields false because Spark orders it above infinity.
    """
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), _to_column(value))


def clamp_stars(score: Column | str) -> Column:
    """Clamp a score to the star rating range without rounding. Null and NaN pass through."""
    score = _to_column(score)
    return (
        F.when(F.isnan(score), score)
        .when(score < MIN_STARS, MIN_STARS)
        .when(score > MAX_STARS, MAX_STARS)
        .otherwise(score)
    )


def sanitize_prediction(score: Column | str) -> Column:
    """Return the clamped score, or null if the score is null or NaN."""
    return F.when(~F.isnan(score), clamp_stars(score))


def mean_or_zero(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count``, or 0 if the count is zero or either input is null."""
    return F.coalesce(F.try_divide(total, count), F.lit(0.0))


def root_mean_square(error: Column | str) -> Column:
    """Aggregate the non-null errors into an RMSE. Returns null if there are none."""
    error = _to_column(error)
    return F.sqrt(F.avg(error * error))


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is deterministic across task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
