"""Arithmetic helpers for measures with missing values.

Null, NaN and infinite values are treated as missing. Spark aggregates skip nulls but propagate
NaN, so measures pass through `finite_or_null` or `parse_number` on read.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# Values whose range is below this threshold are treated as constant.
FLAT_RANGE = 1e-6

_NUMBER_TEXT = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def as_column(value: Column | str) -> Column:
    """Return a Column from either a column name or a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double. Return null for other formats, such as `12,5` or `1d`."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_TEXT), finite_or_null(text.try_cast("double")))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if all values are null."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of a group's non-null values, or null if their total weight is zero or null."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of zero with 0 to remove floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
