"""Numeric parsing and shared arithmetic for indicator tables. Missing values are always null, never NaN."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, replace, rint, try_divide, when

from areapulse.functions.columns import ColumnOrName, as_column

NUMERIC_TEXT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
ZERO_TOLERANCE = 1e-8


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double.

    Missing-value markers such as ``..`` or ``NA`` return null, as do ``NaN`` and ``1d``, which a bare cast accepts.
    """
    text = as_column(text)
    return when(text.rlike(NUMERIC_TEXT), finite(text.try_cast("double")))


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Parse a number with thousands separators, such as ``123,456``."""
    return to_number(replace(text, lit(",")))


def from_thousands(value: ColumnOrName) -> Column:
    """Convert a value in thousands to units."""
    return as_column(value) * 1000


def from_points(value: ColumnOrName) -> Column:
    """Convert percentage points to a fraction."""
    return as_column(value) / 100


def subtotal(*columns: ColumnOrName) -> Column:
    """Sum the columns row-wise, returning null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def subtract_parts(total: ColumnOrName, *parts: ColumnOrName) -> Column:
    """Subtract the parts from the total, returning null if any input is null."""
    return as_column(total) - subtotal(*parts)


def row_total(*columns: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as zero."""
    return subtotal(*(coalesce(column, lit(0.0)) for column in columns))


def blank_zero(value: ColumnOrName) -> Column:
    """Replace zero with null so that charts do not plot it."""
    return nullif(value, lit(0.0))


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even. Adding zero turns -0.0 into 0.0."""
    return rint(value) + 0.0


def snap_to_zero(value: ColumnOrName) -> Column:
    """Set values within ``ZERO_TOLERANCE`` of zero to zero, removing floating-point cancellation error."""
    value = as_column(value)
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def growth(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the relative change from ``base``, or null if the base is null or zero."""
    return snap_to_zero(try_divide(value, base) - 1)


def band_number(value: Column, lower_bounds: Sequence) -> Column:
    """Count the lower bounds at or below the value. Return 0 for nulls and values below the first bound."""
    return subtotal(
        lit(0), *(when(value >= bound, 1).otherwise(0) for bound in lower_bounds)
    )


def band_label(position: ColumnOrName, bands: Mapping[int, object]) -> Column:
    """Look up the value of the band containing ``position``. ``bands`` maps inclusive lower bounds to values."""
    position = as_column(position)
    return coalesce(
        *(
            when(position >= bound, lit(bands[bound]))
            for bound in sorted(bands, reverse=True)
        )
    )


def scale_by_band(
    value: ColumnOrName, position: ColumnOrName, shares: Mapping[int, float]
) -> Column:
    """Multiply the value by the share for the band containing ``position``, and round to the nearest integer."""
    return round_half_even(as_column(value) * band_label(position, shares))
