"""Window functions for row positions, lags and rolling aggregates over many series at once.

Lags and window frames are row-based, so a missing period shifts them; ``value_at`` is the calendar-based alternative.
A window processes each series in a single task. Aggregate the input to one row per series and period first, so that
series size is bounded by the number of periods rather than the raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    first,
    last,
    row_number,
    when,
)

from areapulse.functions.columns import ColumnOrName, as_column
from areapulse.functions.numbers import growth


def series_window(keys: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order``, which must be unique within a series."""
    if not keys:
        raise ValueError(
            "a series needs keys; without them all rows would go to one task"
        )
    return Window.partitionBy(*keys).orderBy(*order)


def row_position(series: WindowSpec) -> Column:
    """Return each row's zero-based position within its series."""
    return row_number().over(series) - 1


def forward_fill(column: ColumnOrName, series: WindowSpec, lag: int = 0) -> Column:
    """Return the last non-null value at least ``lag`` rows before the current row."""
    return last(column, ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, -lag)
    )


def lag_diff(column: ColumnOrName, lag: int, series: WindowSpec) -> Column:
    """Return the difference from the value ``lag`` rows earlier, or null if either value is missing."""
    return as_column(column) - F.lag(column, lag).over(series)


def pct_change(column: ColumnOrName, lag: int, series: WindowSpec) -> Column:
    """Return the fractional change over ``lag`` rows, forward-filling nulls first."""
    return growth(forward_fill(column, series), forward_fill(column, series, lag))


def rolling_sum(column: ColumnOrName, window_rows: int, series: WindowSpec) -> Column:
    """Return the sum of the trailing ``window_rows`` rows, or null unless all of them have a value."""
    window = series.rowsBetween(1 - window_rows, 0)
    return when(count(column).over(window) == window_rows, F.sum(column).over(window))


def rolling_mean(column: ColumnOrName, window_rows: int, series: WindowSpec) -> Column:
    """Return the mean of the trailing ``window_rows`` rows, or null unless all of them have a value."""
    return rolling_sum(column, window_rows, series) / window_rows


def value_at(column: ColumnOrName, offset: int, series: WindowSpec) -> Column:
    """Return the value exactly ``offset`` periods away, or null if absent. ``series`` must be ordered by period number."""
    return first(column).over(series.rangeBetween(offset, offset))


def skip_rows(df: DataFrame, num_rows: int, series: WindowSpec) -> DataFrame:
    """Drop the first ``num_rows`` rows of each series."""
    return (
        df.withColumn("_position", row_position(series))
        .filter(col("_position") >= num_rows)
        .drop("_position")
    )


def every_nth_row(df: DataFrame, stride: int, series: WindowSpec) -> DataFrame:
    """Keep the rows at positions 0, ``stride``, ``2 * stride`` and so on in each series."""
    numbered_df = df.withColumn("_position", row_position(series))
    return numbered_df.filter(col("_position") % stride == 0).drop("_position")


def reverse_rows(
    df: DataFrame, keys: Sequence[str], source_order: Sequence[str]
) -> DataFrame:
    """Add ``row_pos``, the zero-based position within each series in reverse source order."""
    return df.withColumn(
        "row_pos", row_position(series_window(keys, *map(desc, source_order)))
    )


def sort_by_period(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Sort output by series, then by ascending period with nulls last. A long series may span partitions."""
    return df.orderBy(*keys, asc_nulls_last(period_col))
