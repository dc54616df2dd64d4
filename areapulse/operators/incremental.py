"""Identify the rows in each series whose trailing windows need recomputing after a batch of changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_sub, lit, when

from areapulse.operators.align import join_null_safe
from areapulse.session import materialize, stage

DAYS_PER_LOOKBACK_ROW = 3


def get_batch_bounds(batch: DataFrame, column: str) -> list[Column]:
    """Return a column's minimum and maximum in a batch as literals suitable for predicate pushdown.

    The bounds are collected as strings because PySpark cannot create a literal from a date before the year 1000.
    """
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return [lit(bound).cast(batch.schema[column].dataType) for bound in bounds]


def within_batch_bounds(batch: DataFrame, column: str) -> Column:
    """Return a predicate that checks whether a column is between its minimum and maximum in the batch."""
    return col(column).between(*get_batch_bounds(batch, column))


class RecomputeScope:
    """The rows to recompute: each changed series from its earliest changed date onwards.

    Recomputing windows of ``window_rows`` rows also requires the lookback rows immediately before that date.
    The first column in ``keys`` must not be null.
    """

    def __init__(
        self, changes: DataFrame, keys: Sequence[str], day: str, window_rows: int
    ):
        self._keys = list(keys)
        self._day = col(day)
        self._run_up_rows = window_rows - 1
        self._starts = stage(changes.groupBy(*keys).agg(F.min(day).alias("_start")))

    def with_run_up(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows in scope, plus their lookback rows.

        A short date range nearly always covers the lookback, so scans of a date-sorted table can skip older data.
        Earlier dates are scanned only if a series is new or has a long gap, in which case its full history is returned.
        """
        lookback_days = DAYS_PER_LOOKBACK_ROW * self._run_up_rows
        earliest_start = get_batch_bounds(self._starts, "_start")[0]
        recent_df = stored_df.filter(
            self._day >= date_sub(earliest_start, lookback_days)
        )
        is_in_range = self._day >= date_sub("_start", lookback_days)
        in_range_df = materialize(
            join_null_safe(recent_df, self._starts, self._keys).filter(is_in_range)
        )
        lookback_count = count_distinct(when(self._day < col("_start"), self._day))
        incomplete_series = stage(
            in_range_df.unionByName(self._starts, allowMissingColumns=True)
            .groupBy(*self._keys, "_start")
            .agg(lookback_count.alias("_days"))
            .filter(col("_days") < self._run_up_rows)
            .drop("_days")
        )
        candidates = stored_df.filter(
            within_batch_bounds(incomplete_series, self._keys[0])
        )
        return in_range_df.unionByName(
            join_null_safe(candidates, incomplete_series, self._keys).filter(
                ~is_in_range
            )
        ).drop("_start")

    def without_run_up(self, df: DataFrame) -> DataFrame:
        """Drop the lookback rows, whose results were computed over incomplete windows."""
        return (
            join_null_safe(df, self._starts, self._keys)
            .filter(self._day >= col("_start"))
            .drop("_start")
        )
