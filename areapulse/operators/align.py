"""Align series using positional joins, year-over-year overlays and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct, when

from areapulse.functions.columns import named
from areapulse.operators.reshape import union_by_name
from areapulse.operators.series import forward_fill, row_position, series_window


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: str,
    right_order: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join ``columns`` from ``right`` by row position within each series.

    Unmatched left rows get nulls and extra right rows are dropped. Key matching is null-safe.
    Both sides are unioned and repartitioned by series, so numbering and matching rows need no further shuffle.
    """
    left_cols = [named(name) for name in left.columns if name not in keys]
    combined_df = union_by_name(
        [
            left.select(
                *keys,
                col(left_order).alias("_left_order"),
                struct(*left_cols).alias("_left"),
            ),
            right.select(
                *keys,
                col(right_order).alias("_right_order"),
                struct(*columns).alias("_right"),
            ),
        ],
        ordinal="_side",
    )
    return (
        combined_df.repartition(*keys)
        .withColumn(
            "_position",
            row_position(
                series_window([*keys, "_side"], "_left_order", "_right_order")
            ),
        )
        .groupBy(*keys, "_position")
        .agg(
            first("_left", ignorenulls=True).alias("_left"),
            first("_right", ignorenulls=True).alias("_right"),
        )
        .filter(col("_left").isNotNull())
        .select(*keys, "_left.*", "_right.*")
    )


def refresh_column(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    target_order: str,
    source_order: str,
    column: str,
) -> DataFrame:
    """Replace or append one column of ``target`` from ``source`` by row position. Other columns are unchanged."""
    refreshed_df = join_by_position(
        target.drop(column), source, keys, target_order, source_order, [column]
    )
    return refreshed_df.select(
        [named(name) for name in dict.fromkeys([*target.columns, column])]
    )


def build_year_overlay(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    base_year: int,
    other_years: Sequence[int],
) -> DataFrame:
    """Align other years to the base year's dates by row position.

    Rows are matched on ``row_pos``, so a gap shifts later matches and rows beyond the base year's length are dropped.
    Each year's values are in ``y<year>``, and the other years' original dates are in ``day_<year>``.
    Pivoting instead of joining avoids a shuffle when the input is already partitioned by series.
    """
    years = [base_year, *other_years]

    def value_for_year(column: str, year: int):
        return F.max(when(col("_year") == year, col(column)))

    return (
        df.withColumn("_year", F.year(date_col))
        .filter(col("_year").isin(years))
        .withColumn("row_pos", row_position(series_window([*keys, "_year"], date_col)))
        .groupBy(*keys, "row_pos")
        .agg(
            value_for_year(date_col, base_year).alias(date_col),
            *(value_for_year(value_col, year).alias(f"y{year}") for year in years),
            *(
                value_for_year(date_col, year).alias(f"day_{year}")
                for year in other_years
            ),
        )
        .filter(col(date_col).isNotNull())
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, or to nulls if none exists.

    Both sides are unioned and forward-filled in time order, so no row is ever paired with more than one candidate.
    """

    def pack_columns(df: DataFrame, time_col: str, struct_name: str) -> DataFrame:
        non_key_cols = [column for column in df.columns if column not in keys]
        return df.select(
            *keys,
            col(time_col).alias("_time"),
            struct(*non_key_cols).alias(struct_name),
        )

    combined_df = union_by_name(
        [
            pack_columns(right, right_time, "_right"),
            pack_columns(left, left_time, "_left"),
        ],
        ordinal="_side",
    )
    return (
        combined_df.withColumn(
            "_right", forward_fill("_right", series_window(keys, "_time", "_side"))
        )
        .filter(col("_left").isNotNull())
        .select(*keys, "_left.*", "_right.*")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
