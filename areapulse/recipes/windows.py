"""Recipes for sorting time series and applying row-based window functions."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, inline

from areapulse.functions.numbers import band_label
from areapulse.operators.series import (
    every_nth_row,
    lag_diff,
    pct_change,
    rolling_mean,
    rolling_sum,
    row_position,
    series_window,
    skip_rows,
    sort_by_period,
)
from areapulse.plans.benefits import (
    apportion_relief,
    get_latest_jobseekers,
    get_latest_relief,
)
from areapulse.plans.overlays import SMOOTHING_WINDOW_ROWS
from areapulse.plans.regions import QUARTERS_PER_YEAR
from areapulse.plans.trade import MONTHS_PER_QUARTER, MONTHS_PER_YEAR
from areapulse.sources.observations import (
    CARGO,
    EXTRACTS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    current,
    read_observations,
)
from areapulse.sources.patronage import get_daily_boardings
from areapulse.sources.releases import (
    CODED_SERIES_KEYS,
    compute_quarterly_means,
    read_consents,
)
from areapulse.sources.spending import WEEK_YEARS, parse_matrix_files
from areapulse.sources.tables import read_table


def _quarterly_window() -> WindowSpec:
    return series_window(CODED_SERIES_KEYS, "quarter")


def _observation_window() -> WindowSpec:
    return series_window(SERIES_KEYS, "obs_date")


def _load_consent_means(
    spark: SparkSession, input_dir: str, **extra_columns: Column
) -> DataFrame:
    return compute_quarterly_means(read_consents(spark, input_dir)).withColumns(
        extra_columns
    )


def consent_series_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each consent series' growth rate over a four-row lag, forward-filling suppressed quarters."""
    return _load_consent_means(
        spark,
        input_dir,
        growth=pct_change("mean_value", QUARTERS_PER_YEAR, _quarterly_window()),
    )


def consent_series_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each consent series' difference over a four-row lag."""
    return _load_consent_means(
        spark,
        input_dir,
        change=lag_diff("mean_value", QUARTERS_PER_YEAR, _quarterly_window()),
    )


def numbered_consent_quarters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each consent series with the row positions used for lag offsets."""
    return _load_consent_means(
        spark, input_dir, row_pos=row_position(_quarterly_window())
    )


def consents_after_first_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the first four rows of each consent series, which have no lagged value to compare against."""
    return skip_rows(
        _load_consent_means(spark, input_dir), QUARTERS_PER_YEAR, _quarterly_window()
    )


def cargo_trailing_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 12-row rolling sum for each cargo series."""
    total = rolling_sum("obs_value", MONTHS_PER_YEAR, _observation_window())
    return current(read_observations(spark, input_dir), CARGO).select(
        *SERIES_DAY_KEYS, total.alias("annual_total")
    )


def quarterly_cargo_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample each cargo series from monthly to quarterly by keeping every third complete rolling total."""
    complete_df = cargo_trailing_totals(spark, input_dir).dropna(
        subset=["annual_total"]
    )
    return every_nth_row(complete_df, MONTHS_PER_QUARTER, _observation_window())


def smoothed_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a seven-row rolling mean for each border arrivals series."""
    mean = rolling_mean("obs_value", SMOOTHING_WINDOW_ROWS, _observation_window())
    return current(read_observations(spark, input_dir), EXTRACTS["arrivals"]).select(
        *SERIES_DAY_KEYS, mean.alias("mean")
    )


def jobseekers_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the latest jobseeker counts, which arrive unordered, by series and ascending date."""
    counts_df = get_latest_jobseekers(read_observations(spark, input_dir)).drop(
        "obs_id", "fetched_at"
    )
    return sort_by_period(counts_df, ["economy_id", "geo"], "obs_date")


def patronage_oldest_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each patronage workbook row after reversing the file's row order."""
    valid_df = get_daily_boardings(
        read_table(spark, input_dir, "workbook_files")
    ).filter(col("problem").isNull())
    return valid_df.select("file_id", "row_pos", "sheet_no", "row_no")


def relief_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apportion each economy's relief count to its areas, using a share that depends on the week's position."""
    return apportion_relief(get_latest_relief(read_observations(spark, input_dir)))


def spending_week_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a year to each week column of a card-spending file based on its position."""
    weeks_df = parse_matrix_files(read_table(spark, input_dir, "csv_downloads")).select(
        "file_id", inline("weeks")
    )
    return weeks_df.select(
        "file_id",
        "week_no",
        "week_label",
        band_label("week_no", WEEK_YEARS).alias("year"),
    )
