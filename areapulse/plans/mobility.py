"""Seven-day rolling means of retail, workplace and residential mobility per area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areapulse.functions.numbers import from_points, snap_to_zero
from areapulse.operators.series import rolling_mean, series_window
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.mobility import PLACE_KEYS, area_days, with_area_id

TREND_MEASURES = ("retail_and_recreation", "workplaces", "residential")
TREND_WINDOW_ROWS = 7
DISPLAY_START_DATE = date(2021, 1, 1)

TREND = Sheet(
    "mobility_trend",
    workbook="mobility",
    slot=0,
    keys=["area_id"],
    headings={
        "report_date": "Date",
        "retail_and_recreation": "Retail & Recreation",
        "workplaces": "Workplaces",
        "residential": "Residential",
    },
    formats={"A": "dd-mmm-yy", "B:D": "0%"},
    order="report_date",
)
SHEETS = (TREND,)


def compute_rolling_means(
    daily_reports: DataFrame, start_date: date = DISPLAY_START_DATE
) -> DataFrame:
    """Compute rolling means, as fractions, from one row per place and date.

    Rows before ``start_date`` are only used for window warm-up.
    """
    window = series_window(PLACE_KEYS, "report_date")
    means = {
        name: snap_to_zero(from_points(rolling_mean(name, TREND_WINDOW_ROWS, window)))
        for name in TREND_MEASURES
    }
    return daily_reports.withColumns(means).filter(col("report_date") >= start_date)


def build_trend(
    reports: DataFrame, areas: DataFrame, start_date: date = DISPLAY_START_DATE
) -> DataFrame:
    """Build each area's trend from raw reports. The windows and the area join share one shuffle on the place keys."""
    return with_area_id(
        compute_rolling_means(area_days(reports, TREND_MEASURES), start_date), areas
    )


def publish(run: Run, since: date = DISPLAY_START_DATE) -> DataFrame:
    """Publish the mobility trend sheet."""
    return run.publish(
        build_trend(run.source("mobility_reports"), run.source("areas"), since), TREND
    )


def mobility_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish each area's seven-day retail, workplace and residential mobility trend, by default since 2021."""
    return publish(Run(spark, input_dir, output_dir), since)
