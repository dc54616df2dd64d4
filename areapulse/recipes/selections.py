"""Recipes that select and rename columns, filter rows and handle nulls in the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import blank_zero, from_points
from areapulse.plans.benefits import get_latest_jobseekers, get_latest_relief
from areapulse.plans.mobility import DISPLAY_START_DATE, TREND, TREND_MEASURES
from areapulse.plans.overlays import BASE_YEAR
from areapulse.plans.regions import ALL_REGIONS
from areapulse.sources.mobility import (
    MEASURES,
    PLACE_DAY_KEYS,
    filter_area_reports,
    read_reports,
)
from areapulse.sources.observations import (
    SERIES_DAY_KEYS,
    TRAFFIC,
    dated,
    read_observations,
)
from areapulse.sources.releases import CODED_SERIES_KEYS, read_labour
from areapulse.sources.tables import read_table

# Series codes for economy-wide total employment and unemployment.
TOTAL_EMPLOYMENT_CODES = ("HLFQ.S2A3QZ", "HLFQ.S2B3QZ")


def trend_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the mobility report columns used by the trend chart, in chart order."""
    return read_reports(spark, input_dir).select(*PLACE_DAY_KEYS, *TREND_MEASURES)


def patronage_without_stale_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored patronage table without the year column that the next refresh replaces."""
    return read_table(spark, input_dir, "published_patronage").drop("y2022")


def reports_under_chart_headings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the mobility trend columns to their chart headings."""
    return trend_columns(spark, input_dir).withColumnsRenamed(dict(TREND.headings))


def patronage_under_year_headings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename all columns of the stored patronage table by position."""
    years = map(str, range(BASE_YEAR, BASE_YEAR + 4))
    return read_table(spark, input_dir, "published_patronage").toDF(
        "Area", "Row", "Date", *years
    )


def economy_wide_labour_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the stored labour series to economy-wide rows."""
    return read_table(spark, input_dir, "labour_series").filter(
        col("regional_council") == ALL_REGIONS
    )


def total_employment_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the stored labour series to economy-wide employment and unemployment totals."""
    return read_table(spark, input_dir, "labour_series").filter(
        col("series_reference").isin(*TOTAL_EMPLOYMENT_CODES)
    )


def charted_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mobility trend columns for reports on or after the chart's start date."""
    return trend_columns(spark, input_dir).filter(
        col("report_date") >= DISPLAY_START_DATE
    )


def base_year_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all versions of the traffic observations in the base year, using inclusive date bounds."""
    in_base_year = col("obs_date").between(
        date(BASE_YEAR, 1, 1), date(BASE_YEAR, 12, 31)
    )
    return (
        dated(read_observations(spark, input_dir), TRAFFIC)
        .filter(in_base_year)
        .select("obs_id", *SERIES_DAY_KEYS, "obs_value")
    )


def labour_since_quarter(
    spark: SparkSession, input_dir: str, start_quarter: str = "2000 Q1"
) -> DataFrame:
    """Return the labour values from ``start_quarter`` onwards."""
    labour_df = read_labour(spark, input_dir).withColumn(
        "quarter_label", quarter_label("quarter")
    )
    return labour_df.filter(col("quarter_label") >= start_quarter).select(
        *CODED_SERIES_KEYS, "quarter_label", "data_value"
    )


def complete_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the area reports with no null keys or suppressed measures."""
    return (
        filter_area_reports(read_reports(spark, input_dir))
        .select(*PLACE_DAY_KEYS, *MEASURES)
        .dropna()
    )


def reports_on_parks_or_transit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reports in which at least two of the date, parks and transit columns are non-null."""
    reports = read_reports(spark, input_dir).select(
        *PLACE_DAY_KEYS, "parks", "transit_stations"
    )
    return reports.dropna(thresh=2, subset=["report_date", "parks", "transit_stations"])


def jobseekers_with_zeros(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current jobseeker counts, filling nulls with zero."""
    return (
        get_latest_jobseekers(read_observations(spark, input_dir))
        .drop("obs_id", "fetched_at")
        .fillna(0.0)
    )


def relief_without_zeros(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current relief recipient counts, replacing zeros with null."""
    relief = get_latest_relief(read_observations(spark, input_dir))
    return relief.select(
        "economy_id", "obs_date", blank_zero("obs_value").alias("recipients")
    )


def reports_with_fractions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mobility trend columns, adding a zero baseline and each measure as a fraction."""
    fractions = {f"{name}_fraction": from_points(name) for name in TREND_MEASURES}
    return trend_columns(spark, input_dir).withColumns(
        {"baseline": lit(0.0), **fractions}
    )
