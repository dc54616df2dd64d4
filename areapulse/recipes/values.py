"""Recipes that parse, convert and format individual source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from areapulse.functions.columns import concat_row
from areapulse.functions.dates import (
    parse_day,
    parse_iso_date,
    parse_year_month,
    quarter_label,
)
from areapulse.functions.display import format_date, format_number, format_percent
from areapulse.functions.numbers import (
    from_points,
    from_thousands,
    parse_grouped_number,
    subtract_parts,
    round_half_even,
    subtotal,
    to_number,
)
from areapulse.plans.labour import compute_status_means
from areapulse.plans.trade import compute_monthly_trade
from areapulse.sources.mobility import PLACE_DAY_KEYS, read_reports
from areapulse.sources.observations import (
    CARGO,
    SERIES_KEYS,
    current,
    read_observations,
)
from areapulse.sources.releases import CODED_SERIES_KEYS, read_labour
from areapulse.sources.spending import parse_matrix_files
from areapulse.sources.tables import read_table


def labour_period_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each labour period, such as ``2020.09``, as a date."""
    series = read_table(spark, input_dir, "labour_series")
    return series.select(
        *CODED_SERIES_KEYS,
        "period_text",
        parse_year_month("period_text").alias("period_date")
    )


def patronage_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each stored patronage date, returning null unless it matches ``yyyy-MM-dd``."""
    patronage_df = read_table(spark, input_dir, "published_patronage")
    return patronage_df.select(
        "area_id", "row_no", "date_text", parse_iso_date("date_text").alias("base_date")
    )


def delivery_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each observation's period as a date in either feed format. Malformed values do not affect other rows."""
    observations = read_observations(spark, input_dir)
    return observations.select(
        "obs_id", "period_text", parse_day("period_text").alias("obs_date")
    )


def report_quarters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each mobility report with its calendar quarter."""
    return read_reports(spark, input_dir).select(
        *PLACE_DAY_KEYS, quarter_label("report_date").alias("quarter_label")
    )


def spending_week_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the card-spending week labels, which omit the year, to dates."""
    return parse_matrix_files(read_table(spark, input_dir, "csv_downloads")).select(
        "file_id", inline("weeks")
    )


def labour_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each labour value as a number, returning null if it is suppressed or malformed."""
    series = read_table(spark, input_dir, "labour_series")
    return series.select(
        *CODED_SERIES_KEYS,
        "period_text",
        "data_value",
        to_number("data_value").alias("number")
    )


def patronage_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the stored patronage table's formatted values, such as ``123,456``, as numbers."""
    patronage_df = read_table(spark, input_dir, "published_patronage")
    return patronage_df.withColumns(
        {
            name: parse_grouped_number(name)
            for name in ("y2019", "y2020", "y2021", "y2022")
        }
    )


def labour_in_plain_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each region's quarterly labour counts from thousands to people, and participation to a fraction."""
    count_columns = {
        name: from_thousands(name) for name in ("active", "inactive", "population")
    }
    means = compute_status_means(read_labour(spark, input_dir))
    return means.withColumns(
        {**count_columns, "participation": from_points("participation")}
    )


def monthly_port_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split monthly cargo into the subtotal for each area's two ports and the remainder for all other ports."""
    monthly_df = compute_monthly_trade(
        current(read_observations(spark, input_dir), CARGO),
        read_table(spark, input_dir, "areas"),
    )
    return monthly_df.withColumns(
        {
            "area_ports": subtotal("sea", "air"),
            "other_ports": subtract_parts("total", "sea", "air"),
        }
    )


def labour_in_whole_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round each labour value to a whole number using half-even rounding."""
    rounded = round_half_even("data_value").alias("rounded")
    return read_labour(spark, input_dir).select(
        *CODED_SERIES_KEYS, "period_text", "data_value", rounded
    )


def displayed_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each observation's value in the three dashboard number formats."""
    patterns = {"as_count": "#,##0", "as_index": "0.0", "as_money": "$#,###"}
    formatted_columns = (
        format_number("obs_value", pattern).alias(name)
        for name, pattern in patterns.items()
    )
    return read_observations(spark, input_dir).select("obs_id", *formatted_columns)


def displayed_workplace_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each mobility report's workplace measure in the dashboard percent formats."""
    patterns = {"whole_percent": "0%", "tenths_of_percent": "0.0%"}
    formatted_columns = (
        format_percent(from_points("workplaces"), pattern).alias(name)
        for name, pattern in patterns.items()
    )
    return read_reports(spark, input_dir).select(*PLACE_DAY_KEYS, *formatted_columns)


def displayed_report_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each mobility report's date in the three dashboard date formats."""
    patterns = {
        "short_date": "dd-mmm-yy",
        "iso_date": "yyyy-mm-dd",
        "day_of_year": "dd-mmm",
    }
    formatted_columns = (
        format_date("report_date", pattern).alias(name)
        for name, pattern in patterns.items()
    )
    return read_reports(spark, input_dir).select(*PLACE_DAY_KEYS, *formatted_columns)


def series_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a title for each feed series by concatenating its non-null key columns."""
    return (
        read_observations(spark, input_dir)
        .select(*SERIES_KEYS)
        .distinct()
        .withColumn("title", concat_row(*SERIES_KEYS))
    )
