"""Recipes that join, pivot and union the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from areapulse.functions.numbers import row_total
from areapulse.operators.align import (
    join_by_position,
    refresh_column,
    build_year_overlay,
)
from areapulse.operators.reshape import pivot_mean, transpose_matrix, union_by_name
from areapulse.operators.skew import join_skew_aware
from areapulse.plans import employment
from areapulse.plans.benefits import get_latest_jobseekers, get_latest_relief
from areapulse.plans.consents import BUILDING_TYPES, compute_quarterly_consents
from areapulse.plans.overlays import BASE_YEAR, CURRENT_YEAR
from areapulse.plans.patronage import get_latest_boardings
from areapulse.session import materialize
from areapulse.sources.observations import EXTRACTS, current, read_observations
from areapulse.sources.patronage import get_daily_boardings
from areapulse.sources.releases import read_consents, read_labour
from areapulse.sources.spending import (
    NATIONAL,
    explode_matrix_cells,
    parse_matrix_files,
)
from areapulse.sources.tables import read_table

# Output column names mapped to the labour series' sex labels and to the row labels of a national card-spending file.
SEXES = {"men": "Male", "women": "Female", "all": "Both sexes"}
NATIONAL_LINES = {
    "domestic": "Domestic",
    "international": "International",
    "total": "Total",
}


def jobseekers_beside_relief(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join the current jobseeker counts to the relief counts on economy and date."""
    observations = read_observations(spark, input_dir)
    join_keys = ["economy_id", "obs_date"]
    jobseekers = get_latest_jobseekers(observations).select(
        *join_keys, "geo", col("obs_value").alias("jobseekers")
    )
    relief = get_latest_relief(observations).select(
        *join_keys, col("obs_value").alias("relief")
    )
    return join_skew_aware(jobseekers, relief, join_keys, "geo", "left")


def paired_arrival_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join base-year dates to current-year dates by row position, as the arrivals chart does."""
    arrivals = current(
        read_observations(spark, input_dir), EXTRACTS["arrivals"], ["economy_id"]
    )
    base_year_df, current_year_df = (
        arrivals.filter(F.year("obs_date") == year).select(
            "economy_id", col("obs_date").alias(name)
        )
        for year, name in ((BASE_YEAR, "base_day"), (CURRENT_YEAR, "paired_day"))
    )
    return join_by_position(
        base_year_df,
        current_year_df,
        ["economy_id"],
        "base_day",
        "paired_day",
        ["paired_day"],
    )


def jobseeker_overlay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align the current year's weekly jobseeker counts with those of the base year."""
    partition_keys = ["economy_id", "geo"]
    counts = get_latest_jobseekers(read_observations(spark, input_dir)).repartition(
        *partition_keys
    )
    overlay = build_year_overlay(
        counts, partition_keys, "obs_date", "obs_value", BASE_YEAR, [CURRENT_YEAR]
    )
    return overlay.select(
        *partition_keys, "obs_date", f"y{BASE_YEAR}", f"y{CURRENT_YEAR}"
    )


def patronage_with_raw_boardings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the stored patronage table's current-year column with unsmoothed boardings from the latest workbook."""
    year_column = f"y{CURRENT_YEAR}"
    boardings = get_latest_boardings(
        materialize(get_daily_boardings(read_table(spark, input_dir, "workbook_files")))
    )
    updates_df = boardings.filter(
        F.year("business_date") == CURRENT_YEAR
    ).withColumnRenamed("boardings", year_column)
    patronage_df = read_table(spark, input_dir, "published_patronage")
    return refresh_column(
        patronage_df, updates_df, ["area_id"], "row_no", "row_pos", year_column
    )


def consents_by_building_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot consents by building type for each region and quarter, averaging rows with duplicate keys."""
    return compute_quarterly_consents(read_consents(spark, input_dir))


def employment_by_sex(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot labour counts (in thousands) by sex and employment status for each region and quarter."""
    pivot_columns = {
        f"{sex}_{status}": (sex_label, status_label)
        for sex, sex_label in SEXES.items()
        for status, status_label in employment.STATUSES.items()
    }
    group_keys = ["economy_id", "regional_council", "quarter"]
    return pivot_mean(
        read_labour(spark, input_dir),
        group_keys,
        ["sex", "labour_status"],
        "data_value",
        pivot_columns,
    )


def consent_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return consents by building type for each region and quarter, with a row total that ignores nulls."""
    return consents_by_building_type(spark, input_dir).withColumn(
        "total", row_total(*BUILDING_TYPES)
    )


def national_spending_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transpose each national card-spending file to one row per week and one column per series."""
    files = parse_matrix_files(
        read_table(spark, input_dir, "csv_downloads").filter(
            col("file_kind") == NATIONAL
        )
    )
    week_keys = ["file_id", "week_no", "week_label"]
    return transpose_matrix(
        explode_matrix_cells(files),
        week_keys,
        "series_name",
        "line_no",
        "points",
        NATIONAL_LINES,
    )


def all_quarterly_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the stored labour and consent rows, with ``source_no`` identifying the source table."""
    tables = [
        read_table(spark, input_dir, name)
        for name in ("labour_series", "consent_series")
    ]
    return union_by_name(tables, ordinal="source_no")
