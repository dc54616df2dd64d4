"""Daily mobility reports: visits by place category, in percentage points from a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, when

from areapulse.functions.dates import parse_iso_date, parse_month_first_date
from areapulse.functions.numbers import to_number
from areapulse.sources.csv_files import field_text, read_csv_typed
from areapulse.sources.csv_text import select_csv_columns
from areapulse.sources.tables import read_table

PLACE_KEYS = ("economy_id", "sub_region_1")
PLACE_DAY_KEYS = (*PLACE_KEYS, "report_date")
INVALID_DATE = "invalid date"

# The columns of a downloaded report, and their CSV headers where the names differ.
TEXT_COLUMNS = (
    "country_region_code",
    "country_region",
    "sub_region_1",
    "sub_region_2",
    "metro_area",
    "iso_3166_2_code",
    "place_id",
)
MEASURES = (
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
)
FILE_HEADERS = {"report_date": "date"} | {
    name: f"{name}_percent_change_from_baseline" for name in MEASURES
}


def read_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all stored mobility reports."""
    return read_table(spark, input_dir, "mobility_reports")


def is_about_area() -> Column:
    """Return whether a report is at area level, as opposed to district, metro zone or economy level."""
    return col("sub_region_1").isNotNull() & col("sub_region_2").isNull()


def filter_area_reports(reports: DataFrame) -> DataFrame:
    """Keep area-level reports with a non-null date."""
    return reports.filter(is_about_area() & col("report_date").isNotNull())


def area_days(
    reports: DataFrame, measures: Sequence[str] = MEASURES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per place and report date, averaging duplicate and revised reports."""
    return (
        filter_area_reports(reports)
        .groupBy(*PLACE_DAY_KEYS, *also_by)
        .agg(*(avg(name).alias(name) for name in measures))
    )


def with_area_id(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Replace each place's economy and name with its ``area_id``, dropping places without a dashboard."""
    area_lookup = areas.select(
        "area_id", "economy_id", col("area_name").alias("sub_region_1")
    )
    return area_lookup.join(places, list(PLACE_KEYS)).drop(*PLACE_KEYS)


def _parse_report_date(text: Column) -> Column:
    return coalesce(parse_iso_date(text), parse_month_first_date(text))


_PARSERS = {
    "census_fips_code": to_number,
    "report_date": _parse_report_date,
} | dict.fromkeys(MEASURES, to_number)


def parse_reports(downloads: DataFrame, *file_details: str) -> DataFrame:
    """Parse downloaded mobility files into typed records. Records without a valid date have ``problem`` set."""
    files = downloads.filter(col("file_kind") == "mobility").select(
        "file_id", "economy_id", *file_details, "body"
    )
    return (
        select_csv_columns(
            files,
            {name: FILE_HEADERS.get(name, name) for name in (*TEXT_COLUMNS, *_PARSERS)},
        )
        .filter(col("record_no").isNotNull())
        .select(
            "file_id",
            "record_no",
            "economy_id",
            *file_details,
            *TEXT_COLUMNS,
            *(parse(col(name)).alias(name) for name, parse in _PARSERS.items()),
            col("report_date").alias("date_text"),
        )
        .withColumn("problem", when(col("report_date").isNull(), INVALID_DATE))
    )


def read_report_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read typed reports from CSV files in a folder. Use this for a global file too large to store as one table row."""
    parsers = {FILE_HEADERS.get(name, name): parse for name, parse in _PARSERS.items()}
    column_renames = {header: name for name, header in FILE_HEADERS.items()}
    return read_csv_typed(spark, path, parsers, **options).withColumnsRenamed(
        column_renames
    )


def parse_report_records(
    text: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse the place, date and ``measures`` from CSV records with an ``economy_id``, keeping the raw date string."""
    return text.select(
        field_text(text, "economy_id").try_cast("bigint").alias("economy_id"),
        *(
            field_text(text, name).alias(name)
            for name in ("sub_region_1", "sub_region_2")
        ),
        *(
            _PARSERS[name](field_text(text, FILE_HEADERS[name])).alias(name)
            for name in ("report_date", *measures)
        ),
        field_text(text, FILE_HEADERS["report_date"]).alias("date_text"),
    )
