"""Card-spending cross-tabs: one line per series and one column per week, with week labels that omit the year."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline_outer,
    lit,
    nullif,
    size,
    struct,
    transform,
)

from areapulse.functions.dates import date_from_label
from areapulse.functions.numbers import band_label, to_number
from areapulse.sources.csv_text import explode_records, split_files

NATIONAL = "card_national"
REGIONAL = "card_regional"

# The index of each year's first week column, counting from the files' first week in February 2020.
WEEK_YEARS = {0: 2020, 48: 2021, 100: 2022}

# Each line starts with the series name and one other non-week field.
_LEADING_FIELDS = 2


def _split_matrices(downloads: DataFrame) -> DataFrame:
    return split_files(downloads.filter(col("file_kind").isin(NATIONAL, REGIONAL)))


def _has_cells() -> Column:
    return (size("records") > 0) & (size("header") > _LEADING_FIELDS)


def parse_matrix_files(
    downloads: DataFrame, years: Mapping[int, int] = WEEK_YEARS
) -> DataFrame:
    """Return the spending files that have data cells, each with its ``records`` and its dated ``weeks``."""

    def parse_week(label: Column, week_no: Column) -> Column:
        week_date = date_from_label(label, band_label(week_no, years))
        return struct(
            week_no.alias("week_no"),
            label.alias("week_label"),
            week_date.alias("week_date"),
        )

    return (
        _split_matrices(downloads)
        .filter(_has_cells())
        .withColumn(
            "weeks",
            transform(
                F.slice("header", _LEADING_FIELDS + 1, size("header")), parse_week
            ),
        )
        .drop("header")
    )


def find_empty_files(downloads: DataFrame) -> DataFrame:
    """Return the spending files that ``parse_matrix_files`` drops for having no data cells, with ``problem`` set."""
    empty_files = _split_matrices(downloads).filter(~_has_cells())
    return empty_files.select(
        "file_id", "economy_id", "file_kind", lit("no cells").alias("problem")
    )


def explode_matrix_lines(files: DataFrame) -> DataFrame:
    """Explode the output of ``parse_matrix_files`` into one row per line.

    Each row has its ``line_no``, ``series_name`` and ``fields``, which is truncated to the header's length.
    """
    return (
        explode_records(files)
        .withColumnRenamed("record_no", "line_no")
        .withColumn("series_name", nullif(get("fields", 0), lit("")))
        .withColumn("fields", F.slice("fields", 1, size("weeks") + _LEADING_FIELDS))
    )


def parse_week_points(fields_col: str) -> Column:
    """Parse a line's value for the week in ``week_no``, or return null if the cell is missing or not numeric."""
    return to_number(get(fields_col, col("week_no") + _LEADING_FIELDS))


def explode_matrix_cells(files: DataFrame) -> DataFrame:
    """Unpivot the output of ``parse_matrix_files`` to one row per line and week, with the cell value as ``points``."""
    return (
        explode_matrix_lines(files)
        .select("*", inline_outer("weeks"))
        .select(
            "file_id",
            "line_no",
            "week_no",
            "economy_id",
            "file_kind",
            "series_name",
            "week_label",
            "week_date",
            parse_week_points("fields").alias("points"),
        )
    )
