"""Parsers for the source date formats, and calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    lit,
    lpad,
    month,
    quarter,
    raise_error,
    regexp_replace,
    replace,
    try_to_date,
    when,
)

from areapulse.functions.columns import ColumnOrName, as_column, concat_row

# Spreadsheets store a date as the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)

_YEAR = "(?!0000)[0-9]{4}"


def _parse(text: Column, pattern: str, iso_text: Column, strict: bool) -> Column:
    """Cast ``iso_text`` to a date if ``text`` fully matches ``pattern``. A bare cast would also accept ``2021``."""
    parsed = when(text.rlike(rf"\A(?:{pattern})\z"), iso_text.try_cast("date"))
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("not a valid date: "), text))),
    )


def parse_year_month(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``2020.09`` as 1 September 2020. ``2020.1`` is January and ``2020.10`` is October.

    Like the other ``parse_*`` functions here, this returns null for invalid text, or fails the query if ``strict``.
    """
    text = as_column(text)
    return _parse(
        text, rf"{_YEAR}\.[0-9]{{1,2}}", replace(text, lit("."), lit("-")), strict
    )


def parse_iso_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd``."""
    text = as_column(text)
    return _parse(text, rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", text, strict)


def parse_day(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date formatted as ``yyyy-MM-dd`` or ``yyyy/MM/dd``. The feed uses both formats."""
    text = as_column(text)
    return _parse(
        text,
        rf"{_YEAR}([-/])[0-9]{{2}}\1[0-9]{{2}}",
        replace(text, lit("/"), lit("-")),
        strict,
    )


def parse_month_first_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a date formatted as ``M/d/yyyy``."""
    text = as_column(text)
    pattern = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
    return _parse(text, pattern, regexp_replace(text, pattern, "$3-$1-$2"), strict)


def date_from_label(label: ColumnOrName, year: ColumnOrName) -> Column:
    """Build a date from a month-day label such as ``Feb-02`` and a year. Return null if the date is invalid."""
    is_well_formed = as_column(label).rlike(r"\A[A-Za-z]{3}-[0-9]{1,2}\z")
    return when(is_well_formed, try_to_date(concat_row(label, year), "MMM-d-yyyy"))


def date_from_serial(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time. Return null outside the years 1 to 9999."""
    days = as_column(serial).try_cast("int")
    in_range = days.between(
        (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    return when(in_range, date_add(lit(SERIAL_EPOCH), days))


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as its calendar quarter, such as ``2020 Q3``. The labels sort chronologically."""
    return concat(
        lpad(F.year(day).cast("string"), 4, "0"), lit(" Q"), quarter(day).cast("string")
    )


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential calendar month index, for range-based window frames."""
    return F.year(day) * 12 + month(day) - 1


def quarter_number(day: ColumnOrName) -> Column:
    """Return a sequential calendar quarter index."""
    return F.year(day) * 4 + quarter(day) - 1
