"""Read downloaded workbooks as DataFrames: all cells, a range of one sheet, or all sheets unioned by header."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, get, inline_outer, when

from areapulse.functions.dates import date_from_serial, parse_iso_date
from areapulse.sources.downloads import decode_files
from areapulse.sources.xlsx import ROW_COLUMNS, column_number, decode_workbook


def read_sheet_rows(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Parse workbooks into their non-empty rows, with ``sheet_no``, ``sheet_name``, ``row_no`` and ``cells``.

    If ``sheets`` is given, only those sheets are returned. Every sheet also gets an empty row 0, so a readable
    workbook always yields rows. An unreadable workbook or a missing sheet yields one error row with ``problem`` set.
    """
    return decode_files(files, partial(decode_workbook, sheets=sheets), ROW_COLUMNS)


def cell_at(column_no: int | Column) -> Column:
    """Return a sheet row's cell in the given column, or null if it is empty."""
    return get(F.filter("cells", lambda cell: cell["column_no"] == column_no), 0)


def cell_date(cell_col: str) -> Column:
    """Parse a cell as a date, from either an Excel serial number or ``yyyy-MM-dd`` text."""
    return coalesce(
        date_from_serial(f"{cell_col}.number_value"),
        parse_iso_date(f"{cell_col}.text_value"),
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode to one row per non-empty cell, keeping error rows. ``date_value`` is set for date-formatted numbers."""
    passthrough_cols = [name for name in df.columns if name != "cells"]
    return (
        df.select(*passthrough_cols, inline_outer("cells"))
        .filter(col("column_no").isNotNull() | col("problem").isNotNull())
        .withColumn(
            "date_value", when(col("is_date"), date_from_serial("number_value"))
        )
        .drop("is_date")
    )


def select_sheet_range(
    df: DataFrame, sheet: str, header_row: int, columns: Mapping[str, str]
) -> DataFrame:
    """Select the rows below the header of one sheet. ``columns`` maps output cell columns to column letters."""
    cells = {name: cell_at(column_number(letter)) for name, letter in columns.items()}
    return (
        df.filter((col("sheet_name") == sheet) & (col("row_no") > header_row))
        .withColumns(cells)
        .drop("cells")
    )


def union_sheets(
    df: DataFrame, header_row: int, columns: Mapping[str, str]
) -> DataFrame:
    """Union the rows below the header of every sheet, keeping error rows.

    ``columns`` maps each output cell column to its header, whose position may differ between sheets.
    The leftmost match is used, and a sheet without the header yields null cells.
    """

    def find_header_column(header: str) -> Column:
        leftmost = array_min(
            F.filter("cells", lambda cell: cell["text_value"] == header)["column_no"]
        )
        return F.max(when(col("row_no") == header_row, leftmost)).over(
            Window.partitionBy("file_id", "sheet_no")
        )

    return (
        df.withColumns(
            {name: find_header_column(header) for name, header in columns.items()}
        )
        .filter((col("row_no") > header_row) | col("problem").isNotNull())
        .withColumns({name: cell_at(col(name)) for name in columns})
        .drop("cells")
    )
