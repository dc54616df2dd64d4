"""Display formats and headings, kept in column metadata so that stored values stay unrounded."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, when
from pyspark.sql.types import StructField, StructType

from areapulse.functions.columns import named
from areapulse.functions.display import format_display_text, format_type
from areapulse.sources.xlsx import column_number

# Row limit of a spreadsheet tab, including the header row.
MAX_TAB_ROWS = 1 << 20

_RANGE = re.compile(r"([A-Z]+)([1-9][0-9]*)?(?::([A-Z]+)([1-9][0-9]*)?)?")


def format_columns(
    df: DataFrame,
    formats: Mapping[str, str],
    keys: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Attach a format pattern to each A1-style range, such as ``{"A": "dd-mmm", "B:D": "0.0%", "C2:D5": "0%"}``.

    Letters index the visible columns, which exclude ``keys``. Numbers index the rows within each key, sorted by
    ``order``, with the header as row 1. Later ranges take precedence where they overlap, and any part of a range
    outside the table is ignored.
    """
    visible_columns = [name for name in df.columns if name not in keys]
    metadata_by_column = {field.name: dict(field.metadata) for field in df.schema}
    for cell_range, pattern in formats.items():
        range_match = _RANGE.fullmatch(cell_range)
        if range_match is None:
            raise ValueError(f"not a column range or a range of cells: {cell_range!r}")
        left, top, right, bottom = (
            range_match.groups() if range_match[3] else range_match.groups()[:2] * 2
        )
        if (top or bottom) and order is None:
            raise ValueError(
                f"{cell_range!r} is not a column range, so the order of the rows must be given"
            )
        base_format = {"format_type": format_type(pattern), "format_pattern": pattern}
        for metadata in map(
            metadata_by_column.get,
            visible_columns[column_number(left) - 1 : column_number(right)],
        ):
            if top or bottom:
                cell_format = base_format | {
                    "top": int(top or 1),
                    "bottom": int(bottom or MAX_TAB_ROWS),
                }
                metadata["cell_formats"] = [
                    *metadata.get("cell_formats", []),
                    cell_format,
                ]
                metadata["rows_by"] = [*(key for key in keys if key != order), order]
            else:
                metadata |= base_format | (
                    {"cell_formats": []} if "cell_formats" in metadata else {}
                )
    return with_metadata(df, metadata_by_column)


def with_metadata(
    df: DataFrame, metadata_by_column: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Merge entries into the metadata of the named columns."""
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={**field.metadata, **metadata_by_column.get(field.name, {})},
        )
        for field in df.schema
    ]
    return df.to(StructType(fields))


def get_display_format(field: StructField) -> str | None:
    """Return a column's format pattern, or None if unset."""
    return field.metadata.get("format_pattern")


def heading_of(field: StructField) -> str | None:
    """Return a column's display heading, or None if unset."""
    return field.metadata.get("heading")


def get_all_display_formats(field: StructField) -> set[str]:
    """Return a field's column-level and cell-level format patterns."""
    return {
        get_display_format(field),
        *(fmt["format_pattern"] for fmt in field.metadata.get("cell_formats", [])),
    } - {None}


def map_cell_formats(
    field: StructField,
    render: Callable[[str | None], Column],
    rows_by: Sequence[str] = (),
) -> Column:
    """Build an expression that applies ``render`` to each cell's format pattern, or to None for unformatted cells.

    ``rows_by`` lists the partition keys and then the sort column for row numbering. It defaults to the field metadata.
    """
    rendered = render(get_display_format(field))
    for fmt in field.metadata.get("cell_formats", []):
        *keys, order = map(named, rows_by or field.metadata["rows_by"])
        row_no = row_number().over(Window.partitionBy(*keys).orderBy(order)) + 1
        rendered = when(
            row_no.between(fmt["top"], fmt["bottom"]), render(fmt["format_pattern"])
        ).otherwise(rendered)
    return rendered


def render_formatted_columns(df: DataFrame) -> DataFrame:
    """Replace each column that has a format pattern with its formatted text."""

    def render_column(field: StructField) -> Column:
        value = named(field.name)
        return map_cell_formats(
            field,
            lambda pattern: (
                format_display_text(value, pattern) if pattern else value.cast("string")
            ),
        )

    return df.withColumns(
        {
            field.name: render_column(field)
            for field in df.schema
            if get_all_display_formats(field)
        }
    )


def headings(df: DataFrame) -> list[str]:
    """Return each column's heading in order, falling back to the column name."""
    return [heading_of(field) or field.name for field in df.schema]
