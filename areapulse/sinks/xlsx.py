"""XLSX exports with one file per key, each written by the task that processes that key's partition."""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    format_string,
    lit,
    replace,
    when,
)
from pyspark.sql.types import DateType, NumericType, StructField

from areapulse.files import ClusterPath, TaskFolder
from areapulse.functions.columns import named
from areapulse.functions.dates import SERIAL_EPOCH
from areapulse.operators.reshape import union_by_name
from areapulse.sinks.formats import (
    MAX_TAB_ROWS,
    map_cell_formats,
    heading_of,
    get_all_display_formats,
)
from areapulse.sinks.tables import StoredTable

# Namespaces, content types and the first custom number format ID, as defined by the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIRST_CUSTOM_FORMAT = 164

_TEXT_CELL = '<c t="inlineStr"><is><t xml:space="preserve">%s</t></is></c>'
# Use _xHHHH_ escapes for characters that XML forbids or normalizes, and for underscores that appear to start an escape.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


class Tab(NamedTuple):
    """A worksheet of the table columns that have headings, formatted and sorted by ``order``. Empty without a table."""

    name: str
    table: DataFrame | None = None
    order: str | None = None

    @property
    def fields(self) -> list[StructField]:
        return [] if self.table is None else list(filter(heading_of, self.table.schema))


def export_workbooks(
    tabs: Sequence[Tab], key: str, target: StoredTable, max_rows: int = MAX_TAB_ROWS
) -> str:
    """Overwrite an export, writing each key's rows to ``<key>.xlsx``, and return the new directory.

    Fails if a tab exceeds ``max_rows``, since spreadsheet applications could not open it. The limit also bounds
    memory usage per task.
    """
    patterns = sorted(
        {
            pattern
            for tab in tabs
            for field in tab.fields
            for pattern in get_all_display_formats(field)
        }
    )
    headers = {
        tab.name: "".join(
            _TEXT_CELL % escape(heading_of(field)) for field in tab.fields
        )
        for tab in tabs
    }
    data_tabs = {
        tab_index: tab for tab_index, tab in enumerate(tabs) if tab.table is not None
    }
    tab_dfs = [
        tab.table.select(
            col(key).cast("string").alias("book"),
            lit(tab_index).alias("tab"),
            concat(
                *(_cell_xml(field, patterns, [key, tab.order]) for field in tab.fields)
            ).alias("cells"),
            col(tab.order).alias(f"order_{tab_index}"),
        )
        for tab_index, tab in data_tabs.items()
    ]
    sorted_df = (
        union_by_name(tab_dfs)
        .repartition("book")
        .sortWithinPartitions(
            "book", "tab", *(f"order_{tab_index}" for tab_index in data_tabs)
        )
        .select("book", "tab", "cells")
    )

    def write(output_dir: str) -> None:
        files = TaskFolder(target.spark, output_dir)
        ClusterPath(target.spark, output_dir).make_folder()
        write_partition = partial(
            _write_partition_workbooks,
            files=files,
            headers=headers,
            patterns=patterns,
            max_rows=max_rows,
        )
        exported_df = sorted_df.mapInArrow(write_partition, "book string")
        exported_df.write.format("noop").mode("append").save()

    return target.replace_files(write).folders()[0]


def _cell_xml(
    field: StructField, patterns: Sequence[str], rows_by: Sequence[str]
) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (NumericType, DateType)):
        numeric_value = (
            datediff(value, lit(SERIAL_EPOCH))
            if isinstance(field.dataType, DateType)
            else value
        )
        opening_tags = map_cell_formats(
            field,
            lambda pattern: lit(f'<c s="{[None, *patterns].index(pattern)}"><v>'),
            rows_by,
        )
        cell = concat(opening_tags, numeric_value.cast("string"), lit("</v></c>"))
    else:
        text = replace(
            replace(value.cast("string"), lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
        )
        cell = format_string(_TEXT_CELL, replace(text, lit(">"), lit("&gt;")))
    return when(value.isNull(), "<c/>").otherwise(cell)


def _write_partition_workbooks(
    batches: Iterable[pa.RecordBatch],
    files: TaskFolder,
    headers: Mapping[str, str],
    patterns: Sequence[str],
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's workbooks."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for workbook_key, workbook_rows in groupby(rows, key=itemgetter(0)):
        rows_by_tab = [[header] if header else [] for header in headers.values()]
        for _, tab_index, cells in workbook_rows:
            if len(rows_by_tab[tab_index]) == max_rows:
                raise ValueError(
                    f"tab {list(headers)[tab_index]} of workbook {workbook_key} has more than {max_rows} rows"
                )
            rows_by_tab[tab_index].append(
                _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", cells)
            )
        files.write(
            f"{quote(workbook_key, safe='')}.xlsx",
            _build_xlsx_package(dict(zip(headers, rows_by_tab)), patterns),
        )
        yield pa.record_batch({"book": [workbook_key]})


def _build_xlsx_package(
    tabs: Mapping[str, Sequence[str]], patterns: Sequence[str]
) -> bytes:
    """Build an XLSX archive from each tab's rows and the required Office Open XML parts."""
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(tabs) + 1)
    ]
    relationships = dict.fromkeys(sheet_paths, "worksheet") | {"styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(tabs, 1)
    )
    parts = {
        "[Content_Types].xml": _content_types_xml(
            relationships | {"workbook.xml": "sheet.main"}
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/styles.xml": _styles_xml(patterns),
    }
    for sheet_path, rows in zip(sheet_paths, tabs.values()):
        rows_xml = "".join(
            f'<row r="{row_no}">{cells}</row>' for row_no, cells in enumerate(rows, 1)
        )
        parts[f"xl/{sheet_path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _content_types_xml(parts: Mapping[str, str]) -> str:
    overrides = (
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in parts.items()
    )
    return (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'{"".join(overrides)}</Types>'
    )


def _relationships_xml(targets: Mapping[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _styles_xml(patterns: Sequence[str]) -> str:
    """Build the stylesheet XML. Style 0 is the default, and style n applies the nth format pattern."""
    formats = dict(enumerate(patterns, _FIRST_CUSTOM_FORMAT))
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}" applyNumberFormat="1"/>'
        for format_id in (0, *formats)
    )
    return (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts><fonts><font/></fonts>'
        "<fills><fill><patternFill/></fill></fills><borders><border/></borders>"
        f"<cellStyleXfs><xf/></cellStyleXfs><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )
