"""Builders for small synthetic test inputs: table rows, archives, workbooks and feed pages."""

import io
import json
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from areapulse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in re.findall(r"(\w+) (\w+)", SCHEMAS[name])
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(
    input_dir: Path, as_folders: Sequence[str] = (), **tables: Sequence[Mapping]
) -> str:
    for name in SCHEMAS:
        path = input_dir / (
            f"{name}.parquet/part-0.parquet"
            if name in as_folders
            else f"{name}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
    return str(input_dir)


def fetch_time(offset_hours: int) -> datetime:
    """Return a fetch timestamp ``offset_hours`` after a fixed base time."""
    return datetime(2022, 10, 1) + timedelta(hours=offset_hours)


def days_from(start_date: date, count: int, step: int = 1) -> list[date]:
    return [start_date + timedelta(days=i * step) for i in range(count)]


def make_delivery(
    obs_id: int, day: date | str | None, value: float | None, **overrides: object
) -> dict:
    """Build an observation row, defaulting to a light vehicle traffic count."""
    row = {
        "economy_id": 1,
        "resource_id": "CPTRA5",
        "geo": "North",
        "label1": "Light vehicles",
        "fetched_at": fetch_time(0),
    }
    return (
        row
        | {"obs_id": obs_id, "period_text": day and str(day), "obs_value": value}
        | overrides
    )


def report(day: date | None, **overrides: object) -> dict:
    """Build a mobility report row, defaulting to an area-level report."""
    return {"economy_id": 1, "sub_region_1": "North", "report_date": day} | overrides


def area(area_id: int = 1, name: str = "North", **overrides: object) -> dict:
    return {
        "area_id": area_id,
        "economy_id": 1,
        "area_name": name,
        "metro_name": f"{name} metro",
    } | overrides


def page_url(page_no: int) -> str:
    """Return the URL of a feed page. Page numbers are zero-based."""
    return "https://feed.example/o?q" + (f"&$skiptoken={page_no}" if page_no else "")


def response(
    page_id: int,
    page_no: int,
    next_page_no: int | None,
    records: Sequence = (),
    **overrides: object,
) -> dict:
    """Build a feed page row, defaulting to a successful response for pull 1."""
    body = {"value": list(records)} | (
        {} if next_page_no is None else {"@odata.nextLink": page_url(next_page_no)}
    )
    row = {
        "page_id": page_id,
        "pull_id": 1,
        "economy_id": 1,
        "request_url": page_url(page_no),
        "http_status": 200,
    }
    return row | {"fetched_at": fetch_time(0), "body": json.dumps(body)} | overrides


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def sheet_xml(rows: Mapping[int, Sequence[float | str | None]]) -> str:
    """Render worksheet row XML from a mapping of row number to cell values, starting at column A."""

    def render_cell(address: str, value: float | str) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_no: int) -> str:
        return "".join(
            render_cell(f"{column}{row_no}", value)
            for column, value in zip("ABCDEF", rows[row_no])
            if value is not None
        )

    return "".join(f'<row r="{row_no}">{render_cells(row_no)}</row>' for row_no in rows)


def workbook(
    sheets: Mapping[str, str], shared_strings_xml: str = "", styles_xml: str = ""
) -> bytes:
    """Build an XLSX file from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>'
        for i, name in numbered_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="worksheets/sheet{i}.xml"/>'
        for i, _ in numbered_sheets
    )
    parts = {
        "xl/workbook.xml": f"<workbook {_SPREADSHEET_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    for i, name in numbered_sheets:
        sheet_data = f"<sheetData>{sheets[name]}</sheetData>"
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}>{sheet_data}</worksheet>"
        )
    return make_zip(parts)
