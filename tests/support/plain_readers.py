"""Reference readers that parse each download with the standard library and share no code with the Spark readers."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta
from html.parser import HTMLParser
from operator import itemgetter
from urllib.parse import urlsplit
from xml.dom import minidom

import pyarrow.parquet as pq

MEASURES = [
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
]
LINK_TEXTS = {
    "labour": "Labour-market-statistics-",
    "consents": "building-consents-issued-",
    "patronage": "daily-patronage-for-at",
}
_MEMBERS = {
    "labour": ("hlfs", "latin-1"),
    "consents": ("Building consents by region (Quarterly).csv", "utf-8"),
}
LABEL_HEADERS = {
    "labour": {
        "labour_status": "Persons Employed, Unemployed, Not in Labour Force (for current quarter)",
        "regional_council": "Regional Council",
        "youth_age_group": "Youth age groups",
    },
    "consents": {f"series_title_{i}": f"Series_title_{i}" for i in (1, 2, 3)},
}

edition = itemgetter("fetched_at", "file_id")


def read_table_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def group_rows(rows: Iterable, key_fn: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def number(text: str | None) -> float | None:
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_date(text: str | None, pattern: str, date_format: str) -> date | None:
    try:
        return (
            datetime.strptime(text, date_format).date()
            if text and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def iso_date(text: str | None) -> date | None:
    return parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def label(day: date) -> str:
    return f"{day.year} Q{(day.month + 2) // 3}"


def csv_lines(text: str | None) -> list[list[str]]:
    return [line for line in csv.reader(io.StringIO(text or "", newline="")) if line]


def csv_records(text: str | None) -> Iterator[tuple[int, dict]]:
    lines = csv_lines(text)
    for record_no, line in enumerate(lines[1:], 1):
        yield record_no, {
            header: field for header, field in zip(lines[0], line) if field
        }


def extract_hrefs(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a":
                hrefs.extend(
                    [value or "" for name, value in attributes if name == "href"][:1]
                )

    AnchorParser().feed(html or "")
    return hrefs


def links(input_dir: str, patterns: dict[str, str] = LINK_TEXTS) -> Iterator[dict]:
    for page in read_table_rows(input_dir, "landing_pages"):
        url_parts = urlsplit(page["url"])
        for kind, pattern in patterns.items():
            href = url = next(
                (
                    href
                    for href in extract_hrefs(page["html"])
                    if re.search(pattern, href)
                ),
                None,
            )
            if href and not href.startswith(("http://", "https://")):
                url = f"{url_parts.scheme}://{url_parts.netloc}/{href.lstrip('/')}"
            yield page | {"link_kind": kind, "href": href, "link_url": url}


def archive_records(input_dir: str, kind: str) -> Iterator[dict]:
    """Yield all records from archives of the given kind. ``period_date`` is None for invalid periods."""
    member_substring, encoding = _MEMBERS[kind]
    for file in read_table_rows(input_dir, "release_archives"):
        buffer = io.BytesIO(file["file_bytes"] or b"")
        if LINK_TEXTS[kind] not in file["url"] or not zipfile.is_zipfile(buffer):
            continue
        archive = zipfile.ZipFile(buffer)
        for name in [name for name in archive.namelist() if member_substring in name][
            :1
        ]:
            for record_no, fields in csv_records(archive.read(name).decode(encoding)):
                period = parse_date(fields.get("Period"), r"\d{4}\.\d\d?", "%Y.%m")
                yield file | {
                    "record_no": record_no,
                    "series_reference": fields.get("Series_reference"),
                    "period_text": fields.get("Period"),
                    "period_date": period,
                    "quarter_label": period and label(period),
                    "value_text": fields.get("Data_value"),
                    "data_value": number(fields.get("Data_value")),
                    **{
                        column: fields.get(header)
                        for column, header in LABEL_HEADERS[kind].items()
                    },
                }


def mobility_records(input_dir: str) -> Iterator[dict]:
    for file in read_table_rows(input_dir, "csv_downloads"):
        for record_no, fields in csv_records(
            file["body"] if file["file_kind"] == "mobility" else None
        ):
            date_text = fields.get("date")
            yield file | fields | {
                "record_no": record_no,
                "report_date": iso_date(date_text)
                or parse_date(date_text, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
                "census_fips_code": number(fields.get("census_fips_code")),
                **{
                    name: number(fields.get(f"{name}_percent_change_from_baseline"))
                    for name in MEASURES
                },
            }


def spending_cells(input_dir: str) -> Iterator[dict]:
    for file in read_table_rows(input_dir, "csv_downloads"):
        lines = (
            csv_lines(file["body"])
            if file["file_kind"] in ("card_national", "card_regional")
            else []
        )
        for line_no, line in enumerate(lines[1:], 1):
            for week_no, week_label in enumerate(lines[0][2:]):
                year = 2020 if week_no < 48 else 2021 if week_no < 100 else 2022
                yield file | {
                    "line_no": line_no,
                    "week_no": week_no,
                    "series_name": line[0] or None,
                    "week_label": week_label,
                    "year": year,
                    "week_date": parse_date(
                        f"{week_label}-{year}", r"\w{3}-\d\d?-\d{4}", "%b-%d-%Y"
                    ),
                    "points": (
                        number(line[week_no + 2]) if week_no + 2 < len(line) else None
                    ),
                }


def _elements(archive: zipfile.ZipFile, member: str, tag: str) -> list:
    return (
        minidom.parseString(archive.read(member)).getElementsByTagName(tag)
        if member in archive.namelist()
        else []
    )


def _inner_text(element: minidom.Element, tag: str) -> str:
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def cell_date(value: float | str | None) -> date | None:
    return (
        date(1899, 12, 30) + timedelta(int(value))
        if isinstance(value, float)
        else iso_date(value)
    )


def cell_number(value: float | str | None) -> float | None:
    return value if isinstance(value, float) else None


def sheets(input_dir: str) -> Iterator[dict]:
    """Yield each sheet of the readable workbooks, with ``cells`` keyed by (row, column).

    Assumes style index 1 is the date format, as it is in the sample workbooks.
    """
    for file in read_table_rows(input_dir, "workbook_files"):
        buffer = io.BytesIO(file["file_bytes"] or b"")
        if not zipfile.is_zipfile(buffer):
            continue
        archive = zipfile.ZipFile(buffer)
        shared_strings = [
            _inner_text(item, "t")
            for item in _elements(archive, "xl/sharedStrings.xml", "si")
        ]
        relationships = _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        for sheet_no, sheet in enumerate(
            _elements(archive, "xl/workbook.xml", "sheet")
        ):
            cells, date_cells = {}, set()
            for cell in _elements(
                archive, f"xl/{targets[sheet.getAttribute('r:id')]}", "c"
            ):
                address = cell.getAttribute("r")
                raw_value = _inner_text(cell, "v")
                position = int(address[1:]), ord(address[0]) - 64
                match cell.getAttribute("t"):
                    case "":
                        cells[position] = float(raw_value)
                    case "s":
                        cells[position] = shared_strings[int(raw_value)]
                    case "inlineStr":
                        cells[position] = _inner_text(cell, "t")
                if cell.getAttribute("s") == "1":
                    date_cells.add(position)
            yield file | {
                "sheet_no": sheet_no,
                "sheet_name": sheet.getAttribute("name"),
                "cells": cells,
                "dated": date_cells,
            }


def patronage_days(input_dir: str) -> Iterator[dict]:
    daily_rows = []
    for sheet in sheets(input_dir):
        cells = sheet["cells"] if sheet["book_kind"] == "patronage" else {}
        headers = {
            value: column
            for (row, column), value in sorted(cells.items(), reverse=True)
            if row == 5
        }
        for (row, column), value in cells.items():
            if row > 5 and column == headers.get("Business Date") and cell_date(value):
                total = cell_number(cells.get((row, headers.get("Total"))))
                daily_rows.append(
                    sheet
                    | {
                        "row_no": row,
                        "business_date": cell_date(value),
                        "boardings": total,
                    }
                )
    for file_rows in group_rows(daily_rows, itemgetter("file_id")).values():
        for row_pos, row in enumerate(
            sorted(file_rows, key=itemgetter("sheet_no", "row_no"), reverse=True)
        ):
            yield row | {"row_pos": row_pos}
