"""Executor-side parser that extracts the non-empty cells of an XLSX file, since Spark has no XLSX reader."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

MISSING_SHEET = "missing sheet"
ROW_COLUMNS = """
    sheet_no int, sheet_name string, row_no int,
    cells array<struct<column_no: int, number_value: double, text_value: string, is_date: boolean>>"""

# IDs of the built-in date number formats, as defined by the Office Open XML standard.
_BUILT_IN_DATE_FORMAT_IDS = {
    *range(14, 18),
    22,
    *range(27, 32),
    36,
    *range(50, 55),
    57,
    58,
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def column_number(letters: str) -> int:
    """Convert spreadsheet column letters to a 1-based index: A is 1 and AA is 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def decode_workbook(
    content: bytes, sheets: Sequence[str] | None = None
) -> Iterator[list[tuple]]:
    """Yield the rows of ``sheets`` (default: all) as one list. An empty row 0 records whether each sheet exists."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared_strings = [
            _extract_text(item)
            for item in _read_optional_part(archive, "xl/sharedStrings.xml").iterfind(
                "{*}si"
            )
        ]
        date_styles = _find_date_styles(_read_optional_part(archive, "xl/styles.xml"))
        sheet_entries = _list_sheets(archive)
        for sheet_no, (name, member) in enumerate(sheet_entries):
            with archive.open(member) as sheet:
                if sheets is None or name in sheets:
                    rows.append((sheet_no, name, 0, [], None))
                    rows.extend(
                        (sheet_no, name, *row, None)
                        for row in _iter_non_empty_rows(
                            sheet, shared_strings, date_styles
                        )
                    )
                else:
                    # Check that skipped sheets are well-formed XML, so all readers agree on which files are corrupt.
                    expat.ParserCreate(namespace_separator="}").ParseFile(sheet)
    yield rows + [
        (None, name, 0, [], MISSING_SHEET)
        for name in sheets or ()
        if name not in dict(sheet_entries)
    ]


def _read_optional_part(archive: zipfile.ZipFile, name: str) -> Element:
    """Parse an optional XML part of the workbook, returning an empty element if it is missing."""
    return (
        ElementTree.fromstring(archive.read(name))
        if name in archive.namelist()
        else Element("absent")
    )


def _list_sheets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """Return each sheet's name and archive member path, in tab order."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    members = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in rels
    }
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_attrs = (
        {key.rpartition("}")[2]: value for key, value in sheet.items()}
        for sheet in sheets
    )
    return [(attrs["name"], members[attrs["id"]]) for attrs in sheet_attrs]


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    return _unescape(
        "".join(
            run.text or ""
            for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
        )
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = set(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        )
        has_month = "m" in symbols and not symbols & {"h", "s"}
        is_date_format[int(custom_format.attrib["numFmtId"])] = has_month or bool(
            symbols & {"d", "y"}
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _iter_non_empty_rows(
    sheet: BinaryIO, shared_strings: Sequence[str], date_styles: set[str]
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each row's number with its numeric and text cells. A cell without an address takes the next column."""
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if row.tag != "row" and not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        row_no = int(row.get("r", row_no + 1))
        column_no, cells = 0, []
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            column_no = (
                column_number(address.rstrip("0123456789"))
                if address
                else column_no + 1
            )
            text = None
            if (
                cell_type == "n"
                and raw_value
                and math.isfinite(number := float(raw_value))
            ):
                cells.append(
                    (column_no, number, None, cell.get("s", "0") in date_styles)
                )
            elif cell_type == "s" and raw_value:
                text = shared_strings[int(raw_value)]
            elif cell_type == "str" and raw_value:
                text = _unescape(raw_value)
            elif cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(inline_tag)))
            if text:
                cells.append((column_no, None, text, False))
        row.clear()
        if cells:
            yield row_no, cells
