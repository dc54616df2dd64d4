"""Tests for edge-case and malformed CSV, ZIP, XLSX and HTML input. All data, including corrupt files, is synthetic."""

import random
import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, transform

from areapulse.functions.numbers import to_number
from areapulse.sources.archives import MISSING_MEMBER, read_zip_member
from areapulse.sources.csv_files import read_csv_strings, read_csv_typed
from areapulse.sources.csv_text import select_csv_columns, split_fields, split_files
from areapulse.sources.downloads import UNREADABLE, read_landed_files
from areapulse.sources.links import absolute_url, first_matching_link, extract_links
from areapulse.sources.mobility import FILE_HEADERS, read_report_files
from areapulse.sources.workbooks import explode_cells, read_sheet_rows, union_sheets
from areapulse.sources.xlsx import MISSING_SHEET
from tests.support.build import sheet_xml, workbook, make_zip
from tests.support.compare import assert_same_rows
from tests.support.plain_readers import csv_lines


def make_files_df(spark, *contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id int, file_bytes binary"
    )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text('ab é,,""\r\n\n', max_size=30), min_size=60, max_size=60))
def test_csv_parsing_matches_stdlib_csv(spark, bodies):
    files_df = split_files(
        spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    )
    for n, header, records in files_df.select(
        "n", "header", transform("records", split_fields)
    ).collect():
        assert ([header, *records] if header else []) == csv_lines(bodies[n])


def test_columns_are_resolved_by_header_per_file(spark):
    bodies = [
        '\ufeffa,"b, c",a\r\n1,"x\r\n""y""",9,surplus\r\n\r\n2\r\n',
        '"b, d",z\n ,\n',
        "a\n",
        "",
        None,
    ]
    files_df = spark.createDataFrame(
        list(enumerate(bodies)), "file_id int, body string"
    )
    records_df = select_csv_columns(
        files_df, {"a": "a", "b": re.compile("^b,")}
    ).dropna(subset=["record_no"])
    assert_same_rows(
        records_df, [(0, 1, "1", 'x\r\n"y"'), (0, 2, "2", None), (1, 1, None, " ")]
    )


def test_long_fields_and_lines_are_not_truncated(spark):
    body = "a,b\n" + '"' + 'x""' * 200_000 + '",' + "y," * 200_000
    record = select_csv_columns(
        spark.createDataFrame([(1, body)], "file_id int, body string"),
        {"a": "a", "b": "b"},
    ).first()
    assert (record.a, record.b) == ('x"' * 200_000, "y")


def test_large_file_is_parsed_across_partitions_with_sequential_record_numbers(spark):
    body = "\n".join(["a", *map(str, range(1, 20_002))])
    records_df = select_csv_columns(
        spark.createDataFrame([(1, body)], "file_id int, body string"), {"a": "a"}
    )
    assert_same_rows(records_df, [(1, n, str(n)) for n in range(1, 20_002)])
    assert records_df.select(spark_partition_id()).distinct().count() > 4


def test_reads_csv_directory_as_string_or_typed_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        'Period,n.b.\n2020.10,"Sø, ""x""",\n'.encode("latin-1")
    )
    (tmp_path / "two.csv").write_bytes(b"Period,n.b.\n..,NA\n")
    options = {"encoding": "ISO-8859-1", "missing": ["NA"]}
    assert_same_rows(
        read_csv_strings(spark, str(tmp_path), **options),
        [("2020.10", 'Sø, "x"'), ("..", None)],
    )
    typed_df = read_csv_typed(spark, str(tmp_path), {"Period": to_number}, **options)
    assert_same_rows(typed_df, [(2020.1, 'Sø, "x"'), (None, None)])


def test_mobility_files_are_typed_by_column_name(spark, tmp_path):
    header = ",".join(
        [*reversed(FILE_HEADERS.values()), "census_fips_code", "country_region_code"]
    )
    (tmp_path / "world.csv").write_text(f"{header}\n6,5,4,3,2,x,2/3/2021,,NA\n")
    row = read_report_files(spark, str(tmp_path)).first()
    assert (row.report_date, row.residential, row.retail_and_recreation) == (
        date(2021, 2, 3),
        6.0,
        None,
    )
    assert row.country_region_code == "NA"


def test_reads_first_matching_zip_member_and_flags_invalid_archives(spark):
    valid_zip = make_zip(
        {"DATA.csv": "a\n0", "z/data-1.csv": "a\nø", "a/data-2.csv": "a\n2"}
    )
    non_utf8_zip = make_zip({"data.csv": "a\nø".encode("latin-1")})
    files_df = make_files_df(
        spark,
        valid_zip,
        make_zip({"other.csv": "a\n1"}),
        valid_zip[:-30],
        b"<html>",
        None,
        non_utf8_zip,
        make_zip({"data": ""}),
    )
    assert_same_rows(
        read_zip_member(files_df, "data", {"a": "a"}).select("file_id", "a", "problem"),
        [
            (0, "ø", None),
            (1, None, MISSING_MEMBER),
            *((n, None, UNREADABLE) for n in (2, 3, 4, 5)),
        ],
    )


@pytest.mark.parametrize("block_size", [7, 64])
def test_large_zip_member_is_split_on_record_boundaries(spark, block_size):
    rng = random.Random(6)
    fields = ["x", "", '"two\r\nlines"', '"say ""hi"", twice"', "é" * 40]
    text = "a,b\r\n" + "".join(
        f"{n},{rng.choice(fields)}\r\n" + "\r\n" * (n % 3 == 0) for n in range(80)
    )
    valid_zip = make_zip({"data.csv": text})
    bad_checksum_zip = valid_zip.replace(b"\n78,", b"\n87,")
    records_df = read_zip_member(
        make_files_df(spark, valid_zip, bad_checksum_zip),
        "data",
        {"a": "a", "b": "b"},
        block_size=block_size,
    )
    expected = [
        (0, None, n, a, b or None) for n, (a, b) in enumerate(csv_lines(text)[1:], 1)
    ]
    assert_same_rows(records_df, [*expected, (1, UNREADABLE, None, None, None)])


def test_reads_zip_members_from_landing_directory(spark, tmp_path):
    (tmp_path / "release.zip").write_bytes(make_zip({"data.csv": "a\n1"}))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert_same_rows(
        read_zip_member(
            read_landed_files(spark, str(tmp_path), "*.zip"), "data", {"a": "a"}
        ).select("a"),
        [("1",)],
    )


def test_parses_all_cell_types(spark):
    shared_strings = "<si><r><t>rich </t></r><r><t>&amp; text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    formats = {164: "dd\\-mmm", 165: "0.0 &quot;days&quot;", 166: "h:mm", 167: "[Red]0"}
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, *formats)
    )
    first_sheet = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="str"><f>A1</f><v> a_x000D_b </v></c>
          <c r="AA2"><f>1+1</f><v>2</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c s="1"/></row>"""
    second_sheet = (
        "<row>"
        + "".join(f'<c s="{style}"><v>44805.5</v></c>' for style in range(1, 6))
        + "</row>"
    )
    xlsx_bytes = workbook(
        {"One": first_sheet, "Two": second_sheet},
        shared_strings,
        f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
    )
    cells_df = explode_cells(read_sheet_rows(make_files_df(spark, xlsx_bytes))).drop(
        "file_id", "problem"
    )
    assert_same_rows(
        cells_df,
        [
            (0, "One", 2, 2, None, "rich & text", None),
            (0, "One", 2, 4, None, " a\rb ", None),
            (0, "One", 2, 27, 2.0, None, None),
            *(
                (1, "Two", 1, n, 44805.5, None, date(2022, 9, 1) if n <= 2 else None)
                for n in range(1, 6)
            ),
        ],
    )


def test_invalid_workbook_returns_only_an_error_row(spark):
    valid_xlsx = workbook({"wanted": sheet_xml({1: [1]})})
    corrupt_sheet_xlsx = workbook({"Wanted": sheet_xml({1: [1]}), "Other": "<row>"})
    rows_df = read_sheet_rows(
        make_files_df(
            spark,
            valid_xlsx,
            corrupt_sheet_xlsx,
            valid_xlsx[:50],
            None,
            make_zip({"a": "b"}),
        ),
        ["Wanted"],
    )
    assert_same_rows(
        rows_df.select("file_id", "problem"),
        [(0, MISSING_SHEET), *((n, UNREADABLE) for n in range(1, 5))],
    )


def test_union_sheets_resolves_columns_by_header_per_sheet(spark):
    sheets = {
        "moved": sheet_xml({1: ["Total"], 2: ["x", "Total", "Total"], 3: [1, 2, 3]}),
        "plain": sheet_xml({2: ["Total"], 4: [4]}),
        "other": sheet_xml({2: ["total"], 3: [5]}),
    }
    union_df = union_sheets(
        read_sheet_rows(make_files_df(spark, workbook(sheets))), 2, {"total": "Total"}
    )
    assert_same_rows(
        union_df.select("sheet_no", "row_no", "total.number_value"),
        [(0, 3, 2.0), (1, 4, 4.0), (2, 3, None)],
    )


def test_extracts_links_only_from_anchor_elements(spark):
    cases = {
        '<a href="/get-1"></a><a href="/get-2">': "/get-1",
        "<A CLASS=x HREF = '/get-1'>": "/get-1",
        "<a href=/get-1?a=b&amp;c=d>": "/get-1?a=b&c=d",
        '<a title="x > y" data-href="/get-0" hreflang=en href="/get-1">': "/get-1",
        '<!-- <a href="/get-0"> --><!--><a href="/get-1">': "/get-1",
        '<SCRIPT>\'<a href="/get-0">\'</script ><a\nhref="/get-1">': "/get-1",
        '<img alt=\'<a href="/get-0">\'><area href="/get-0"><a href="/x" href="/get-0">': None,
        '<p>it\'s 1 < 2</p><a href="/get&#45;1&#x26;&apos;&eacute;&amp;amp;&nope;&copy=1&#x1F600;">': (
            "/get-1&'é&amp;&nope;&copy=1😀"
        ),
        '<a href="/GET-1"><a name="/get-1"><!-- <a href="/get-1">': None,
        "<b>" * 100_000 + "<a " * 50_000 + '><a href="/get-1">': "/get-1",
        None: None,
    }
    df = spark.createDataFrame(list(enumerate(cases)), "n int, html string")
    assert_same_rows(
        df.select("n", first_matching_link(extract_links("html"), "get-")),
        enumerate(cases.values()),
    )


def test_relative_links_resolve_against_site_root(spark):
    urls = {
        "f": "https://a.example:8/f",
        "//f": "https://a.example:8/f",
        "http://b.example/f": "http://b.example/f",
    }
    df = spark.createDataFrame(
        [(href, "https://a.example:8/deep/page?q") for href in urls],
        "href string, page string",
    )
    assert_same_rows(df.select("href", absolute_url("href", "page")), urls.items())
