"""Tests that load jobs and raw scans match the reference readers, retain rejected rows and load each file once."""

from operator import itemgetter

import pytest

from areapulse.jobs import loads
from areapulse.recipes import combinations, scans, values, windows
from areapulse.run import Run
from areapulse.sinks.loads import LoadTable
from areapulse.sources.links import release_links
from tests.support import plain_readers as plain
from tests.support.build import fetch_time, make_zip
from tests.support.compare import assert_has_records, assert_same_rows
from tests.support.plain_tables import get_latest_file_rows


def dated_records_reader(kind):
    return lambda folder: (
        record
        for record in plain.archive_records(folder, kind)
        if record["period_date"]
    )


def dated_reports(folder):
    return (
        record for record in plain.mobility_records(folder) if record["report_date"]
    )


def workbook_cells(folder):
    for sheet in plain.sheets(folder):
        for position, value in sheet["cells"].items():
            date_value = plain.cell_date(value) if position in sheet["dated"] else None
            value_column = "number_value" if isinstance(value, float) else "text_value"
            yield sheet | {
                "row_no": position[0],
                "column_no": position[1],
                value_column: value,
                "date_value": date_value,
            }


def csv_fields(folder):
    for file in plain.read_table_rows(folder, "csv_downloads"):
        lines = plain.csv_lines(file["body"])
        for record_no, line in enumerate(lines[1:], 1):
            for field_no, (header, text) in enumerate(
                zip(lines[0], line + [None] * len(lines[0]))
            ):
                yield file | {
                    "record_no": record_no,
                    "field_no": field_no,
                    "heading": header,
                    "text": text,
                }


def unemployment_tabs(folder):
    for sheet in plain.sheets(folder):
        for row_no in {
            row
            for row, _ in sheet["cells"]
            if row > 4 and sheet["sheet_name"] == "Unemployment"
        }:
            day, area_rate, rest_rate = (
                sheet["cells"].get((row_no, column)) for column in (1, 2, 3)
            )
            rates = {
                "area_rate": plain.cell_number(area_rate),
                "rest_rate": plain.cell_number(rest_rate),
            }
            yield sheet | rates | {"row_no": row_no, "day": plain.cell_date(day)}


def national_weeks(folder):
    national_cells = (
        cell
        for cell in plain.spending_cells(folder)
        if cell["file_kind"] == "card_national"
    )
    for cells in plain.group_rows(
        national_cells, itemgetter("file_id", "week_no")
    ).values():
        yield cells[0] | {
            str(cell["series_name"]).lower(): cell["points"] for cell in reversed(cells)
        }


def raw_boardings(folder):
    latest_by_area = get_latest_file_rows(plain.patronage_days(folder), "area_id")
    for area_id, rows in plain.group_rows(
        plain.read_table_rows(folder, "published_patronage"), itemgetter("area_id")
    ).items():
        boardings_2022 = (
            day["boardings"]
            for day in latest_by_area.get(area_id, [])
            if day["business_date"].year == 2022
        )
        yield from (
            row | {"y2022": next(boardings_2022, None)}
            for row in sorted(rows, key=itemgetter("row_no"))
        )


REFERENCE_IMPLEMENTATIONS = {
    release_links: plain.links,
    loads.labour_archive_load: dated_records_reader("labour"),
    loads.consents_archive_load: dated_records_reader("consents"),
    loads.workbook_cells_load: workbook_cells,
    loads.patronage_sheets_load: plain.patronage_days,
    loads.mobility_csv_load: dated_reports,
    loads.spending_matrix_load: plain.spending_cells,
    scans.csv_fields: csv_fields,
    scans.cross_tab_cells: plain.spending_cells,
    scans.unemployment_tab_editions: unemployment_tabs,
    scans.patronage_tabs: plain.patronage_days,
    scans.first_download_links: lambda folder: plain.links(
        folder, {"download": r"(?i)\.(zip|xlsx)(\?|$)"}
    ),
    windows.patronage_oldest_first: plain.patronage_days,
    windows.spending_week_years: lambda folder: (
        cell for cell in plain.spending_cells(folder) if cell["line_no"] == 1
    ),
    values.spending_week_dates: lambda folder: (
        cell for cell in plain.spending_cells(folder) if cell["line_no"] == 1
    ),
    combinations.national_spending_by_week: national_weeks,
    combinations.patronage_with_raw_boardings: raw_boardings,
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, rough_dir, query):
    assert_has_records(
        query(spark, rough_dir), REFERENCE_IMPLEMENTATIONS[query](rough_dir)
    )


def test_raw_member_text_is_unchanged(spark, rough_dir):
    expected = (
        record | {"data_value": record["value_text"]}
        for record in plain.archive_records(rough_dir, "labour")
    )
    assert_has_records(
        scans.labour_member_text(spark, rough_dir).filter("problem IS NULL"), expected
    )


def test_archive_load_is_idempotent_and_retains_rejects(spark, inputs, tmp_path):
    def make_archive_row(file_id, content):
        url = "https://stats.example/Labour-market-statistics-1.zip"
        return {
            "file_id": file_id,
            "economy_id": 1,
            "url": url,
            "fetched_at": fetch_time(0),
            "file_bytes": content,
        }

    zip_bytes = make_zip({"hlfs.csv": "Period,Data_value\n2020.03,1\nsoon,2\n"})
    initial_archives = [
        make_archive_row(1, zip_bytes),
        make_archive_row(2, None),
        make_archive_row(3, make_zip({"other.csv": ""})),
    ]
    loads.labour_archive_load(
        spark, inputs(release_archives=initial_archives), tmp_path
    )
    updated_dir = inputs(
        release_archives=[*initial_archives, make_archive_row(4, zip_bytes)]
    )
    for _ in range(2):
        loaded_df = loads.labour_archive_load(spark, updated_dir, tmp_path)
        assert_same_rows(loaded_df.select("file_id", "record_no"), [(1, 1), (4, 1)])
    rejects_df = LoadTable(
        Run(spark, updated_dir, tmp_path).table("labour_records")
    ).rejects()
    assert_same_rows(
        rejects_df.select("file_id", "period_text", "problem"),
        [
            (1, "soon", "invalid period"),
            (2, None, "unreadable file"),
            (3, None, "missing member"),
            (4, "soon", "invalid period"),
        ],
    )


def test_spending_load_reports_invalid_date_labels_and_retains_their_cells(
    spark, inputs, tmp_path
):
    body = ",Latest,Feb-02,Feb-30,Feb-02\nNorth,0,1,2,3,4\n,0,5\n"
    file = {
        "file_id": 1,
        "economy_id": 1,
        "file_kind": "card_regional",
        "fetched_at": fetch_time(0),
        "body": body,
    }
    input_dir = inputs(csv_downloads=[file])
    cells_df = loads.spending_matrix_load(spark, input_dir, tmp_path)
    assert_has_records(cells_df, plain.spending_cells(input_dir))
    assert_same_rows(
        Run(spark, input_dir, tmp_path)
        .table("undated_spending_labels", "reports")
        .read(),
        [(1, 1, "Feb-30")],
    )
