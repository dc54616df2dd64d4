"""Test the jobs that refresh dashboards from downloads against a brute-force merge of the sources."""

from datetime import date
from functools import cache
from operator import itemgetter

import pytest

from areapulse import cli
from areapulse.jobs import merges
from areapulse.jobs.dashboards import DAILY, WEEKLY
from areapulse.jobs.mobility_files import mobility_file_job
from areapulse.jobs.refresh import merge_pulls
from areapulse.plans.benefits import get_latest_jobseekers
from areapulse.plans.patronage import (
    PATRONAGE,
    prepare_chart_data,
    patronage_year_rollover,
    initialize_history,
)
from areapulse.run import Run
from areapulse.session import create_small_df
from areapulse.sinks.formats import headings
from areapulse.sources.csv_files import read_csv_strings
from areapulse.sources.feed_pages_sql import PULLED_RECORDS_SQL
from areapulse.sources.tables import SCHEMAS
from tests.support import plain_readers as plain
from tests.support.build import (
    area,
    days_from,
    make_delivery,
    fetch_time,
    response,
    sheet_xml,
    workbook,
    write_inputs,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain_tables import expected_table, get_latest_file_rows

FILE_BASED_OUTPUTS = {
    "unemployment_rate",
    "confidence_history",
    "confidence_recent",
    "patronage_overlay",
    "card_spending",
}


def merge_expected_series(folder, source, kind):
    def with_quarter(row):
        period = plain.parse_date(row["period_text"], r"\d{4}\.\d\d?", "%Y.%m")
        return row | {"quarter": period and plain.label(period)}

    linked_urls = {
        (link["economy_id"], link["link_url"]) for link in plain.links(folder)
    }
    keys = ("economy_id", "series_reference", "quarter")
    archive_rows = plain.archive_records(folder, kind)
    records = (
        with_quarter(row)
        for row in archive_rows
        if (row["economy_id"], row["url"]) in linked_urls
    )
    latest = get_latest_file_rows(
        (row for row in records if None not in itemgetter(*keys, "data_value")(row)),
        *keys,
    )
    unchanged = [
        row
        for row in plain.read_table_rows(folder, source)
        if itemgetter(*keys)(with_quarter(row)) not in latest
    ]
    return unchanged + [
        row | {"data_value": row["value_text"]}
        for rows in latest.values()
        for row in rows
    ]


@pytest.fixture(scope="module")
def merged_dir(tiny_dir, tmp_path_factory):
    """Return a directory of sample tables with all downloads merged into the stored sources."""
    tables = {name: plain.read_table_rows(tiny_dir, name) for name in SCHEMAS}
    pulled = sorted(
        run_sql(PULLED_RECORDS_SQL, tiny_dir).to_pylist(),
        key=itemgetter("page_id", "record_no"),
    )
    deliveries = pulled + sorted(tables["observations"], key=itemgetter("obs_id"))
    keys = ("economy_id", "sub_region_1", "sub_region_2", "report_date")
    records = (dict.fromkeys(keys) | row for row in plain.mobility_records(tiny_dir))
    area_rows = (
        row for row in records if row["sub_region_1"] and not row["sub_region_2"]
    )
    latest = get_latest_file_rows(
        (row for row in area_rows if row["report_date"]), *keys
    )
    unchanged = [
        row
        for row in tables["mobility_reports"]
        if itemgetter(*keys)(row) not in latest
    ]
    tables |= {
        "observations": [
            row | {"obs_id": obs_id} for obs_id, row in enumerate(deliveries)
        ],
        "mobility_reports": unchanged
        + [row for rows in latest.values() for row in rows],
        "labour_series": merge_expected_series(tiny_dir, "labour_series", "labour"),
        "consent_series": merge_expected_series(tiny_dir, "consent_series", "consents"),
    }
    return write_inputs(tmp_path_factory.mktemp("merged"), **tables)


@cache
def cells(name, folder):
    [sheet] = [sheet for sheet in (*WEEKLY.sheets, *DAILY.sheets) if sheet.name == name]
    value_cols = [
        column
        for column in sheet.headings
        if column != "quarter_label" and not column.endswith("_date")
    ]
    label_cols = ["region_name", "geo", "label2"]
    return {
        (
            name,
            row[sheet.keys[0]],
            *map(row.get, label_cols),
            str(row[sheet.order]),
            column,
        ): row[column]
        for row in expected_table(name, folder)
        for column in value_cols or ["y2019", "y2022"]
    }


def select_downloads_by_parity(folder, parity):
    tables = {name: plain.read_table_rows(folder, name) for name in SCHEMAS}
    for name, key in {
        "release_archives": "file_id",
        "feed_pages": "pull_id",
        "csv_downloads": "file_id",
    }.items():
        selected_ids = sorted({row[key] for row in tables[name]})[parity::2]
        tables[name] = [
            row
            for row in tables[name]
            if row[key] in selected_ids or "card" in row.get("file_kind", "")
        ]
    return tables


def test_timestamp_ties_prefer_stored_delivery_then_later_page(spark, inputs):
    def make_record(day, label, value):
        return {
            "ResourceID": "CPBEN7",
            "Geo": "North",
            "Label1": label,
            "Period": f"2022-01-0{day}",
            "Value": value,
        }

    stored = [make_delivery(-(2**63), "2022-01-01", 1.0, resource_id="CPBEN7")]
    pages = [
        response(
            9,
            0,
            1,
            [make_record(1, "a", 2), make_record(2, "a", 3), make_record(2, "b", 4)],
        ),
        response(8, 1, None, [{}, {}, {}, make_record(2, "c", 5)]),
    ]
    run = Run(spark, inputs(observations=stored, feed_pages=pages))
    counts_df = get_latest_jobseekers(merge_pulls(run, run.source("observations")))
    assert_same_rows(
        counts_df.selectExpr("day(obs_date)", "obs_value"), [(1, 1.0), (2, 4.0)]
    )
    assert run.table("pulled_records", "quarantine").read().count() == 3


def test_successive_merges_keep_both_downloads(spark, inputs, tmp_path):
    for day in (6, 7):
        body = f"sub_region_1,date,parks_percent_change_from_baseline\nNorth,2022-01-0{day},{day}\nNorth,soon,1\n"
        file = {
            "file_id": day,
            "economy_id": 1,
            "file_kind": "mobility",
            "fetched_at": fetch_time(day),
            "body": body,
        }
        merged_df = merges.mobility_csv_merge(
            spark, inputs(csv_downloads=[file]), tmp_path
        )
    assert_same_rows(merged_df.select("parks"), [(6.0,), (7.0,)])
    quarantined_df = (
        Run(spark, inputs(), tmp_path).table("mobility_downloads", "quarantine").read()
    )
    assert_same_rows(quarantined_df.select("date_text"), [("soon",)])


def test_csv_ingestion_partitions_large_files_and_handles_reordered_columns(
    spark, inputs, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", 100_000)
    csv_dir = tmp_path / "loose files"
    measure = "workplaces_percent_change_from_baseline"
    csv_dir.mkdir()
    lines = (f"1,North,2021-01-0{n % 6 + 1},10\n" for n in range(30_000))
    (csv_dir / "world.csv").write_text(
        f"economy_id,sub_region_1,date,{measure}\n{''.join(lines)}"
    )
    late_lines = [
        f"{measure},date,sub_region_1,economy_id",
        "80,1/7/2021,North,1",
        "5,2/30/2021,North,1",
    ]
    (csv_dir / "late [1].csv").write_text("\n".join(late_lines))
    assert (
        read_csv_strings(spark, str(csv_dir / "world.csv"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )
    input_dir = inputs(areas=[area()])
    mobility_file_job(spark, input_dir, tmp_path, csv_path=str(csv_dir))
    run = Run(spark, input_dir, tmp_path)
    trend_df = (
        run.workbook("mobility").read().select("report_date", "workplaces").dropna()
    )
    assert_same_rows(trend_df, [(date(2021, 1, 7), 0.2)])
    assert_same_rows(
        run.table("mobility_files", "quarantine").read().select("date_text"),
        [("2/30/2021",)],
    )


def test_year_rollover_adds_column_and_preserves_existing_columns(
    spark, inputs, tmp_path
):
    days = reversed(days_from(date(2022, 12, 25), 10))
    rows = {5: ["Business Date", "Total"]} | {
        6 + n: [str(day), day.year * 7] for n, day in enumerate(days)
    }
    url = "https://transit.example/daily-patronage-for-at.xlsx"
    metadata = {
        "economy_id": 1,
        "area_id": 1,
        "url": url,
        "fetched_at": fetch_time(0),
        "snapshot_id": 1,
        "file_id": 1,
    }
    input_dir = inputs(
        landing_pages=[metadata | {"html": f'<a href="{url}">'}],
        workbook_files=[
            metadata
            | {
                "book_kind": "patronage",
                "file_bytes": workbook({"2022-23": sheet_xml(rows)}),
            }
        ],
    )
    history_rows = [
        (area_id, row_no, "05-Mar", "1,000", "7", "x")
        for area_id, row_no in [(1, 2), (1, 4), (2, 2)]
    ]
    schema = "area_id bigint, row_no int, date_text string, y2021 string, y2022 string, `n.b.` string"
    run = Run(spark, input_dir, tmp_path)
    initialize_history(run, create_small_df(spark, history_rows, schema))

    assert (
        cli.main(
            [
                "run",
                "patronage_overlay",
                "--input",
                input_dir,
                "--output",
                str(tmp_path),
                "--year",
                "2023",
            ]
        )
        == 0
    )
    published_df = run.slot(PATRONAGE).read()
    assert headings(published_df)[4:] == ["Date", "2021", "2022", "n.b.", "2023"]
    chart_df = prepare_chart_data(published_df).select(
        "base_date", "y2021", "y2022", "y2023"
    )
    assert_same_rows(
        chart_df,
        [(date(2019, 3, 5), 1000.0, 7.0, mean) for mean in (14155.0, 14156.0, None)],
    )
    # The workbook starts late in 2022, so that year's first rolling means lack a full 7-day window.
    assert_same_rows(
        patronage_year_rollover(spark, input_dir, tmp_path, year=2023).drop(
            "base_date", "row_no"
        ),
        [
            (1, "1,000", None, "x", 14155.0),
            (1, "1,000", None, "x", 14156.0),
            (2, "1,000", 7.0, "x", None),
        ],
    )
