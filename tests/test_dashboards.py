"""Tests for the weekly and daily dashboard jobs and for tables built from workbooks and crosstabs."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from areapulse import cli
from areapulse.jobs.dashboards import DAILY, WEEKLY, Section, run_dashboard
from areapulse.plans import consents, key_charts, labour, mobility, patronage, spending
from areapulse.run import Run
from areapulse.sources.tables import SchemaMismatch
from tests.support.build import (
    area,
    make_arrow_table,
    days_from,
    fetch_time,
    report,
    sheet_xml,
    workbook,
)
from tests.support.compare import assert_has_records, assert_same_rows, to_tuples
from tests.support.plain_readers import iso_date
from tests.support.plain_tables import expected_table

QUARANTINED = {
    "weekly_dashboard_job": [
        "labour_series",
        "consent_series",
        "observations",
        "key_charts_unemployment",
    ],
    "daily_dashboard_job": [
        "observations",
        "mobility_reports",
        "csv_downloads",
        "key_charts_confidence",
    ],
}


def test_restart_skips_completed_sections(spark, tiny_dir, sample_dir, tmp_path):
    def fail_publish(run):
        raise RuntimeError("stopped")

    def count_versions(workbook_name):
        return len(list(tmp_path.glob(f"workbooks/{workbook_name}/*/versions/*.json")))

    sections = [
        Section(labour.SHEETS, labour.publish),
        Section(consents.SHEETS, consents.publish),
    ]
    dashboard = replace(WEEKLY, sections=sections, screens={})
    construction = Run(spark, tiny_dir, tmp_path).workbook("construction")
    construction.publish([spark.range(3)], [0])
    with pytest.raises(RuntimeError, match="stopped"):
        run_dashboard(
            replace(
                dashboard,
                sections=[Section(consents.SHEETS, fail_publish), sections[0]],
            ),
            spark,
            tiny_dir,
            tmp_path,
        )
    assert (count_versions("labour"), count_versions("construction")) == (3, 1)

    assert_same_rows(
        run_dashboard(dashboard, spark, tiny_dir, tmp_path),
        run_dashboard(dashboard, spark, tiny_dir),
    )
    assert (
        count_versions("labour"),
        count_versions("construction"),
        construction.read(0).count(),
    ) == (3, 3, 3)

    run_dashboard(dashboard, spark, sample_dir, tmp_path)
    assert (count_versions("labour"), count_versions("construction")) == (6, 5)


def test_republishes_when_part_file_is_overwritten_with_same_size(
    spark, inputs, tmp_path
):
    input_dir = inputs(areas=[area()], as_folders=["mobility_reports"])
    file_sizes = set()
    part_file = Path(input_dir, "mobility_reports.parquet", "part-0.parquet")
    trend = Section(mobility.SHEETS, mobility.publish)
    failing = Section(spending.SHEETS, lambda run: 1 / 0)

    def overwrite_and_run(value, *sections):
        reports = [
            report(day, workplaces=value)
            for day in days_from(iso_date("2021-01-01"), 10)
        ]
        pq.write_table(make_arrow_table("mobility_reports", reports), part_file)
        file_sizes.add(part_file.stat().st_size)
        return (
            run_dashboard(
                replace(DAILY, sections=sections), spark, input_dir, tmp_path / "output"
            )
            .first()
            .abs_sum
        )

    assert overwrite_and_run(10.0, trend) == pytest.approx(0.4)
    with pytest.raises(ZeroDivisionError):
        overwrite_and_run(30.0, trend, failing)
    assert overwrite_and_run(20.0, trend) == pytest.approx(0.8) and len(file_sizes) == 1


def test_restart_retries_failed_report_write(spark, inputs, tmp_path, monkeypatch):
    input_dir = inputs(areas=[area()])
    dashboard = replace(
        DAILY, sections=[Section(spending.SHEETS, spending.publish)], screens={}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "report", lambda *args: 1 / 0)
        run_dashboard(dashboard, spark, input_dir, tmp_path)
    run_dashboard(dashboard, spark, input_dir, tmp_path)
    assert (
        Run(spark, input_dir, tmp_path)
        .table("areas_without_spending", "reports")
        .read()
        .count()
        == 1
    )


def test_schema_mismatch_fails_before_writing_output(spark, inputs, tmp_path):
    input_dir = inputs()
    output_dir = tmp_path / "output"
    pq.write_table(pa.table({"area_id": ["1"]}), Path(input_dir, "areas.parquet"))
    with pytest.raises(
        SchemaMismatch,
        match="area_id is string, expected bigint; economy_id is missing",
    ):
        run_dashboard(DAILY, spark, input_dir, output_dir)
    assert not output_dir.exists()
    assert (
        cli.main(
            [
                "run",
                "daily_dashboard_job",
                "--input",
                input_dir,
                "--output",
                str(output_dir),
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        key_charts.unemployment_rate,
        key_charts.confidence_history,
        key_charts.confidence_recent,
        patronage.patronage_overlay,
        spending.card_spending,
    ],
    ids=lambda job: job.__name__,
)
def test_file_based_table_can_be_published_standalone(spark, sample_dir, job):
    assert_has_records(job(spark, sample_dir), expected_table(job.__name__, sample_dir))


def test_falls_back_to_older_workbook_on_corrupt_file_but_not_missing_sheet(
    spark, inputs, tmp_path
):
    rows = {
        4: [44805, 9, 9],
        5: [44805.7, 0.04, 0.05],
        6: ["2022-12-31", 0.03, "n/a"],
        8: ["2021-01-01", 0, 0],
        9: ["x", 1, 1],
    }
    valid_workbook = workbook({"Unemployment": sheet_xml(rows)})
    versions = [
        (1, valid_workbook),
        (1, valid_workbook[:99]),
        (2, valid_workbook),
        (2, workbook({"Notes": ""})),
    ]
    files = [
        {
            "file_id": i,
            "area_id": area_id,
            "book_kind": "key_charts",
            "fetched_at": fetch_time(0),
            "file_bytes": content,
        }
        for i, (area_id, content) in enumerate(versions)
    ]
    input_dir = inputs(workbook_files=files)
    published_df = key_charts.unemployment_rate(spark, input_dir, tmp_path)
    assert_same_rows(
        published_df, [(1, 5, "2022 Q3", 0.04, 0.05), (1, 8, "2021 Q1", 0.0, 0.0)]
    )
    key_charts.confidence_recent(spark, input_dir, tmp_path)
    quarantined_df = (
        Run(spark, input_dir, tmp_path)
        .table("key_charts_unemployment", "quarantine")
        .read()
    )
    assert_same_rows(
        quarantined_df.select("file_id", "problem"),
        [(1, "unreadable file"), (3, "missing sheet")],
    )


def test_patronage_history_persists_in_slot_across_refreshes(spark, inputs, tmp_path):
    def make_sources(boardings):
        days = reversed(days_from(iso_date("2021-12-26"), 8))
        rows = {5: ["Business Date", "Total"]} | {
            6 + i: [str(day), boardings] for i, day in enumerate(days)
        }
        url = "https://transit.example/daily-patronage-for-at.xlsx"
        metadata = {
            "economy_id": 1,
            "area_id": 1,
            "url": url,
            "fetched_at": fetch_time(0),
        }
        workbook_file = {
            "file_id": 1,
            "book_kind": "patronage",
            "file_bytes": workbook({"2021-22": sheet_xml(rows)}),
        }
        return {
            "landing_pages": [
                metadata | {"snapshot_id": 1, "html": f'<a href="{url}">'}
            ],
            "workbook_files": [metadata | workbook_file],
        }

    base_row = {
        "date_text": "05-Mar",
        "y2019": "1,000",
        "y2020": " 7 ",
        "y2022": "2,000",
    }
    history = [
        base_row | {"area_id": area_id, "row_no": row_no}
        for area_id, row_no in [(1, 2), (1, 5), (1, 6), (2, 2)]
    ]
    patronage.patronage_overlay(
        spark, inputs(published_patronage=history, **make_sources(10)), tmp_path
    )
    updated_input_dir = inputs(**make_sources(20))
    for _ in range(2):
        refreshed_df = patronage.patronage_overlay(spark, updated_input_dir, tmp_path)
        assert_same_rows(
            refreshed_df,
            [
                (1, row, None, 1000.0, " 7 ", None, mean)
                for row, mean in [(2, 20.0), (5, 20.0), (6, None)]
            ],
        )
    unchanged_df = (
        Run(spark, updated_input_dir, tmp_path)
        .slot(patronage.PATRONAGE)
        .read()
        .filter("area_id = 2")
    )
    assert to_tuples(unchanged_df.select("date_text", "y2019", "y2022")) == [
        ("05-Mar", 1000.0, 2000.0)
    ]


def test_spending_joins_weeks_by_position_and_reports_missing_areas(
    spark, inputs, tmp_path
):
    bodies = [
        (
            "card_regional",
            ",,Feb-02,Feb-09\nNorth,0,10\nNorth,0,99,99\nSouth,0,30,40\n",
        ),
        ("card_regional", ",,Feb-02,Feb-09\n"),
        ("card_national", ",,Mar-01\nTotal,0,50,60\n"),
    ]
    files = [
        {
            "file_id": i,
            "economy_id": 1,
            "file_kind": kind,
            "fetched_at": fetch_time(i),
            "body": body,
        }
        for i, (kind, body) in enumerate(bodies)
    ]
    input_dir = inputs(
        csv_downloads=files,
        areas=[area(1, "North", peer_name="South"), area(2, "West")],
    )
    published_df = spending.card_spending(spark, input_dir, tmp_path).drop("week_date")
    assert_same_rows(published_df, [(1, 0, 0.1, 0.3, 0.5), (1, 1, None, 0.4, None)])
    assert_same_rows(
        Run(spark, input_dir, tmp_path)
        .table("areas_without_spending", "reports")
        .read()
        .select("area_id"),
        [(2,)],
    )
