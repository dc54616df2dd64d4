"""Tests for release jobs, merges, refreshes and exports."""

import csv
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from pathlib import Path
from statistics import fmean

import pytest

from areapulse.analysis.across_sources import spending_with_mobility
from areapulse.analysis.quality import REASONS, source_quality_report
from areapulse.jobs import exports, merges, releases, spreadsheets
from areapulse.jobs.history import feed_as_of_snapshot
from areapulse.jobs.indicator_store import indicator_store_build
from areapulse.jobs.merges_sql import FEED_CURRENT_UPSERT_SQL
from areapulse.jobs.traffic_refresh import traffic_incremental_refresh
from areapulse.jobs.traffic_refresh_sql import TRAFFIC_INCREMENTAL_REFRESH_SQL
from areapulse.plans import consents, labour
from areapulse.run import Run
from areapulse.sinks.tables import IdempotentStep
from areapulse.sources.feed_pages import ValidatedPulls, current_records
from areapulse.sources.observations import current
from areapulse.sources.tables_sql import AREA_DAYS_SQL, CONSENTS_SQL, LABOUR_SQL
from tests.support import plain_readers as plain
from tests.support.build import area, days_from, make_delivery, fetch_time, report
from tests.support.compare import (
    assert_has_records,
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_sql,
)
from tests.support.plain_readers import group_rows
from tests.support.plain_tables import expected_table, get_latest_file_rows


@pytest.mark.parametrize(
    ("job", "kind", "stored_as", "sheets"),
    [
        (releases.labour_release_job, "labour", "labour_series", labour.SHEETS),
        (releases.consents_release_job, "consents", "consent_series", consents.SHEETS),
    ],
    ids=["labour", "consents"],
)
def test_release_job_matches_tables_built_from_stored_series(
    spark, rough_dir, inputs, tmp_path, job, kind, stored_as, sheets
):
    link_keys = {
        (link["economy_id"], link["link_url"]) for link in plain.links(rough_dir)
    }
    linked_rows = [
        row
        for row in plain.archive_records(rough_dir, kind)
        if (row["economy_id"], row["url"]) in link_keys
    ]
    latest_by_economy = get_latest_file_rows(
        (row for row in linked_rows if row["period_date"]), "economy_id"
    )
    stored_dir = inputs(
        **{
            stored_as: [
                row | {"data_value": row["value_text"]}
                for rows in latest_by_economy.values()
                for row in rows
            ]
        }
    )

    result_df = job(spark, rough_dir, tmp_path)
    run = Run(spark, rough_dir, tmp_path)
    expected_by_key = {}
    for sheet in sheets:
        assert_has_records(
            run.slot(sheet).read(), expected_table(sheet.name, stored_dir)
        )
        for row in expected_table(sheet.name, stored_dir):
            file_metadata = {
                "file_id": latest_by_economy[row["economy_id"]][0]["file_id"]
            }
            expected_by_key.setdefault(
                (row["economy_id"], row["region_name"], row["quarter_label"]),
                file_metadata,
            ).update(row)
    assert_has_records(result_df, expected_by_key.values())
    quarantined_df = (
        run.table(f"{kind}_release", "quarantine").read().select("file_id", "record_no")
    )
    assert_same_rows(
        quarantined_df,
        [
            (row["file_id"], row["record_no"])
            for row in linked_rows
            if not row["period_date"]
        ],
    )
    assert run.table(f"{kind}_archives", "reports").read().count() > 0


@pytest.mark.parametrize(
    ("job", "kind", "stored_sql"),
    [
        (merges.labour_release_merge, "labour", LABOUR_SQL),
        (merges.consents_release_merge, "consents", CONSENTS_SQL),
    ],
    ids=["labour", "consents"],
)
def test_releases_are_merged_into_stored_series(
    spark, rough_dir, job, kind, stored_sql
):
    def group_by_series_quarter(rows):
        valid_rows = (
            row
            for row in rows
            if None
            not in (row["series_reference"], row["period_date"], row["data_value"])
        )
        return group_rows(
            valid_rows,
            lambda row: (
                row["economy_id"],
                row["series_reference"],
                plain.label(row["period_date"]),
            ),
        )

    stored = group_by_series_quarter(run_sql(stored_sql, rough_dir).to_pylist())
    released = group_by_series_quarter(plain.archive_records(rough_dir, kind))
    expected = []
    for key in stored.keys() | released.keys():
        old_value = (
            fmean(row["data_value"] for row in stored[key]) if key in stored else None
        )
        if key not in released:
            expected.append((*key, old_value, old_value, None, "kept"))
            continue
        (_, file_id), rows = max(group_rows(released[key], plain.edition).items())
        new_value = fmean(row["data_value"] for row in rows)
        kind = (
            "inserted"
            if old_value is None
            else "revised" if abs(new_value - old_value) > 1e-6 else "unchanged"
        )
        expected.append((*key, old_value, new_value, file_id, kind))
    assert {row[-1] for row in expected} == {"kept", "inserted", "revised", "unchanged"}
    assert_same_rows(job(spark, rough_dir), expected)


def test_mobility_merge_upserts_latest_download_per_report_date(
    spark, inputs, tmp_path
):
    header = "sub_region_1,date,workplaces_percent_change_from_baseline\n"
    bodies = [
        "North,2022-01-06,50\nNorth,2022-01-07,50\n",
        "North,1/7/2022,10\nNorth,1/7/2022,20\nNorth,soon,1\n",
        None,
    ]
    files = [
        {
            "file_id": -n,
            "economy_id": 1,
            "file_kind": "mobility",
            "fetched_at": fetch_time(n),
            "body": body and header + body,
        }
        for n, body in enumerate(bodies)
    ]
    stored_reports = [
        report(day, workplaces=1.0) for day in days_from(date(2022, 1, 1), 6)
    ]
    input_dir = inputs(
        mobility_reports=stored_reports, csv_downloads=files, areas=[area()]
    )
    merged_df = merges.mobility_csv_merge(spark, input_dir, tmp_path).selectExpr(
        "day(report_date)", "workplaces", "file_id"
    )
    assert_same_rows(
        merged_df, [*((n, 1.0, None) for n in range(1, 6)), (6, 50.0, 0), (7, 15.0, -1)]
    )
    trend_df = Run(spark, input_dir, tmp_path).workbook("mobility").read()
    assert_same_rows(trend_df.select("workplaces").dropna(), [(0.1,)])


def test_batch_merge_is_order_independent_and_idempotent(spark, inputs, tmp_path):
    day = date(2022, 1, 1)
    newer_batch = [
        make_delivery(-(2**63), day, None, fetched_at=fetch_time(1)),
        make_delivery(3, "Week 5", 1.0),
    ]
    older_batch = [
        make_delivery(2**63 - 1, day, 5.0),
        make_delivery(2, "2022/01/02", 6.0, geo=None),
    ]
    for step_name, rows in [
        ("newer", newer_batch),
        ("older", older_batch),
        ("newer", newer_batch),
        ("older again", older_batch),
    ]:
        run = Run(spark, inputs(observations=rows), tmp_path)
        merges.get_current_table(run).merge(
            current(run.source("observations")), IdempotentStep(step_name)
        )
    assert_matches_sql(
        merges.get_current_table(run).read(),
        FEED_CURRENT_UPSERT_SQL,
        inputs(observations=newer_batch + older_batch),
    )


def test_upsert_rerun_ingests_new_rows_for_processed_year(spark, inputs, tmp_path):
    rows = [
        make_delivery(
            1, "2021-01-01", 1.0, fetched_at=datetime(2021, 12, 31, 23, 59, 59, 999999)
        ),
        make_delivery(2, "2022-01-01", 2.0),
    ]
    merges.feed_current_upsert(spark, inputs(observations=rows), tmp_path)
    updated_dir = inputs(
        observations=[
            *rows,
            make_delivery(3, "2021-01-01", 3.0),
            make_delivery(4, "Week 5", 1.0),
        ]
    )
    assert_matches_sql(
        merges.feed_current_upsert(spark, updated_dir, tmp_path),
        FEED_CURRENT_UPSERT_SQL,
        updated_dir,
    )
    run = Run(spark, updated_dir, tmp_path)
    assert len(merges.get_current_table(run).table.folders()) == 3
    assert to_tuples(
        run.table("observations", "quarantine").read().select("obs_id")
    ) == [(4,)]


def test_feed_pages_merge_is_idempotent(spark, tiny_dir, tmp_path):
    changes_df = merges.feed_pages_merge(spark, tiny_dir, tmp_path)
    run = Run(spark, tiny_dir, tmp_path)
    merged_df = run.table("merged_observations").read()
    inserted_count = changes_df.filter("change_kind = 'inserted'").count()
    assert (
        merged_df.count()
        == current(run.source("observations")).count() + inserted_count
    )
    remerged_df = merges.merge_pulled(
        merged_df, current_records(ValidatedPulls(run.source("feed_pages")).records())
    )
    assert_same_rows(
        remerged_df.drop("change_kind", "old_value"),
        merged_df.drop("change_kind", "old_value"),
    )


def test_traffic_refresh_writes_only_changed_rows_and_is_idempotent(
    spark, inputs, tmp_path
):
    days = days_from(date(2022, 6, 1), 40)
    july = datetime(2022, 7, 31, 23)
    august = datetime(2022, 8, 1)
    september = datetime(2022, 9, 1)
    rows = [
        make_delivery(n, day, 70.0 * n, fetched_at=august if n == 10 else july)
        for n, day in enumerate(days)
    ]
    rows += [
        make_delivery(100 + n, day, 1.0, geo=None, fetched_at=july)
        for n, day in enumerate(days)
    ]
    rows += [make_delivery(200, days[-2], None, geo=None, fetched_at=september)]
    input_dir = inputs(observations=rows)
    for _ in range(2):
        assert_matches_sql(
            traffic_incremental_refresh(spark, input_dir, tmp_path),
            TRAFFIC_INCREMENTAL_REFRESH_SQL,
            input_dir,
        )
    output_dirs = Run(spark, input_dir, tmp_path).table("smoothed_traffic").folders()
    assert [spark.read.parquet(path).count() for path in output_dirs] == [79, 7, 2]

    new_rows = [make_delivery(201, days[0], 7.0, fetched_at=september)]
    refreshed_df = traffic_incremental_refresh(
        spark, inputs(observations=new_rows), tmp_path
    )
    assert_matches_sql(
        refreshed_df,
        TRAFFIC_INCREMENTAL_REFRESH_SQL,
        inputs(observations=rows + new_rows),
    )


def test_as_of_snapshot_uses_only_rows_fetched_before_cutoff(spark, inputs):
    rows = [
        make_delivery(1, "2022-06-01", 1.0, fetched_at=datetime(2022, 6, 30, 23)),
        make_delivery(2, "2022-06-02", 2.0, fetched_at=datetime(2022, 7, 1)),
        make_delivery(3, "2022-06-02", None, fetched_at=datetime(2022, 8, 15)),
        make_delivery(4, "2022-06-01", 4.0, fetched_at=datetime(2023, 1, 1)),
    ]
    snapshots_df = feed_as_of_snapshot(spark, inputs(observations=rows))
    assert_same_rows(
        snapshots_df.selectExpr(
            "month(cutoff_date)", "day(obs_date)", "known_value", "final_value"
        ),
        [(7, 1, 1.0, 4.0), (8, 2, 2.0, None), (9, 1, 1.0, 4.0), (10, 1, 1.0, 4.0)],
    )


def test_indicator_store_rebuilds_only_selected_source(spark, inputs, tmp_path):
    def write_sources(value):
        return inputs(
            observations=[make_delivery(1, "2022-01-01", value)],
            mobility_reports=[report(date(2022, 1, 1), parks=value)],
        )

    indicator_store_build(spark, write_sources(1.0), tmp_path)
    store_df = indicator_store_build(
        spark, write_sources(2.0), tmp_path, sources=["feed"]
    )
    assert_same_rows(
        store_df.select("source_name", "mean_value"), [("feed", 2.0), ("mobility", 1.0)]
    )


def test_invalid_rows_are_stored_with_failure_reasons(spark, inputs, tmp_path):
    valid_rows = [
        make_delivery(1, "2022-01-01", 1.0),
        make_delivery(2, "2022/01/01", 1.0),
    ]
    invalid_rows = [
        make_delivery(3, "2022-01-02", 1.0),
        make_delivery(4, "2022/01/02", 2.0),
        *[make_delivery(5, "soon", None)] * 3,
    ]
    input_dir = inputs(observations=valid_rows + invalid_rows)
    assert_same_rows(
        source_quality_report(spark, input_dir, tmp_path),
        [("observations", 1, 7, 2, 3, 3, 1)],
    )
    flagged_rows = (
        Run(spark, input_dir, tmp_path)
        .table("offending_observations", "reports")
        .read()
        .collect()
    )
    reasons = {
        row.obs_id: [reason for reason in REASONS if row[reason]]
        for row in flagged_rows
    }
    assert reasons == {
        3: ["conflicting"],
        4: ["conflicting"],
        5: ["repeated", "bad_period", "missing_value"],
    }


def read_csv(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_extracts_are_partitioned_by_name_with_series_sorted_by_date(
    spark, tiny_dir, tmp_path
):
    extracts_df, written_rows = exports.feed_extracts(spark, tiny_dir, tmp_path), []
    for file in tmp_path.glob("exports/feed_extracts/*/extract_name=*/*.csv"):
        rows = read_csv(file)
        written_rows += [
            (file.parent.name.partition("=")[2], int(row["obs_id"])) for row in rows
        ]
        for series in group_rows(
            rows, itemgetter("resource_id", "geo", "label1", "label2", "measure_name")
        ).values():
            assert [int(row["row_pos"]) for row in series] == list(range(len(series)))
    assert_same_rows(extracts_df.select("extract_name", "obs_id"), written_rows)
    assert len({name for name, _ in written_rows}) == 7


def format_number(value, layout, prefix="", suffix=""):
    scaled = Decimal(repr(value * 100 if suffix else value)).quantize(
        Decimal("1e-6"), ROUND_HALF_UP
    )
    rounded = scaled.quantize(Decimal("0.1" if layout == ".1f" else "1"), ROUND_HALF_UP)
    return f"{'-' if rounded < 0 else ''}{prefix}{abs(rounded):{layout}}{suffix}"


def test_display_text_export_formats_numbers_and_dates(spark, rough_dir, tmp_path):
    number_formats = {
        "benefit_recipients": {"layout": ",.0f"},
        "exports_annual": {"layout": ",.0f", "prefix": "$"},
        "mobility_trend": {"layout": ".0f", "suffix": "%"},
        "consumer_index": {"layout": ".1f"},
        "business_confidence": {"layout": ".1f", "suffix": "%"},
    }
    date_formats = {
        ("benefit_recipients", "obs_date"): "%Y-%m-%d",
        ("mobility_trend", "report_date"): "%d-%b-%y",
    }
    cells_df = exports.display_text_export(spark, rough_dir, tmp_path)
    expected = []
    for table in (
        "benefit_recipients",
        "exports_annual",
        "confidence_history",
        "mobility_trend",
    ):
        records = expected_table(table, rough_dir)
        assert sum(
            len(read_csv(file)) for file in tmp_path.glob(f"exports/{table}/*/*.csv")
        ) == len(records)
        for area_id, rows in group_rows(records, itemgetter("area_id")).items():
            for row_pos, row in enumerate(
                sorted(rows, key=lambda row: list(row.values())[1])
            ):
                for column, value in row.items():
                    if (table, column) in date_formats:
                        expected.append(
                            (
                                table,
                                area_id,
                                row_pos,
                                column,
                                value.strftime(date_formats[table, column]),
                            )
                        )
                    elif value is None or isinstance(value, float):
                        format_options = (
                            number_formats.get(table) or number_formats[column]
                        )
                        expected.append(
                            (
                                table,
                                area_id,
                                row_pos,
                                column,
                                (
                                    ""
                                    if value is None
                                    else format_number(value, **format_options)
                                ),
                            )
                        )
    assert_same_rows(cells_df, expected)


def test_exports_one_workbook_per_area_with_trade_data(spark, rough_dir, tmp_path):
    expected = []
    for slot, table in {
        0: "exports_annual",
        1: "exports_growth",
        3: "imports_annual",
        4: "imports_growth",
    }.items():
        for area_id, rows in group_rows(
            expected_table(table, rough_dir), itemgetter("area_id")
        ).items():
            numbered_rows = enumerate(sorted(rows, key=itemgetter("obs_date")), 2)
            expected += [
                (area_id, slot, row_no, *list(row.values())[2:])
                for row_no, row in numbered_rows
            ]
    assert_same_rows(
        spreadsheets.area_workbook_export(spark, rough_dir, tmp_path), expected
    )
    assert {file.name for file in tmp_path.glob("exports/*/data-*/*")} == {
        f"{row[0]}.xlsx" for row in expected
    }


def test_export_raises_if_workbook_cannot_be_read_back(
    spark, inputs, tmp_path, monkeypatch
):
    # Simulate a corrupt export with a file that is not a valid workbook.
    (tmp_path / "7.xlsx").write_text("damaged")
    monkeypatch.setattr(spreadsheets, "export_workbooks", lambda *args: str(tmp_path))
    with pytest.raises(OSError, match="area 7 cannot be read back"):
        spreadsheets.area_workbook_export(spark, inputs())


def test_spending_is_joined_to_mobility_for_same_week(spark, rough_dir):
    daily_rows = run_sql(AREA_DAYS_SQL, rough_dir).to_pylist()
    retail_mobility = {
        (row["economy_id"], row["sub_region_1"], row["report_date"]): row[
            "retail_and_recreation"
        ]
        for row in daily_rows
    }
    area_keys = {
        area["area_id"]: (area["economy_id"], area["area_name"])
        for area in plain.read_table_rows(rough_dir, "areas")
    }
    expected = []
    for area_id, week_no, week_date, change, *_ in map(
        dict.values, expected_table("card_spending", rough_dir)
    ):
        if week_date:
            week_values = (
                retail_mobility.get((*area_keys[area_id], day))
                for day in days_from(week_date - timedelta(6), 7)
            )
            non_null_values = [points for points in week_values if points is not None]
            expected.append(
                (
                    area_id,
                    week_no,
                    week_date,
                    change,
                    len(non_null_values),
                    fmean(non_null_values) / 100 if non_null_values else None,
                )
            )
    assert_same_rows(spending_with_mobility(spark, rough_dir), expected)
