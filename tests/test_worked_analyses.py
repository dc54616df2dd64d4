"""Tests for analysis jobs, using small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from areapulse.cli import find_jobs
from areapulse.run import Run
from tests.support.build import (
    area,
    days_from,
    make_delivery,
    fetch_time,
    report,
    response,
)
from tests.support.compare import assert_same_rows
from tests.test_worked_examples import make_quarterly_rows

JOBS = find_jobs()
TOTAL = "Total All Regional Councils"
DAYS = days_from(date(2021, 1, 1), 20)
EXPORTS = {
    "resource_id": "OSC1.1",
    "label1": "Exports",
    "measure_name": "Free on board value",
}
IMPORTS = {
    "resource_id": "OSC1.1",
    "label1": "Imports",
    "measure_name": "Cost, insurance and freight value",
}


def make_coded_series(year, values, code="X", **columns):
    return make_quarterly_rows(year, values, series_reference=code, **columns)


def make_deliveries(days, values, **overrides):
    return [
        make_delivery(n, day, value, **overrides)
        for n, (day, value) in enumerate(zip(days, values))
    ]


def months_from(year, month, count):
    return [
        date(year + (month - 1 + n) // 12, (month - 1 + n) % 12 + 1, 1)
        for n in range(count)
    ]


def make_reports(measure, values, **overrides):
    return [
        report(day, **{measure: value}, **overrides) for day, value in zip(DAYS, values)
    ]


def make_regional_series(code, values_by_region, **columns):
    return [
        row
        for region, values in values_by_region.items()
        for row in make_coded_series(
            2007, values, code, regional_council=region, **columns
        )
    ]


def test_trade_pages_job_populates_four_slots_and_reports_incomplete_pull(
    spark, inputs, tmp_path
):
    def make_records(trade_flow, scale):
        labels = {
            "ResourceID": "OSC1.1",
            "Label1": trade_flow["label1"],
            "Measure": trade_flow["measure_name"],
        }
        return [
            labels
            | {
                "Label2": port,
                "Period": str(month),
                "Value": scale * value * (1 + n // 12),
            }
            for port, value in {"Sea": 1, "Air": 2, "Total All Cargo": 10}.items()
            for n, month in enumerate(months_from(2006, 4, 24))
        ]

    truncated_pull_page = response(
        3, 0, 1, make_records(EXPORTS, 99), pull_id=2, fetched_at=fetch_time(1)
    )
    pages = [
        response(1, 0, 1, make_records(EXPORTS, 1)),
        response(2, 1, None, make_records(IMPORTS, 2)),
        truncated_pull_page,
    ]
    input_dir = inputs(feed_pages=pages, areas=[area(seaport="Sea", airport="Air")])
    JOBS["trade_pages_job"](spark, input_dir, tmp_path)
    run = Run(spark, input_dir, tmp_path)
    expected_exports = [24_000.0 * share for share in (1, 2, 3, 7, 10)]
    for slot, values in {
        0: expected_exports,
        1: [1.0] * 5,
        3: [2 * value for value in expected_exports],
        4: [1.0] * 5,
    }.items():
        assert_same_rows(
            run.workbook("trade").read(slot),
            [(1, date(2008, 3, 1), "2008 Q1", *values)],
        )
    incomplete_pulls_df = run.table("incomplete_pulls", "reports").read()
    assert_same_rows(
        incomplete_pulls_df.select("pull_id", "pull_state"), [(2, "truncated")]
    )
