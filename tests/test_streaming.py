"""Tests for streaming tables with late data, duplicate rows and failed micro-batches."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from areapulse.jobs.merges_sql import FEED_CURRENT_UPSERT_SQL
from areapulse.plans.benefits_sql import BENEFIT_RECIPIENTS_SQL
from areapulse.plans.mobility import mobility_trend
from areapulse.plans.mobility_sql import MOBILITY_TREND_SQL
from areapulse.plans.overlays_sql import ARRIVALS_OVERLAY_SQL
from areapulse.run import Run
from areapulse.sinks.formats import get_display_format
from areapulse.sinks.tables import MergedTable
from areapulse.streaming.dashboard import (
    ArrivalsOverlay,
    BenefitRecipients,
    MobilityTrend,
    TrafficOverlays,
    stream_mobility_trend,
)
from areapulse.streaming.dashboard_sql import STREAM_TRAFFIC_OVERLAY_SQL
from areapulse.streaming.feed import (
    CurrentObservations,
    DeliveryCounts,
    PullStates,
    RevisionAlerts,
)
from areapulse.streaming.feed_sql import (
    STREAM_DELIVERY_COUNTS_SQL,
    STREAM_FEED_PULLS_SQL,
    STREAM_REVISION_ALERTS_SQL,
)
from tests.support.build import (
    area,
    make_arrow_table,
    days_from,
    make_delivery,
    fetch_time,
    report,
    response,
)
from tests.support.compare import assert_matches_sql

DAYS = days_from(date(2020, 12, 28), 20)
WEEKS = days_from(date(2020, 6, 12), 16, step=7)
RELIEF = {"resource_id": "CPINC5", "label1": "Total number of recipients of CIRP"}

# The second batch has duplicate rows, a reverted revision, an out-of-order revision and a stale value.
DELIVERIES = [
    [
        *(make_delivery(n, DAYS[n], 100.0, fetched_at=fetch_time(1)) for n in range(4)),
        *(
            make_delivery(10 + n, DAYS[n], 200.0, fetched_at=fetch_time(2))
            for n in range(2)
        ),
        make_delivery(20, "Week 5", None, resource_id=None),
    ],
    [
        make_delivery(3, DAYS[3], 100.0, fetched_at=fetch_time(1)),
        make_delivery(20, "Week 5", None, resource_id=None),
        make_delivery(30, DAYS[0], 105.0, fetched_at=fetch_time(3)),
        make_delivery(31, DAYS[1], 200.0, fetched_at=fetch_time(-9000)),
        make_delivery(32, DAYS[2], 0.0, fetched_at=fetch_time(0)),
    ],
]
# A missing page and a retry arrive late.
PAGES = [
    [
        response(1, 0, 1, [{}]),
        response(2, 0, None, pull_id=2),
        response(3, 1, None, pull_id=3),
    ],
    [
        response(4, 1, None, [{}]),
        response(1, 0, 1, [{}]),
        response(5, 0, 9, pull_id=2, fetched_at=fetch_time(1)),
    ],
]
# A missing day arrives late, one day is restated, and one report is duplicated.
REPORTS = [
    [
        report(day, workplaces=float(n * n), residential=1.0)
        for n, day in enumerate(DAYS)
        if n != 3
    ],
    [
        report(DAYS[3], workplaces=5.0),
        report(DAYS[18], workplaces=0.0),
        report(DAYS[18], workplaces=324.0, residential=1.0),
    ],
]
# The first relief week arrives last, which shifts later weeks into different bands.
BENEFITS = [
    [
        *(
            make_delivery(n, week, 10.0, resource_id="CPBEN7", geo="North metro")
            for n, week in enumerate(WEEKS)
        ),
        *(
            make_delivery(100 + n, week, 1000.0, **RELIEF)
            for n, week in enumerate(WEEKS)
            if n > 1
        ),
    ],
    [
        make_delivery(101, WEEKS[1], 0.0, **RELIEF),
        make_delivery(200, WEEKS[5], None, resource_id="CPBEN7", geo="South metro"),
    ],
]
# Late-arriving days shift the row alignment in both years, and a late-2021 revision affects the 2022 rolling means.
COUNT_DATES = days_from(date(2018, 12, 25), 20) + days_from(date(2021, 12, 25), 18)
COUNTERS = [{}, {"geo": None}, {"label1": "Heavy vehicles"}]
TRAFFIC = [
    [
        make_delivery(100 * counter_index + n, day, 70.0 * n, **counter)
        for counter_index, counter in enumerate(COUNTERS)
        for n, day in enumerate(COUNT_DATES)
        if n not in (10, 30)
    ],
    [
        make_delivery(900 + n, COUNT_DATES[n], value, **counter)
        for counter, n, value in zip(COUNTERS, (10, 30, 25), (7.0, None, 0.0))
    ],
]
# A late-arriving day shifts the row alignment in the current year, and one count is revised to null.
BORDER = {
    "resource_id": "BRDX2",
    "label1": "Total",
    "measure_name": "Border crossings - arrivals",
}
CROSSINGS = [
    [
        make_delivery(n, day, 5.0 * n, **BORDER)
        for n, day in enumerate(COUNT_DATES)
        if n != 30
    ],
    [
        make_delivery(900, COUNT_DATES[30], 1.0, **BORDER),
        make_delivery(901, COUNT_DATES[15], None, **BORDER),
    ],
]


@pytest.mark.parametrize(
    ("kind", "batches", "sql"),
    [
        (CurrentObservations, DELIVERIES, FEED_CURRENT_UPSERT_SQL),
        (DeliveryCounts, DELIVERIES, STREAM_DELIVERY_COUNTS_SQL),
        (RevisionAlerts, DELIVERIES, STREAM_REVISION_ALERTS_SQL),
        (PullStates, PAGES, STREAM_FEED_PULLS_SQL),
        (MobilityTrend, REPORTS, MOBILITY_TREND_SQL),
        (BenefitRecipients, BENEFITS, BENEFIT_RECIPIENTS_SQL),
        (TrafficOverlays, TRAFFIC, STREAM_TRAFFIC_OVERLAY_SQL),
        (ArrivalsOverlay, CROSSINGS, ARRIVALS_OVERLAY_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_table_matches_sql_after_each_batch_with_crash_recovery(
    spark, inputs, tmp_path, monkeypatch, kind, batches, sql
):
    areas = [area(1, "North"), area(2, "South")]
    run = Run(spark, inputs(areas=areas), tmp_path)
    source_dir = tmp_path / "inbox"
    original_merge = MergedTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("crashed after the first write")

    def write_batch(batch_index):
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(kind.source, batches[batch_index]),
            source_dir / f"{batch_index}.parquet",
        )

    write_batch(0)
    assert_matches_sql(
        kind(run, source_dir).catch_up(),
        sql,
        inputs(areas=areas, **{kind.source: batches[0]}),
    )

    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(MergedTable, "merge", merge_and_crash)
        kind(run, source_dir).catch_up()
    kind(run, source_dir).catch_up()
    assert_matches_sql(
        kind(run, source_dir).read(),
        sql,
        inputs(areas=areas, **{kind.source: batches[0] + batches[1]}),
    )


def test_slot_picks_up_new_source_files_regardless_of_mtime(spark, inputs, tmp_path):
    input_dir = inputs(
        areas=[area()], mobility_reports=REPORTS[0], as_folders=["mobility_reports"]
    )
    appended_rows = []
    slot = Run(spark, input_dir, tmp_path).workbook("mobility").slot(0)

    def append_and_verify(row):
        appended_rows.append(row)
        late_file = Path(
            input_dir, "mobility_reports.parquet", f"late-{len(appended_rows)}.parquet"
        )
        pq.write_table(make_arrow_table("mobility_reports", [row]), late_file)
        os.utime(late_file, (datetime(2001, 1, 1).timestamp(),) * 2)
        stream_mobility_trend(spark, input_dir, tmp_path)
        full_input_dir = inputs(
            areas=[area()], mobility_reports=REPORTS[0] + appended_rows
        )
        assert_matches_sql(slot.read(), MOBILITY_TREND_SQL, full_input_dir)
        assert get_display_format(slot.read().schema["workplaces"]) == "0%"

    stream_mobility_trend(spark, input_dir, tmp_path)
    append_and_verify(REPORTS[1][1])
    assert [spark.read.parquet(path).count() for path in slot.folders()] == [16, 2]
    mobility_trend(spark, inputs(), tmp_path)
    append_and_verify(REPORTS[1][2])


def test_overwritten_source_file_resets_stream(spark, inputs, tmp_path):
    input_dir = inputs(areas=[area()], mobility_reports=REPORTS[0][:10])
    stream_mobility_trend(spark, input_dir, tmp_path)
    pq.write_table(
        make_arrow_table("mobility_reports", REPORTS[0][5:]),
        Path(input_dir, "mobility_reports.parquet"),
    )
    assert_matches_sql(
        stream_mobility_trend(spark, input_dir, tmp_path), MOBILITY_TREND_SQL, input_dir
    )
