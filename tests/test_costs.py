"""Tests for end-to-end scan and shuffle costs, measured from executed query plans and metrics."""

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit

from areapulse.cli import find_jobs
from areapulse.jobs.traffic_refresh import SmoothedTraffic
from areapulse.sinks.tables import IdempotentStep, StoredTable
from tests.support.executions import capture_executions

JOBS = find_jobs()


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr("areapulse.sources.tables._ROW_GROUP_BYTES", 0)


@pytest.mark.parametrize(
    ("job", "sources"),
    [
        ("weekly_dashboard_job", ["observations", "labour_series", "consent_series"]),
        ("feed_current_upsert", ["observations"]),
        ("trade_pages_job", ["feed_pages"]),
    ],
)
def test_large_sources_are_scanned_once(spark, tiny_dir, job, sources):
    executions = capture_executions(spark, lambda: JOBS[job](spark, tiny_dir))
    assert [
        sum(e.reads(f"/{name}.parquet") for e in executions) for name in sources
    ] == [1] * len(sources)


@pytest.mark.parametrize(
    "job", ["patronage_overlay", "labour_release_job", "pulled_records"]
)
def test_raw_payloads_are_not_shuffled(spark, tiny_dir, job):
    executions = capture_executions(spark, lambda: JOBS[job](spark, tiny_dir).toArrow())
    assert any(e.shuffles("fetched_at") for e in executions)
    assert not any(
        e.shuffles("file_bytes") or (job == "pulled_records" and e.shuffles("body"))
        for e in executions
    )


def test_single_day_batch_scans_small_fraction_of_state(spark, tmp_path):
    def make_counts(start_day, end_day):
        date_col = date_add(lit(date(2020, 1, 1)), (col("id") / 500).cast("int")).alias(
            "obs_date"
        )
        df = spark.range(500 * start_day, 500 * end_day).withColumn(
            "obs_date", date_col
        )
        fetched_at_expr = "timestamp_ntz'2023-01-01' AS fetched_at"
        return df.selectExpr(
            "id % 500 AS counter",
            "obs_date",
            "7D AS obs_value",
            "id AS obs_id",
            fetched_at_expr,
        )

    traffic = SmoothedTraffic(StoredTable(spark, tmp_path), ["counter"])
    traffic.refresh(make_counts(0, 800).repartition(1), IdempotentStep("build"))
    executions = capture_executions(
        spark, lambda: traffic.refresh(make_counts(800, 801), IdempotentStep("one day"))
    )
    assert 0 < sum(e.scanned_rows for e in executions) < 0.1 * 500 * 800
    assert traffic.days.last_batch().filter("smoothed = 7").count() == 500
