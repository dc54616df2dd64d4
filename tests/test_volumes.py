"""Tests for shuffle volume and rows per task, using a synthetic feed."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from areapulse.analysis.feed_health_sql import SERIES_FRESHNESS_SQL
from areapulse.analysis.quality_sql import SOURCE_QUALITY_REPORT_SQL
from areapulse.cli import find_jobs
from areapulse.jobs.dashboards import (
    Dashboard,
    Section,
    build_feed_filter,
    publish_dashboard,
)
from areapulse.jobs.exports_sql import FEED_EXTRACTS_SQL
from areapulse.jobs.merges_sql import FEED_CURRENT_UPSERT_SQL
from areapulse.jobs.refresh import diff_cells, merge_report_files
from areapulse.jobs.spreadsheets import export_for_areas
from areapulse.jobs.traffic_refresh_sql import TRAFFIC_INCREMENTAL_REFRESH_SQL
from areapulse.operators.skew import by_series
from areapulse.plans.overlays import (
    ARRIVALS,
    LIGHT_TRAFFIC,
    TRAFFIC_SHEETS,
    publish_traffic,
)
from areapulse.run import Run
from areapulse.session import get_full_parallelism, create_small_df
from areapulse.sources.mobility import FILE_HEADERS, TEXT_COLUMNS
from areapulse.sources.observations import drop_superseded_deliveries, read_observations
from areapulse.streaming.dashboard_sql import STREAM_TRAFFIC_OVERLAY_SQL
from areapulse.streaming.feed_sql import STREAM_REVISION_ALERTS_SQL
from tests.support.build import (
    area,
    make_arrow_table,
    days_from,
    make_delivery,
    fetch_time,
    report,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.executions import capture_executions

JOBS = find_jobs()
DAYS = days_from(date(2022, 3, 1), 200)
INITIAL_DELIVERIES = [
    make_delivery(n, DAYS[n // 10], 100.0, geo=f"Site {n % 10}" if n % 10 else None)
    for n in range(2000)
]
# One (series, day) hot key has many revisions, a few other days have one each, and one undated row is duplicated.
LATER_DELIVERIES = [
    *(
        make_delivery(
            5000 + n, DAYS[3], float(n), geo=None, fetched_at=fetch_time(9000)
        )
        for n in range(600)
    ),
    *(
        make_delivery(
            6000 + n, DAYS[n], 100.0 + n, geo="Site 1", fetched_at=fetch_time(9000)
        )
        for n in (0, 5, 6, 199)
    ),
    *[make_delivery(7000, "soon", None, geo="Site 2")] * 2,
]
SKEWED_FEED = INITIAL_DELIVERIES + LATER_DELIVERIES
UNSKEWED_FEED = INITIAL_DELIVERIES + LATER_DELIVERIES[600:]


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("areapulse.operators.skew.MAX_ROWS_PER_SERIES", 400)
    monkeypatch.setattr("areapulse.streaming.feed.MAX_PICKED_OBSERVATIONS", 0)


def shuffled_rows(spark, action):
    return sum(
        execution.shuffled_rows for execution in capture_executions(spark, action)
    )


def verify_and_count_shuffled_rows(spark, job_name, sql, input_dir):
    return shuffled_rows(
        spark,
        lambda: assert_matches_sql(JOBS[job_name](spark, input_dir), sql, input_dir),
    )


def splits_series_across_partitions(spark, action):
    """Return whether any shuffle splits a series by including ``obs_date`` in its partitioning key."""
    plans = "".join(execution.plan for execution in capture_executions(spark, action))
    return bool(re.search(r"hashpartitioning\([^)]*measure_name#\d+, obs_date#", plans))


def run_streaming_job(spark, job_name, input_dir, tmp_path, deliveries):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for batch_index, rows in enumerate(
        [INITIAL_DELIVERIES, deliveries[len(INITIAL_DELIVERIES) :]]
    ):
        pq.write_table(
            make_arrow_table("observations", rows),
            source_dir / f"{batch_index}.parquet",
        )
        result_df = JOBS[job_name](
            spark, input_dir, tmp_path / "output", source_dir=source_dir
        )
    return result_df


def test_by_series_splits_only_skewed_series(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "IF(id % 2 = 0, NULL, id % 40) AS series"
    )
    partitioned_df = by_series(
        df,
        ["series"],
        lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
    )
    counts_df = partitioned_df.groupBy("series").agg(count("*"), count_distinct("task"))
    assert_same_rows(
        counts_df, [(None, 2000, 4), *((n, 100, 1) for n in range(1, 40, 2))]
    )


def test_revision_alerts_shuffle_batch_and_state_once_each(spark, inputs, tmp_path):
    input_dir = inputs(observations=SKEWED_FEED)

    def run_and_verify():
        alerts_df = run_streaming_job(
            spark, "stream_revision_alerts", input_dir, tmp_path, SKEWED_FEED
        )
        assert_matches_sql(alerts_df, STREAM_REVISION_ALERTS_SQL, input_dir)

    assert 0 < shuffled_rows(spark, run_and_verify) < 2 * len(SKEWED_FEED)


def test_quality_report_shuffles_unskewed_series_once(spark, inputs):
    input_dir = inputs(observations=SKEWED_FEED)
    assert verify_and_count_shuffled_rows(
        spark, "source_quality_report", SOURCE_QUALITY_REPORT_SQL, input_dir
    ) < 2 * len(SKEWED_FEED)


def test_diff_cells_shuffles_rows_before_unpivoting(spark):
    schema = "economy_id bigint, geo string, label2 string, obs_date date, y2019 double, y2022 double"
    unchanged_rows = [(1, "North", None, day, 1.0, 2.0) for day in DAYS[2:]]
    old_df = create_small_df(
        spark, [*unchanged_rows, (1, None, None, DAYS[0], 1.0, 2.0)], schema
    )
    new_df = create_small_df(
        spark,
        [
            *unchanged_rows,
            (1, None, None, DAYS[0], None, 3.0),
            (1, None, None, DAYS[1], 4.0, None),
        ],
        schema,
    )
    changes_df = diff_cells(LIGHT_TRAFFIC, old_df, new_df)
    key_prefix = (LIGHT_TRAFFIC.name, 1, None, None, None)
    expected = [
        (*key_prefix, "2022-03-01", "y2019", "withdrawn", 1.0, None),
        (*key_prefix, "2022-03-01", "y2022", "revised", 2.0, 3.0),
        (*key_prefix, "2022-03-02", "y2019", "added", None, 4.0),
    ]
    assert (
        shuffled_rows(spark, lambda: assert_same_rows(changes_df, expected))
        == 2 * len(unchanged_rows) + 3
    )


def test_many_small_workbooks_are_read_back_by_few_tasks(spark, inputs, settings):
    settings("spark.sql.files.openCostInBytes", "128m")
    num_areas = 3 * get_full_parallelism(spark)
    run = Run(spark, inputs(areas=[area(n, f"Area {n}") for n in range(num_areas)]))
    arrivals_df = create_small_df(
        spark,
        [(1, DAYS[0], 1.0, 2.0)],
        "economy_id bigint, obs_date date, y2019 double, y2022 double",
    )
    exported_df = export_for_areas(
        run, "arrivals", [(ARRIVALS, ARRIVALS.lay_out(arrivals_df))]
    )
    assert_same_rows(exported_df.select("area_id"), [(n,) for n in range(num_areas)])
    assert len(exported_df.inputFiles()) <= get_full_parallelism(spark)


def test_dropping_superseded_deliveries_does_not_split_series(spark, inputs):
    def run_and_verify(rows, expected_hot_key_ids):
        retained_ids = (
            drop_superseded_deliveries(
                read_observations(spark, inputs(observations=rows))
            )
            .toArrow()["obs_id"]
            .to_pylist()
        )
        assert len(retained_ids) == len(INITIAL_DELIVERIES) + 2
        assert sorted(n for n in retained_ids if n >= len(INITIAL_DELIVERIES)) == [
            *expected_hot_key_ids,
            6000,
            6005,
            6006,
            6199,
            7000,
            7000,
        ]

    assert not splits_series_across_partitions(
        spark, lambda: run_and_verify(UNSKEWED_FEED, [])
    )
    run_and_verify(SKEWED_FEED, [5599])


def test_upsert_does_not_split_series(spark, inputs):
    input_dir = inputs(observations=UNSKEWED_FEED)

    def run_and_verify():
        assert_matches_sql(
            JOBS["feed_current_upsert"](spark, input_dir),
            FEED_CURRENT_UPSERT_SQL,
            input_dir,
        )

    assert not splits_series_across_partitions(spark, run_and_verify)


def test_extracts_shuffle_unskewed_series_once(spark, inputs):
    input_dir = inputs(observations=SKEWED_FEED)
    assert verify_and_count_shuffled_rows(
        spark, "feed_extracts", FEED_EXTRACTS_SQL, input_dir
    ) < len(SKEWED_FEED)


def test_current_values_stream_does_not_split_series(spark, inputs, tmp_path):
    input_dir = inputs(observations=UNSKEWED_FEED)

    def run_and_verify():
        current_df = run_streaming_job(
            spark, "stream_feed_current", input_dir, tmp_path, UNSKEWED_FEED
        )
        assert_matches_sql(current_df, FEED_CURRENT_UPSERT_SQL, input_dir)

    assert not splits_series_across_partitions(spark, run_and_verify)


def test_partition_count_scales_with_feed_size(spark, inputs, monkeypatch):
    monkeypatch.setattr("areapulse.session.STORED_BYTES_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")

    def get_partition_counts(rows):
        feed_df = read_observations(session, inputs(observations=rows))
        shuffle_plan = capture_executions(
            session, feed_df.groupBy("obs_id").count().toArrow
        )[-1].plan
        return feed_df.rdd.getNumPartitions(), int(
            re.search(r"hashpartitioning\(obs_id#\w+, (\d+)\)", shuffle_plan)[1]
        )

    for small_feed_partitions, large_feed_partitions in zip(
        get_partition_counts(INITIAL_DELIVERIES[:200]),
        get_partition_counts(SKEWED_FEED),
    ):
        assert large_feed_partitions > 2 * small_feed_partitions
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"


def test_freshness_shuffles_unskewed_series_once(spark, inputs):
    input_dir = inputs(observations=SKEWED_FEED)
    assert verify_and_count_shuffled_rows(
        spark, "series_freshness", SERIES_FRESHNESS_SQL, input_dir
    ) < 1.4 * len(SKEWED_FEED)


def test_stored_rows_outside_downloaded_date_range_are_not_shuffled(spark, inputs):
    fields = dict.fromkeys(
        [*TEXT_COLUMNS, "census_fips_code", *FILE_HEADERS.values()], ""
    )
    fields |= {"sub_region_1": "North", FILE_HEADERS["parks"]: "2"}
    csv_rows = [
        fields,
        *((fields | {"date": str(DAYS[n])}).values() for n in (100, 102)),
    ]
    file_metadata = {
        "file_id": 1,
        "economy_id": 1,
        "file_kind": "mobility",
        "fetched_at": fetch_time(0),
    }
    downloads = [file_metadata | {"body": "\n".join(map(",".join, csv_rows))}]
    stored_reports = [
        report(day, sub_region_1="North", parks=1.0) for day in (None, *DAYS)
    ]
    run = Run(spark, inputs(mobility_reports=stored_reports, csv_downloads=downloads))

    def run_and_verify():
        merged_df = merge_report_files(run, run.source("mobility_reports"))
        expected = [
            (day, 2.0 if day in (DAYS[100], DAYS[102]) else 1.0)
            for day in (None, *DAYS)
        ]
        assert_same_rows(merged_df.select("report_date", "parks"), expected)

    assert shuffled_rows(spark, run_and_verify) < len(DAYS) / 4


def test_merged_source_is_validated_without_restaging(spark, inputs, monkeypatch):
    monkeypatch.setattr(
        "areapulse.jobs.dashboards.stage",
        lambda df: pytest.fail("the source was copied"),
    )
    merges = {"observations": lambda run, df: run.table("merged").replace(df).read()}
    filters = {"observations": build_feed_filter("light_traffic")}
    dashboard = Dashboard(
        "traffic",
        ["observations"],
        [Section(TRAFFIC_SHEETS, publish_traffic)],
        filters,
        merges,
    )
    unrelated_delivery = make_delivery(8000, DAYS[0], 1.0, label1="Bicycles")
    run = publish_dashboard(
        dashboard, spark, inputs(observations=[*SKEWED_FEED, unrelated_delivery])
    )
    assert run.source("observations").count() == len(SKEWED_FEED) - 2
    assert_same_rows(
        run.table("observations", "quarantine").read().select("obs_id"),
        [(7000,), (7000,)],
    )


def test_traffic_refresh_avoids_hash_aggregation_of_deliveries(spark, inputs):
    def run_and_verify(rows):
        input_dir = inputs(observations=rows)
        result_df = JOBS["traffic_incremental_refresh"](
            spark, input_dir, starts=[date(2023, 1, 1)]
        )
        assert_matches_sql(result_df, TRAFFIC_INCREMENTAL_REFRESH_SQL, input_dir)

    plans = "".join(
        execution.plan
        for execution in capture_executions(
            spark, lambda: run_and_verify(UNSKEWED_FEED)
        )
    )
    assert not re.findall(r"max_by\(obs_value#\d+, _order#", plans)
    run_and_verify(SKEWED_FEED)


def test_traffic_stream_splits_only_skewed_counters(spark, inputs, tmp_path_factory):
    base_year_rows = [
        make_delivery(9000 + n, day, 50.0, geo=None)
        for n, day in enumerate(days_from(date(2019, 3, 1), 20))
    ]

    def splits_counter_across_partitions(rows):
        input_dir = inputs(observations=rows)

        def run_and_verify():
            overlay_df = run_streaming_job(
                spark,
                "stream_traffic_overlay",
                input_dir,
                tmp_path_factory.mktemp("stream"),
                rows,
            )
            assert_matches_sql(overlay_df, STREAM_TRAFFIC_OVERLAY_SQL, input_dir)

        plans = "".join(
            execution.plan for execution in capture_executions(spark, run_and_verify)
        )
        return bool(re.search(r"hashpartitioning\([^)]*vehicles#\d+, obs_date#", plans))

    assert not splits_counter_across_partitions(UNSKEWED_FEED + base_year_rows)
    assert splits_counter_across_partitions(SKEWED_FEED + base_year_rows)
