"""Test the shared directory, concurrent actions, the CLI, and invariants common to all jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from areapulse import cli
from areapulse.run import Run
from areapulse.session import (
    SHARED_DIR_KEY,
    run_concurrently,
    get_shared_dir,
    tune_shuffle_partitions,
)
from tests.support.build import area, make_delivery, report
from tests.support.compare import to_tuples
from tests.support.parallel import check_in_parallel

JOBS = cli.find_jobs()
# These jobs return summary rows for published slots, which exist even when they are empty.
SUMMARY_ROWS = {
    "weekly_dashboard_job": 16,
    "daily_dashboard_job": 7,
    "published_slots_clear": 3,
}


def test_output_defaults_to_shared_dir(spark, tiny_dir):
    first_dir, second_dir = (Run(spark, tiny_dir).output_dir for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get(SHARED_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_is_required_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_KEY):
        get_shared_dir(session)


def test_shared_dir_is_optional_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        [get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))]
        == checkpoint_dirs
        == [*map(str, tmp_path.iterdir())]
    )


def test_shuffle_partitions_are_tuned_only_when_unset(spark, settings):
    conf_key = "spark.sql.shuffle.partitions"
    settings(conf_key, 3)
    tune_shuffle_partitions(spark, 1 << 40)
    assert spark.conf.get(conf_key) == "3"
    spark.conf.unset(conf_key)
    tune_shuffle_partitions(spark, 1 << 40)
    assert spark.conf.get(conf_key) == "65536"


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cli_lists_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == JOBS.keys()
        and "holes" in descriptions["series_gap_report"]
    )


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            ["run", "feed_pull_audit", "--input", tiny_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert Run(spark, tiny_dir, tmp_path).table("feed_pull_audit").read().count() > 0
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "feed_pull_audit",
                "--input",
                tiny_dir,
                "--output",
                str(tmp_path),
                "--run-id",
                "x",
            ]
        )


def test_cli_passes_year_since_and_shares_options_to_jobs(spark, inputs, tmp_path):
    arrivals = {"label1": "Total", "measure_name": "Border crossings - arrivals"}
    deliveries = [
        make_delivery(1, "2019-01-01", 5.0, **arrivals),
        make_delivery(2, "2023-01-01", 7.0, **arrivals),
        make_delivery(3, "2023-01-01", 10.0, resource_id="CPBEN7", geo="North metro"),
        make_delivery(
            4,
            "2023-01-01",
            80.0,
            resource_id="CPINC5",
            label1="Total number of recipients of CIRP",
        ),
    ]
    input_dir = inputs(
        areas=[area()],
        observations=deliveries,
        mobility_reports=[report(date(2020, 6, 1))],
    )
    cases = [
        (["daily_dashboard_job", "--year", "2023"], ("arrivals", 0), "y2023", 7.0),
        (
            ["mobility_trend", "--since", "2020-01-01"],
            ("mobility", 0),
            "report_date",
            date(2020, 6, 1),
        ),
        (
            ["benefit_recipients", "--shares", "0=0.25,3=0.5"],
            ("employment", 3),
            "relief_recipients",
            20.0,
        ),
    ]
    for args, (workbook, slot), column, expected in cases:
        assert (
            cli.main(["run", *args, "--input", input_dir, "--output", str(tmp_path)])
            == 0
        )
        assert to_tuples(
            Run(spark, input_dir, tmp_path).workbook(workbook).read(slot).select(column)
        ) == [(expected,)]


@pytest.mark.parametrize("name", JOBS)
def test_empty_sources_give_an_empty_result(request, spark, inputs, name):
    empty_dir = inputs()
    Path(empty_dir, "mobility_reports.csv").write_text("economy_id,date\n")

    def check_row_count(name):
        assert len(to_tuples(JOBS[name](spark, empty_dir))) == SUMMARY_ROWS.get(name, 0)

    check_in_parallel(request, check_row_count)
