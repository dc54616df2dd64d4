"""Test the physical plan properties required to run at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from areapulse.analysis.traffic import traffic_outliers, traffic_weekday_recovery
from areapulse.jobs.history import feed_as_of_snapshot
from areapulse.plans import benefits, labour
from areapulse.run import Run
from areapulse.sources.observations import current


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def run(spark, tiny_dir, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    return Run(spark, tiny_dir)


def test_deduplication_uses_partial_hash_aggregate_before_shuffle(run):
    plan = get_query_plan(current(run.source("observations")))
    assert (
        re.search(r"Exchange.*\n.*HashAggregate.*partial_max_by", plan)
        and "Sort" not in plan
    )


@pytest.mark.parametrize(
    "query", [traffic_outliers, traffic_weekday_recovery, feed_as_of_snapshot]
)
def test_analysis_shuffles_once_to_aggregate_and_once_by_series(run, query):
    assert get_query_plan(query(run.spark, run.input_dir)).count("Exchange") == 2
