"""Tests that skew handling for keys too large for one task gives the same results as the simple implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from areapulse.analysis.link_chain import order_pages
from areapulse.analysis.link_chain_sql import FEED_LINK_CHAIN_SQL
from areapulse.models.raking import rake, build_raking_input
from areapulse.operators.neighbours import find_nearest_neighbours
from areapulse.operators.ranking import rank_descending
from areapulse.operators.skew import join_skew_aware, split_by_group_size
from areapulse.operators.versions import build_scd2_history
from areapulse.sources.releases import read_labour
from areapulse.sources.tables import read_table
from tests.support.build import response
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples


@pytest.fixture
def as_on_a_cluster(settings):
    """Prevent small test data from being auto-broadcast or coalesced into one partition."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster, how):
    skewed_df = spark.createDataFrame(
        [(n, 0 if n < 400 else n % 9 or None) for n in range(450)], "id int, g int"
    )
    lookup_df = spark.createDataFrame(
        [(g, n) for g in (0, 1, 2, 20, None) for n in range(3)], "g int, n int"
    )
    joined_df = join_skew_aware(
        skewed_df, lookup_df, ["g"], "id", how, members_per_split=10
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "g", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skew_join_splits_every_period_when_group_sizes_omit_period_key(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 800, 0, id % 9) AS g", "id % 2 AS day"
    )
    lookup_df = spark.range(4).selectExpr("id DIV 2 AS g", "id % 2 AS day", "id AS n")
    joined_df = join_skew_aware(
        skewed_df,
        lookup_df,
        ["g", "day"],
        "id",
        "left",
        skewed_df.groupBy("g").count(),
        10,
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["g", "day"], "left"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_split_by_group_size_keeps_groups_intact(spark):
    df = spark.range(9000).withColumn(
        "g", when(col("id") < 3000, -1).otherwise(col("id") % 100)
    )
    small_groups_df, large_groups_df = split_by_group_size(df, ["g"], max_rows=1000)
    assert (
        small_groups_df.count(),
        to_tuples(large_groups_df.groupBy("g").count()),
    ) == (6000, [(-1, 3000)])
    assert split_by_group_size(df, ["g"], max_rows=20_000)[1] is None


def test_bucketed_ranks_match_brute_force_ranks(spark):
    rng = random.Random(2)
    edge_values = [0.0, -0.0, 1e-9, -1e-9, 0.25, 1e300, -1e300]
    rows = [
        (rng.choice("ab"), rng.choice([*edge_values, *[rng.gauss(0, 0.001)] * 9]))
        for _ in range(600)
    ]
    expected = {
        (group, value): (
            1 + sum(g == group and v > value for g, v in rows),
            sum(g == group for g, _ in rows),
        )
        for group, value in rows
    }
    ranked_rows = to_tuples(
        rank_descending(spark.createDataFrame(rows, "g string, v double"), ["g"], "v")
    )
    assert len(ranked_rows) == len(expected)
    assert {row[:2]: row[2:] for row in ranked_rows} == expected


@pytest.mark.parametrize("max_rows", [20, 1_000_000])
def test_scd2_history_is_independent_of_key_partitioning(
    spark, as_on_a_cluster, max_rows
):
    rng = random.Random(3)
    rows_per_key = {"busy": 600, "steady": 600, None: 100, "quiet": 5}
    rows = [
        (
            key,
            rng.randrange(5),
            tiebreaker,
            1.0 if key == "steady" else rng.choice([1.0, 1.0, 2.0, None]),
        )
        for key, row_count in rows_per_key.items()
        for tiebreaker in range(row_count)
    ]
    expected = []
    for key in rows_per_key:
        sorted_rows = sorted(row[1:] for row in rows if row[0] == key)
        change_rows = [
            next(run) for _, run in groupby(sorted_rows, key=lambda row: row[2])
        ]
        end_times = [time for time, _, _ in change_rows[1:]] + [None]
        expected += [
            (key, version, value, time, end)
            for version, ((time, _, value), end) in enumerate(
                zip(change_rows, end_times), 1
            )
        ]
    df = spark.createDataFrame(
        rows + rows[:50], "key string, time int, tie int, v double"
    )
    assert_same_rows(
        build_scd2_history(df, ["key"], "time", "tie", "v", max_rows), expected
    )


@pytest.mark.parametrize("max_pages", [6, 1_000_000])
def test_order_pages_matches_sql_for_arbitrary_link_chains(spark, inputs, max_pages):
    rng = random.Random(4)
    pages = [response(n, n, (n + 1) % 37) for n in range(37)]
    pages.append(response(99, 0, 20, request_url="https://feed.example/another-start"))
    for pull_id in range(2, 30):
        page_count = rng.randrange(1, 12)
        link_targets = [None, page_count, *range(page_count)]
        pages += [
            response(100 * pull_id + n, n, rng.choice(link_targets), pull_id=pull_id)
            for n in range(page_count)
        ]
    input_dir = inputs(feed_pages=pages)
    assert_matches_sql(
        order_pages(read_table(spark, input_dir, "feed_pages"), max_pages),
        FEED_LINK_CHAIN_SQL,
        input_dir,
    )


def test_distributed_raking_matches_single_task_raking(spark, tiny_dir):
    input_df = build_raking_input(read_labour(spark, tiny_dir))
    assert_same_rows(rake(input_df, max_regions=2), rake(input_df))


@pytest.mark.parametrize(("size", "leaf_size"), [(1, 64), (4, 64), (3000, 256)])
def test_nearest_neighbours_have_high_recall_with_many_duplicate_points(
    spark, size, leaf_size
):
    vectors = np.random.default_rng(5).normal(size=(size, 12)) * np.linspace(1, 5, 12)
    vectors[: size // 3] = vectors[0]
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    result_pdf = (
        find_nearest_neighbours(points_df, 5, leaf_size)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    k = min(5, size - 1)
    assert result_pdf["rank"].tolist() == list(range(1, k + 1)) * size
    assert (
        not result_pdf.duplicated(["id", "neighbour_id"]).any()
        and (result_pdf["id"] != result_pdf["neighbour_id"]).all()
    )
    assert result_pdf.equals(result_pdf.sort_values(["id", "distance", "neighbour_id"]))
    assert np.allclose(
        result_pdf["distance"],
        np.linalg.norm(
            vectors[result_pdf["id"]] - vectors[result_pdf["neighbour_id"]], axis=1
        ),
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[k] for vector in vectors]
    )
    assert (
        result_pdf["distance"] <= kth_distances[result_pdf["id"]] + 1e-9
    ).sum() >= 0.93 * len(result_pdf)
