"""Test window, reshape and alignment operators on small series against hand-computed or pandas results."""

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col

from areapulse.operators import align, reshape, series
from areapulse.operators.incremental import RecomputeScope
from tests.support.build import days_from
from tests.support.compare import assert_same_rows, to_tuples


def evaluate_over_window(spark, values, build_expr):
    df = spark.createDataFrame(
        [("a", n, value) for n, value in enumerate(values)],
        "key string, n int, v double",
    )
    return [
        row[0]
        for row in df.select(build_expr(series.series_window(["key"], "n")), "n")
        .orderBy("n")
        .collect()
    ]


def test_pct_change_forward_fills_but_lag_diff_does_not(spark):
    values = [100.0, 100.0, 0.0, 200.0, 150.0, None, 50.0]
    assert evaluate_over_window(
        spark, values, lambda window: series.pct_change("v", 4, window)
    ) == [None] * 4 + [0.5, 0.5, None]
    assert evaluate_over_window(
        spark, values, lambda window: series.lag_diff("v", 4, window)
    ) == [None] * 4 + [50, None, 50]


def test_rolling_aggregates_require_full_window(spark):
    values = [1.0, 2.0, 3.0, 4.0, None, 6.0, 7.0, 8.0, 9.0]
    sums = evaluate_over_window(
        spark, values, lambda window: series.rolling_sum("v", 4, window)
    )
    assert sums == [None] * 3 + [10] + [None] * 4 + [30]
    sequence = [float(n) for n in range(1, 9)]
    assert evaluate_over_window(
        spark, sequence, lambda window: series.rolling_mean("v", 7, window)
    ) == [None] * 6 + [4, 5]


def test_window_functions_match_pandas_per_series_on_unordered_input(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key in [None, *map(str, range(30))]:
        values = [
            None if rng.random() < 0.15 else rng.uniform(1, 9)
            for _ in range(rng.randrange(30))
        ]
        rows += [(key, 3 * n, value) for n, value in enumerate(values)]
        pd_series = pd.Series(values, dtype=float)
        results = zip(
            pd_series.ffill().pct_change(4, fill_method=None),
            pd_series.diff(4),
            pd_series.rolling(3).mean(),
        )
        expected += [
            (key, n, *(None if pd.isna(x) else x for x in result))
            for n, result in enumerate(results)
        ]
    rng.shuffle(rows)
    window = series.series_window(["key"], "n")
    window_exprs = [
        series.pct_change("v", 4, window),
        series.lag_diff("v", 4, window),
        series.rolling_mean("v", 3, window),
    ]
    df = spark.createDataFrame(rows, "key string, n int, v double")
    assert_same_rows(
        df.select("key", series.row_position(window), *window_exprs), expected
    )


def test_series_window_requires_partition_keys(spark):
    with pytest.raises(ValueError, match="one task"):
        series.series_window([], "n")


def test_skip_rows_and_every_nth_row_apply_per_series(spark):
    df = spark.createDataFrame(
        [(key, n * n) for key in "ab" for n in range(7)], "key string, n int"
    )
    window = series.series_window(["key"], "n")
    assert_same_rows(
        series.skip_rows(df, 5, window), [(key, n) for key in "ab" for n in (25, 36)]
    )
    assert_same_rows(
        series.every_nth_row(df, 3, window),
        [(key, n) for key in "ab" for n in (0, 9, 36)],
    )


def test_value_at_returns_null_for_missing_period(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("a", 4, 40)], "key string, n int, v int"
    )
    previous_value = series.value_at("v", -1, series.series_window(["key"], "n"))
    assert_same_rows(df.select("n", previous_value), [(1, None), (2, 10), (4, None)])


def test_reverse_rows_and_sort_by_period(spark):
    df = spark.createDataFrame(
        [("a", 0, 6), ("a", 0, 7), ("a", 1, 6)], "key string, sheet int, row int"
    )
    reversed_df = series.reverse_rows(df, ["key"], ["sheet", "row"])
    assert_same_rows(reversed_df, [("a", 1, 6, 0), ("a", 0, 7, 1), ("a", 0, 6, 2)])
    unsorted_df = spark.createDataFrame(
        [("b", 1), ("a", None), ("a", 2), ("a", 1)], "key string, period int"
    )
    assert to_tuples(series.sort_by_period(unsorted_df, ["key"], "period")) == [
        ("a", 1),
        ("a", 2),
        ("a", None),
        ("b", 1),
    ]


def test_pivot_averages_duplicates_and_drops_empty_rows(spark):
    rows = [
        ("Q1", "a", 1.0),
        ("Q1", "a", 3.0),
        ("Q1", "b", 5.0),
        ("Q2", "a", None),
        ("Q3", "c", 1.0),
        ("Q4", None, 1.0),
    ]
    df = spark.createDataFrame(rows, "quarter string, label string, v double")
    pivoted_df = reshape.pivot_mean(
        df, ["quarter"], "label", "v", {"first": "a", "second": "b"}
    )
    assert_same_rows(pivoted_df, [("Q1", 2.0, 5.0), ("Q3", None, None)])


def test_composite_pivot_keys_with_equal_concatenation_do_not_collide(spark):
    df = spark.createDataFrame(
        [(1, "ab", "c", 1.0), (1, "a", "bc", 2.0)],
        "i int, x string, y string, v double",
    )
    assert_same_rows(
        reshape.pivot_mean(
            df, ["i"], ["x", "y"], "v", {"p": ("ab", "c"), "q": ("a", "bc")}
        ),
        [(1, 1.0, 2.0)],
    )


def test_transpose_keeps_first_duplicate_even_if_null(spark):
    cells_df = spark.createDataFrame(
        [(0, "x", 1, None), (0, "x", 2, 5.0), (1, "x", 1, 7.0)],
        "w int, name string, l int, v double",
    )
    assert_same_rows(
        reshape.transpose_matrix(cells_df, ["w"], "name", "l", "v", {"x": "x"}),
        [(0, None), (1, 7.0)],
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([(1, "x")] * 2, "a int, b string")
    second_df = spark.createDataFrame([("y",)], "b string")
    assert_same_rows(
        reshape.union_by_name([first_df, second_df], "source"),
        [(1, "x", 0), (1, "x", 0), (None, "y", 1)],
    )


def test_nested_structs_flatten_to_dotted_columns(spark):
    df = spark.createDataFrame(
        [(1, (2, (3,))), (4, None)], "`@a.b` int, s struct<x: int, t: struct<y: int>>"
    )
    flat_df = reshape.flatten_structs(df)
    assert flat_df.columns == ["@a.b", "s.x", "s.t.y"]
    assert_same_rows(flat_df, [(1, 2, 3), (4, None, None)])


def test_deduplication_keeps_latest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, 9, 5.0), (None, 2, 1, 6.0), (None, 2, 2, None)],
        "k int, t int, i int, v double",
    )
    assert_same_rows(reshape.latest(df, ["k"], ["t", "i"]), [(None, 2, 2, None)])


def test_refresh_column_matches_rows_by_position(spark):
    stored = [
        (key, row, "old", f"kept {row}")
        for key in ("short", "long", "none", None)
        for row in (2, 9)
    ]
    updates = [
        ("short", 5, 1.0),
        ("long", 3, 4.0),
        ("long", 1, 2.0),
        ("long", 2, 3.0),
        (None, 1, 5.0),
        ("other", 1, 6.0),
    ]
    refreshed_df = align.refresh_column(
        spark.createDataFrame(stored, "key string, row int, v string, note string"),
        spark.createDataFrame(updates, "key string, n int, v double"),
        ["key"],
        "row",
        "n",
        "v",
    )
    values = [1.0, None, 2.0, 3.0, None, None, 5.0, None]
    assert_same_rows(
        refreshed_df,
        [(key, row, value, note) for (key, row, _, note), value in zip(stored, values)],
    )


def test_gaps_and_leap_days_shift_year_overlay(spark):
    days = [
        "2019-02-28",
        "2019-03-01",
        "2019-03-02",
        "2020-02-28",
        "2020-02-29",
        "2022-03-02",
    ]
    rows = [("a", date.fromisoformat(day), float(n)) for n, day in enumerate(days)] + [
        ("b", date(2020, 1, 1), 9.0)
    ]
    df = spark.createDataFrame(rows, "key string, day date, v double")
    overlay_df = align.build_year_overlay(df, ["key"], "day", "v", 2019, [2020, 2022])
    assert_same_rows(
        overlay_df.select(col("day").cast("string"), "y2019", "y2020", "y2022"),
        [
            ("2019-02-28", 0.0, 3.0, 5.0),
            ("2019-03-01", 1.0, 4.0, None),
            ("2019-03-02", 2.0, None, None),
        ],
    )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 7), ("a", 9), ("b", 9)], "key string, t int"
    )
    right_df = spark.createDataFrame(
        [("a", 5, "x"), ("a", 8, None)], "key string, since int, v string"
    )
    assert_same_rows(
        align.as_of_join(left_df, right_df, ["key"], "t", "since"),
        [
            ("a", 1, None, None),
            ("a", 5, 5, "x"),
            ("a", 7, 5, "x"),
            ("a", 9, 8, None),
            ("b", 9, None, None),
        ],
    )


def test_recompute_scope_limits_history_unless_lookback_has_too_few_rows(spark):
    days = days_from(date(2022, 1, 1), 100)
    history = {
        None: days,
        "gappy": days[:10] + days[-2:],
        "stopped": days[:10],
        "untouched": days,
    }
    stored_df = spark.createDataFrame(
        [(key, day) for key in history for day in history[key]], "key string, day date"
    )
    changes_df = spark.createDataFrame(
        [(key, days[-1]) for key in (None, "gappy", "stopped", "new")], stored_df.schema
    )
    scope = RecomputeScope(changes_df, ["key"], "day", window_rows=3)
    scoped_df = scope.with_run_up(stored_df)
    assert dict(scoped_df.groupBy("key").count().collect()) == {
        None: 7,
        "gappy": 12,
        "stopped": 10,
    }
    assert_same_rows(
        scope.without_run_up(scoped_df), [(None, days[-1]), ("gappy", days[-1])]
    )
