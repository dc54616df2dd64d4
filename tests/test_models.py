"""Test approximations against their error bounds, and models against their constraints or a brute-force reference."""

from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from areapulse.analysis.feed_health import approx_delivery_delay, approx_feed_coverage
from areapulse.analysis.feed_health_sql import ALL_DELAYS_SQL, EXACT_COVERAGE_SQL
from areapulse.analysis.mobility import approx_mobility_bands
from areapulse.analysis.mobility_sql import DAILY_AREA_MEANS_SQL
from areapulse.analysis.traffic_sql import TRAFFIC_COUNTS_SQL
from areapulse.models.activity_index import mobility_activity_index, score_days
from areapulse.models.clusters import mobility_area_clusters
from areapulse.models.impute import mobility_impute
from areapulse.models.level_shifts import (
    find_optimal_breakpoints,
    mobility_level_shifts,
)
from areapulse.models.nowcast import unemployment_nowcast
from areapulse.models.peers import approx_peer_areas
from areapulse.models.raking import labour_raking
from areapulse.models.traffic_forecast import traffic_forecast
from areapulse.operators.neighbours import find_nearest_neighbours
from areapulse.plans.benefits_sql import BENEFIT_RECIPIENTS_SQL
from areapulse.run import Run
from areapulse.session import create_small_df
from areapulse.sources.mobility import area_days
from areapulse.sources.observations import SERIES_KEYS
from areapulse.sources.tables_sql import AREA_DAYS_SQL, AREA_ROWS_SQL, LABOUR_SQL
from tests.support.build import area, days_from, make_delivery, report
from tests.support.compare import assert_same_rows, to_tuples, run_sql
from tests.support.plain_readers import MEASURES, label, read_table_rows

PLACE_KEYS = ["economy_id", "sub_region_1"]


def sql_to_pandas(sql, input_dir):
    return run_sql(sql, input_dir).to_pandas()


def pandas_to_rows(pdf):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def error_ratio(pdf, prediction_col, power=1):
    scored = pdf.dropna(subset=["actual", "baseline"])
    model_error, baseline_error = (
        ((scored[name] - scored["actual"]).abs() ** power).sum()
        for name in (prediction_col, "baseline")
    )
    return (model_error / baseline_error) ** (1 / power)


def test_distinct_counts_are_within_five_percent(spark, rough_dir):
    exact = {
        row[:2]: row[2:] for row in to_tuples(run_sql(EXACT_COVERAGE_SQL, rough_dir))
    }
    result = {
        row[:2]: row[2:] for row in to_tuples(approx_feed_coverage(spark, rough_dir))
    }
    assert result.keys() == exact.keys()
    for key, (row_count, *estimates) in result.items():
        assert row_count == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("query", "sql", "slack"),
    [
        (approx_delivery_delay, ALL_DELAYS_SQL, 0.005),
        (approx_mobility_bands, DAILY_AREA_MEANS_SQL, 0.01),
    ],
    ids=["delays", "bands"],
)
def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough_dir, query, sql, slack
):
    exact = {row[:2]: np.array(row[2]) for row in to_tuples(run_sql(sql, rough_dir))}
    result = {row[:2]: row[2:] for row in to_tuples(query(spark, rough_dir))}
    assert result.keys() == exact.keys()
    for key, (count, *estimates) in result.items():
        assert count == len(exact[key]) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99) if query is approx_delivery_delay else (0.1, 0.5, 0.9),
            estimates,
        ):
            assert estimate in exact[key]
            assert (
                np.mean(exact[key] < estimate) - slack
                <= quantile
                <= np.mean(exact[key] <= estimate) + slack
            )


def test_peer_areas_match_exact_nearest_neighbours(spark, rough_dir):
    rows = sql_to_pandas(AREA_ROWS_SQL, rough_dir)
    rows["quarter"] = rows["report_date"].map(label)
    areas = pd.DataFrame(read_table_rows(rough_dir, "areas")).rename(
        columns={"area_name": "sub_region_1"}
    )
    year_rows = rows[rows["quarter"].str.startswith("2021")].merge(areas, on=PLACE_KEYS)
    profiles = year_rows.pivot_table(MEASURES, "area_id", "quarter").dropna()
    expected = []
    for area_id, profile in profiles.iterrows():
        nearest = sorted(
            (np.linalg.norm(other - profile), peer)
            for peer, other in profiles.drop(area_id).iterrows()
        )
        expected += [
            (area_id, rank, peer, float(distance))
            for rank, (distance, peer) in enumerate(nearest[:5], 1)
        ]
    assert profiles.shape[1] == 24
    assert_same_rows(approx_peer_areas(spark, rough_dir), expected)


def test_raking_matches_both_margins_and_preserves_odds_ratios(spark, rough_dir):
    series = (
        sql_to_pandas(LABOUR_SQL, rough_dir)
        .query("data_value > 0")
        .dropna(subset="quarter")
    )
    series = series.assign(
        code=series["series_reference"].str[:9], quarter=series["quarter"].map(label)
    )
    codes = ["HLFQ.S2A3", "HLFQ.S2B3", "HLFQ.S2C3", "HLFQ.S2D3"]
    counts = (
        1000
        * series.pivot_table(
            "data_value", ["regional_council", "economy_id", "quarter"], "code"
        )[codes]
    )
    totals = counts.loc["Total All Regional Councils", codes[:3]].dropna()
    regions = counts.drop("Total All Regional Councils").dropna()
    raked = (
        labour_raking(spark, rough_dir)
        .toPandas()
        .set_index(["region_name", "economy_id", "quarter_label"])
    )
    assert sorted(raked.index) == [
        key for key in regions.index if key[1:] in totals.index
    ]
    for key, table in raked.groupby(["economy_id", "quarter_label"]):
        before = regions.loc[table.index].to_numpy()
        after = table.to_numpy()
        factors = after / before[:, :3]
        assert after.sum(axis=0) == pytest.approx(totals.loc[key].to_numpy(), rel=1e-9)
        assert after.sum(axis=1) / after.sum() == pytest.approx(
            before[:, 3] / before[:, 3].sum(), rel=1e-9
        )
        assert factors == pytest.approx(
            np.outer(factors[:, 0], factors[0]) / factors[0, 0], rel=1e-9
        )


@pytest.mark.parametrize("seed", range(30))
def test_breakpoints_minimise_cost_and_break_ties_by_earliest_last_breakpoint(seed):
    values = np.random.default_rng(seed).integers(0, 3, size=1 + seed % 10) * 2.0
    candidates = range(1, len(values))
    splits = [
        [0, *breakpoints, len(values)]
        for count in range(len(values))
        for breakpoints in combinations(candidates, count)
    ]
    costs = [
        sum(
            values[start:end].var() * (end - start) + 2
            for start, end in pairwise(split)
        )
        for split in splits
    ]
    optimal_splits = (
        split for split, cost in zip(splits, costs) if cost <= min(costs) + 1e-6
    )
    assert find_optimal_breakpoints(values, penalty=2) == min(
        optimal_splits, key=lambda split: split[::-1]
    )


def test_level_shifts_match_unpruned_search(spark, tiny_dir):
    days = sql_to_pandas(AREA_DAYS_SQL, tiny_dir).dropna(subset="retail_and_recreation")
    expected = []
    for place, rows in days.sort_values("report_date").groupby(PLACE_KEYS):
        values = rows["retail_and_recreation"].to_numpy()
        dates = rows["report_date"].tolist()
        min_costs, splits = [0.0], [[0]]
        for end in range(1, len(values) + 1):
            tail = values[:end][::-1]
            costs = (
                np.array(min_costs)
                + (np.cumsum(tail**2) - np.cumsum(tail) ** 2 / np.arange(1, end + 1))[
                    ::-1
                ]
                + 1000
            )
            min_costs.append(costs.min())
            splits.append([*splits[np.argmax(costs <= costs.min() + 1e-6)], end])
        for start, end in pairwise(splits[-1]):
            expected.append(
                (
                    int(place[0]),
                    place[1],
                    dates[start],
                    dates[end - 1],
                    end - start,
                    float(values[start:end].mean()),
                )
            )
    assert_same_rows(mobility_level_shifts(spark, tiny_dir), expected)


def test_traffic_forecast_outperforms_recent_mean_baseline(spark, rough_dir, tmp_path):
    result = traffic_forecast(spark, rough_dir, tmp_path).toPandas()
    counts = sql_to_pandas(TRAFFIC_COUNTS_SQL, rough_dir)
    expected = []
    for _, rows in counts.groupby(list(SERIES_KEYS), dropna=False):
        values = dict(zip(rows["obs_date"], rows["obs_value"]))
        recent = [
            values[day] for day in days_from(date(2022, 8, 6), 28) if day in values
        ]
        if len(recent) >= 14:
            key = next(pandas_to_rows(rows))[:6]
            expected += [
                (*key, day, values.get(day), sum(recent) / len(recent))
                for day in days_from(date(2022, 9, 3), 28)
            ]
    assert_same_rows(pandas_to_rows(result.drop(columns="forecast")), expected)
    assert (result["forecast"] >= 0).all() and error_ratio(result, "forecast") <= 0.7
    errors = (
        Run(spark, rough_dir, tmp_path)
        .table("traffic_forecast_errors", "reports")
        .read()
        .first()
    )
    assert errors.model_mae / errors.baseline_mae == pytest.approx(
        error_ratio(result, "forecast")
    )


def test_forecast_avoids_leakage_and_handles_non_positive_counts(spark, inputs):
    def run_forecast(future_value):
        days = list(enumerate(days_from(date(2022, 8, 1), 60)))
        rows = [
            make_delivery(
                n, day, 10.0 + n % 7 if day <= date(2022, 9, 2) else future_value
            )
            for n, day in days
        ]
        rows += [make_delivery(100 + n, day, 0.0, geo="dead") for n, day in days]
        rows += [
            make_delivery(200 + n, day, -5.0, geo="negative")
            for n, day in days
            if day.weekday() < 5
        ]
        return traffic_forecast(spark, inputs(observations=rows)).select(
            "geo", "obs_date", "forecast"
        )

    first_run = to_tuples(run_forecast(1.0))
    assert_same_rows(run_forecast(1e6), first_run)
    assert len(first_run) == 3 * 28 and {
        forecast for geo, _, forecast in first_run if geo != "North"
    } == {0.0}


def test_nowcast_outperforms_historical_mean_baseline(spark, sample_dir):
    weeks = sql_to_pandas(BENEFIT_RECIPIENTS_SQL, sample_dir).query("jobseekers > 0")
    jobseekers = weeks.groupby(
        ["area_id", weeks["obs_date"].map(label).rename("quarter")]
    )["jobseekers"].mean()
    areas = pd.DataFrame(read_table_rows(sample_dir, "areas")).rename(
        columns={"area_name": "regional_council"}
    )
    series = (
        sql_to_pandas(LABOUR_SQL, sample_dir)
        .dropna(subset=["series_reference", "quarter"])
        .merge(areas)
    )
    series = series[series["series_reference"].str.startswith("HLFQ.S2B3")]
    actual = (
        1000
        * series.groupby(["area_id", series["quarter"].map(label)])["data_value"].mean()
    )
    expected = jobseekers.to_frame().join(actual).reset_index()
    expected["baseline"] = expected["area_id"].map(
        expected.query("quarter < '2021'").groupby("area_id")["data_value"].mean()
    )
    result = unemployment_nowcast(spark, sample_dir).toPandas()
    assert_same_rows(
        pandas_to_rows(result.drop(columns="estimate")),
        pandas_to_rows(expected.query("quarter > '2021'")),
    )
    assert (result["estimate"] >= 0).all() and error_ratio(result, "estimate") <= 0.7


def test_nowcast_ignores_held_out_quarters_and_uses_fallback_ratio_without_history(
    spark, inputs
):
    areas = [area(1, "North"), area(2, "South"), area(3, "North", economy_id=2)]
    weeks = [
        make_delivery(
            10 * area_row["area_id"] + n,
            day,
            count,
            resource_id="CPBEN7",
            geo=area_row["metro_name"],
            economy_id=area_row["economy_id"],
        )
        for area_row in areas
        for n, (day, count) in enumerate(
            [("2020-11-06", 1000.0), ("2021-02-05", 1500.0)]
        )
    ]
    unemployed = {
        "economy_id": 1,
        "series_reference": "HLFQ.S2B3QB",
        "regional_council": "North",
    }
    series = [
        unemployed | {"period_text": period, "data_value": value}
        for period, value in [("2020.12", "2"), ("2021.03", "99")]
    ]
    result = unemployment_nowcast(
        spark, inputs(areas=areas, observations=weeks, labour_series=series)
    )
    assert_same_rows(
        result.select("area_id", "baseline", "estimate"),
        [(1, 2000.0, 3000.0), (2, None, 3000.0), (3, None, 3000.0)],
    )


def test_transit_imputation_outperforms_area_mean_baseline(spark, rough_dir):
    days = sql_to_pandas(AREA_DAYS_SQL, rough_dir)
    days["known"] = days["transit_stations"].mask(
        days["report_date"].map(lambda day: day.day in (10, 20, 30))
    )
    days["baseline"] = days.groupby(PLACE_KEYS)["known"].transform("mean")
    expected = days.loc[
        days["known"].isna(),
        [*PLACE_KEYS, "report_date", "transit_stations", "baseline"],
    ]
    result = mobility_impute(spark, rough_dir).toPandas()
    assert_same_rows(
        pandas_to_rows(result.drop(columns="estimate")), pandas_to_rows(expected)
    )
    assert (
        np.isfinite(result["estimate"]).all()
        and error_ratio(result, "estimate", power=2) <= 0.7
    )


def test_imputation_ignores_held_out_values_and_always_returns_an_estimate(
    spark, inputs
):
    def run_imputation(held_out_value):
        rows = [
            report(
                day,
                parks=float(n % 5),
                residential=1.0,
                transit_stations=2.0 * (n % 5) if day.day % 10 else held_out_value,
            )
            for n, day in enumerate(days_from(date(2021, 1, 1), 31))
        ]
        rows.append(report(date(2021, 1, 1), sub_region_1="Silent"))
        return mobility_impute(spark, inputs(mobility_reports=rows)).select(
            "sub_region_1", "report_date", "estimate"
        )

    first_run = sorted(to_tuples(run_imputation(0.0)))
    assert_same_rows(run_imputation(1e6), first_run)
    assert [row[2] for row in first_run] == pytest.approx([8, 8, 8, 0])


def test_clusters_converge_with_low_inertia(spark, rough_dir, tmp_path):
    profiles = (
        sql_to_pandas(AREA_ROWS_SQL, rough_dir)
        .groupby(PLACE_KEYS)[MEASURES]
        .mean()
        .dropna()
    )
    result = (
        mobility_area_clusters(spark, rough_dir, tmp_path)
        .toPandas()
        .set_index(PLACE_KEYS)
        .sort_index()
    )
    assert result.index.equals(profiles.index)
    centroids = profiles.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == result["cluster_no"]).all()
    )
    assert result["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result["distance"] ** 2).sum() <= 0.35 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(
        Run(spark, rough_dir, tmp_path).table("cluster_profiles", "models").read(),
        pandas_to_rows(centroids.reset_index()),
    )


def test_fewer_distinct_profiles_than_k_yield_one_cluster_each(spark, inputs):
    rows = [
        report(
            date(2021, 1, 1),
            sub_region_1=str(n),
            **dict.fromkeys(MEASURES, float(n == 0))
        )
        for n in range(9)
    ]
    result = mobility_area_clusters(spark, inputs(mobility_reports=rows)).toPandas()
    assert (
        sorted(result["cluster_no"].value_counts()) == [1, 8]
        and (result["distance"] == 0).all()
    )


def test_activity_index_matches_first_principal_component(spark, rough_dir, tmp_path):
    days = sql_to_pandas(AREA_DAYS_SQL, rough_dir).dropna()
    z_scores = (
        (days[MEASURES] - days[MEASURES].mean()) / days[MEASURES].std(ddof=0)
    ).to_numpy()
    weights = np.linalg.svd(z_scores, full_matrices=False)[2][0]
    expected = days[[*PLACE_KEYS, "report_date"]].assign(
        index=100 + 10 * z_scores @ weights * np.sign(weights[0])
    )
    assert_same_rows(
        mobility_activity_index(spark, rough_dir, tmp_path), pandas_to_rows(expected)
    )
    run = Run(spark, rough_dir, tmp_path)
    loadings = run.table("activity_loadings", "models").read().collect()
    assert_same_rows(
        score_days(area_days(run.source("mobility_reports")).dropna(), loadings),
        pandas_to_rows(expected),
    )


def test_activity_index_excludes_constant_measures(spark, inputs):
    days = days_from(date(2021, 1, 1), 2)
    rows = [
        report(day, **dict.fromkeys(MEASURES, 0.1) | {"parks": parks})
        for day, parks in zip(days, [1.0, 5.0])
    ]
    result = mobility_activity_index(
        spark, inputs(mobility_reports=[*rows, rows[0], rows[0]])
    )
    assert_same_rows(
        result.select("report_date", "activity_index"), zip(days, [90.0, 110.0])
    )


def test_activity_index_ignores_rounding_noise_in_constant_measure(
    spark, inputs, tmp_path
):
    days = days_from(date(2021, 1, 1), 12)
    rows = [
        report(day, **dict.fromkeys(MEASURES, float(n)) | {"parks": 0.1})
        for n, day in enumerate(days)
    ]
    input_dir = inputs(mobility_reports=rows + rows[10:] * 2)
    max_index = (
        mobility_activity_index(spark, input_dir, tmp_path)
        .groupBy()
        .max("activity_index")
        .first()[0]
    )
    assert max_index == pytest.approx(100 + 10 * 5**0.5 * 5.5 / np.arange(12).std())


def test_non_convergence_and_low_recall_raise_errors(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("areapulse.models.clusters.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        mobility_area_clusters(spark, sample_dir)
    monkeypatch.setattr("areapulse.operators.neighbours.MAX_WAVES", 1)
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(600, 40)).tolist()))
    with pytest.raises(ArithmeticError, match="recall"):
        find_nearest_neighbours(
            create_small_df(spark, vectors, "id bigint, vector array<double>"),
            5,
            leaf_size=12,
        )


def test_forecast_fits_weekly_seasonality_on_full_training_history(spark, inputs):
    historical = [
        (day, 50.0 if day.weekday() == 6 else 100.0)
        for day in days_from(date(2019, 1, 5), 28)
    ]
    recent = [
        (day, 200.0) for day in days_from(date(2022, 8, 6), 28) if day.weekday() != 6
    ]
    input_dir = inputs(
        observations=[
            make_delivery(n, day, count)
            for n, (day, count) in enumerate(historical + recent)
        ]
    )
    assert_same_rows(
        traffic_forecast(spark, input_dir)
        .where("obs_date = '2022-09-04'")
        .select("forecast"),
        [(100.0,)],
    )
