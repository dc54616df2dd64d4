"""Tests for dashboard tables, using small inputs with hand-calculated expected results."""

from datetime import date

from areapulse.plans.benefits import benefit_recipients
from areapulse.plans.consents import consents_annual, consents_growth
from areapulse.plans.labour import labour_force_growth
from areapulse.plans.mobility import mobility_trend
from areapulse.plans.overlays import light_traffic_overlay
from areapulse.plans.trade import exports_annual, exports_growth
from tests.support.build import area, days_from, make_delivery, report
from tests.support.compare import assert_same_rows


def make_quarterly_rows(year, values, **columns):
    """Build source rows for consecutive quarters from Q1 of ``year``, skipping quarters whose value is None."""
    return [
        {
            "economy_id": 1,
            "period_text": f"{year + n // 4}.{n % 4 * 3 + 3:02}",
            "data_value": str(value),
            **columns,
        }
        for n, value in enumerate(values)
        if value is not None
    ]


def test_labour_growth_uses_quarters_before_cutoff_and_lags_by_row_across_gaps(
    spark, inputs
):
    series = {
        "series_reference": "HLFQ.S2Z3QB",
        "labour_status": "Total Labour Force",
        "regional_council": "North",
    }
    input_dir = inputs(
        labour_series=make_quarterly_rows(
            1999, [100, 200, 400, 500, 110, None, 300], **series
        )
    )
    expected = [
        (1, "North", "2000 Q1", 0.1, 10_000.0),
        (1, "North", "2000 Q3", 0.5, 100_000.0),
    ]
    assert_same_rows(labour_force_growth(spark, input_dir), expected)


def test_consents_output_starts_two_years_after_first_quarter(spark, inputs):
    series = {"series_title_1": "North", "series_title_2": "Residential buildings"}
    rows = make_quarterly_rows(
        2005,
        [99] * 4 + [1, 2, 3, 4, 5, 6, 7, 8, 14],
        series_reference="BLDQ.SF021000A1A",
        **series,
    )
    input_dir = inputs(consent_series=rows)
    assert_same_rows(
        consents_annual(spark, input_dir), [(1, "North", "2008 Q1", 35.0, None)]
    )
    assert_same_rows(
        consents_growth(spark, input_dir), [(1, "North", "2008 Q1", 1.5, None)]
    )


def test_trade_is_reported_at_quarter_ends_after_two_years(spark, inputs):
    exports = {
        "resource_id": "OSC1.1",
        "label1": "Exports",
        "measure_name": "Free on board value",
    }
    rows = []
    for month_offset in range(30):
        month_start = date(2006 + month_offset // 12, month_offset % 12 + 1, 1)
        for port, value in {
            "Sea": 2.0 if month_start >= date(2007, 4, 1) else 1.0,
            "Air": 1.0,
            "Total All Cargo": 6.0,
        }.items():
            rows.append(
                make_delivery(len(rows), month_start, value, label2=port, **exports)
            )
    areas = [area(1, seaport="Sea", airport="Air"), area(2, "Inland", airport="Air")]
    input_dir = inputs(observations=rows, areas=areas)
    totals = (24_000.0, 12_000.0, 36_000.0, 36_000.0, 72_000.0)
    assert_same_rows(
        exports_annual(spark, input_dir).drop("obs_date"),
        [(1, "2008 Q1", *totals), (1, "2008 Q2", *totals)],
    )
    assert_same_rows(
        exports_growth(spark, input_dir).drop("obs_date"),
        [
            (1, "2008 Q1", 1.0, 0.0, 0.5, -0.25, 0.0),
            (1, "2008 Q2", 0.6, 0.0, 1 / 3, -0.2, 0.0),
        ],
    )


def test_relief_is_null_when_missing_or_zero_and_total_is_never_null(spark, inputs):
    weeks = days_from(date(2020, 6, 5), 4, step=7)
    jobseekers = {"resource_id": "CPBEN7", "geo": "North metro"}
    relief = {"resource_id": "CPINC5", "label1": "Total number of recipients of CIRP"}
    rows = [
        make_delivery(n, weeks[n], count, **jobseekers)
        for n, count in enumerate([10.0, 20.0, 30.0, None])
    ]
    rows += [
        make_delivery(10, weeks[1], 1.0, **relief),
        make_delivery(11, weeks[2], 13.0, **relief),
    ]
    assert_same_rows(
        benefit_recipients(spark, inputs(observations=rows, areas=[area()])).drop(
            "area_id", "obs_date"
        ),
        [(10.0, None, 10.0), (20.0, None, 20.0), (30.0, 5.0, 35.0), (0.0, None, 0.0)],
    )


def test_mobility_trend_window_includes_prior_year_and_excludes_districts(
    spark, inputs
):
    rows = [
        report(day, workplaces=-7.0 * n)
        for n, day in enumerate(days_from(date(2020, 12, 26), 7))
    ]
    rows.append(report(date(2021, 1, 1), sub_region_2="Inner Ward", workplaces=500.0))
    trend_df = mobility_trend(spark, inputs(mobility_reports=rows, areas=[area()]))
    assert_same_rows(trend_df, [(1, date(2021, 1, 1), None, -0.21, None)])


def test_traffic_rolling_mean_is_computed_before_filtering_by_year(spark, inputs):
    days = [*days_from(date(2018, 12, 26), 8), date(2022, 5, 1)]
    rows = [
        make_delivery(n, day, 2.5 if day.year < 2022 else 9.5)
        for n, day in enumerate(days)
    ]
    overlay_df = light_traffic_overlay(spark, inputs(observations=rows)).select(
        "obs_date", "y2019", "y2022"
    )
    assert_same_rows(
        overlay_df, [(date(2019, 1, 1), 2.0, 4.0), (date(2019, 1, 2), 2.0, None)]
    )
