"""Overlays comparing current-year road traffic and border arrivals with the pre-pandemic base year."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec

from areapulse.functions.numbers import round_half_even
from areapulse.operators.align import build_year_overlay
from areapulse.operators.series import rolling_mean, series_window
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.observations import EXTRACTS, current, tag_extracts

BASE_YEAR = 2019
CURRENT_YEAR = 2022
SMOOTHING_WINDOW_ROWS = 7
COUNTER_KEYS = ("economy_id", "geo", "label2")
VEHICLE_TYPES = ("light", "heavy")


def _build_sheet(
    name: str, workbook: str, slot: int, keys: Sequence[str], row_filter: str = "true"
) -> Sheet:
    return _with_year_headings(
        Sheet(
            name,
            workbook,
            slot,
            keys,
            {},
            {"A": "dd-mmm"},
            order="obs_date",
            rows=row_filter,
        ),
        CURRENT_YEAR,
    )


def _with_year_headings(sheet: Sheet, year: int) -> Sheet:
    return replace(
        sheet,
        headings={"obs_date": "Date"}
        | {f"y{chart_year}": str(chart_year) for chart_year in (BASE_YEAR, year)},
    )


LIGHT_TRAFFIC = _build_sheet(
    "light_traffic_overlay", "transport", 0, COUNTER_KEYS, "vehicles = 'light'"
)
HEAVY_TRAFFIC = _build_sheet(
    "heavy_traffic_overlay", "transport", 1, COUNTER_KEYS, "vehicles = 'heavy'"
)
TRAFFIC_SHEETS = (LIGHT_TRAFFIC, HEAVY_TRAFFIC)
ARRIVALS = _build_sheet("arrivals_overlay", "arrivals", 0, ["economy_id"])


def smoothed_count(value_col: str, series: WindowSpec) -> Column:
    """Return the seven-row rolling mean of a daily count, rounded to a whole number."""
    return round_half_even(rolling_mean(value_col, SMOOTHING_WINDOW_ROWS, series))


def traffic(
    observations: DataFrame,
    vehicle_types: Sequence[str] = VEHICLE_TYPES,
    base_year: int = BASE_YEAR,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Build the overlay per traffic counter and vehicle type. The full history is smoothed before filtering by year."""
    keys = [*COUNTER_KEYS, "vehicles"]
    predicates = {
        vehicle_type: EXTRACTS[f"{vehicle_type}_traffic"].matches()
        for vehicle_type in vehicle_types
    }
    counts = current(tag_extracts(observations, predicates, "vehicles"), series=keys)
    smoothed = counts.withColumn(
        "smoothed", smoothed_count("obs_value", series_window(keys, "obs_date"))
    )
    return build_year_overlay(smoothed, keys, "obs_date", "smoothed", base_year, [year])


def arrivals(
    observations: DataFrame, base_year: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the unsmoothed border arrivals overlay for each economy."""
    counts = current(observations, EXTRACTS["arrivals"], ["economy_id"]).repartition(
        "economy_id"
    )
    return build_year_overlay(
        counts, ["economy_id"], "obs_date", "obs_value", base_year, [year]
    )


def publish_traffic(run: Run, year: int = CURRENT_YEAR) -> None:
    """Publish both traffic sheets in a single pass over the observations."""
    sheets = (_with_year_headings(sheet, year) for sheet in TRAFFIC_SHEETS)
    run.publish_all(traffic(run.source("observations"), year=year), *sheets)


def publish_arrivals(run: Run, year: int = CURRENT_YEAR) -> DataFrame:
    """Publish the arrivals sheet."""
    return run.publish(
        arrivals(run.source("observations"), year=year),
        _with_year_headings(ARRIVALS, year),
    )


def light_traffic_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish smoothed light vehicle counts for ``year`` against 2019, per area and counting site."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(
        traffic(run.source("observations"), ["light"], year=year),
        _with_year_headings(LIGHT_TRAFFIC, year),
    )


def heavy_traffic_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish smoothed heavy vehicle counts for ``year`` against 2019, per area and counting site."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(
        traffic(run.source("observations"), ["heavy"], year=year),
        _with_year_headings(HEAVY_TRAFFIC, year),
    )


def arrivals_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish daily border arrivals for ``year`` against 2019, per economy."""
    return publish_arrivals(Run(spark, input_dir, output_dir), year)
