"""Trailing annual exports and imports through each area's seaport and airport, compared with all other ports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lag, lit, when

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import from_thousands, growth, subtract_parts, subtotal
from areapulse.operators.reshape import pivot_mean
from areapulse.operators.series import (
    every_nth_row,
    rolling_sum,
    series_window,
    skip_rows,
)
from areapulse.operators.skew import join_skew_aware
from areapulse.plans.regions import QUARTERS_PER_YEAR
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.observations import (
    ALL_CARGO,
    CARGO,
    EXTRACTS,
    FIRST_TRADE_MONTH,
    current,
    tag_extracts,
)

DIRECTIONS = ("exports", "imports")
MONTHS_PER_YEAR = 12
MONTHS_PER_QUARTER = 3

VALUE_COLUMNS = ("sea_value", "air_value", "area_ports", "other_ports", "all_ports")
GROWTH_COLUMNS = (
    "sea_growth",
    "air_growth",
    "area_growth",
    "other_growth",
    "all_growth",
)
_HEADINGS = (
    "Seaport",
    "Airport",
    "Both of the area's ports",
    "Other ports",
    "All ports",
)


def _build_sheet(
    direction: str, metric: str, slot: int, columns: Sequence[str], number_format: str
) -> Sheet:
    return Sheet(
        f"{direction}_{metric}",
        workbook="trade",
        slot=slot,
        keys=["area_id", "obs_date"],
        headings={"quarter_label": "Quarter", **dict(zip(columns, _HEADINGS))},
        formats={"B:F": number_format},
        order="obs_date",
        rows=f"direction = '{direction}' AND {columns[0]} IS NOT NULL",
    )


EXPORTS_ANNUAL = _build_sheet("exports", "annual", 0, VALUE_COLUMNS, "$#,###")
EXPORTS_GROWTH = _build_sheet("exports", "growth", 1, GROWTH_COLUMNS, "#0.0%")
IMPORTS_ANNUAL = _build_sheet("imports", "annual", 3, VALUE_COLUMNS, "$#,###")
IMPORTS_GROWTH = _build_sheet("imports", "growth", 4, GROWTH_COLUMNS, "#0.0%")
SHEETS = (EXPORTS_ANNUAL, EXPORTS_GROWTH, IMPORTS_ANNUAL, IMPORTS_GROWTH)


def build_direction_filters(
    directions: Sequence[str], since: date | None
) -> dict[str, Column]:
    """Return a filter condition on the cargo observations for each trade direction."""
    return {
        direction: replace(EXTRACTS[direction], since=since).matches()
        for direction in directions
    }


def compute_monthly_trade(
    cargo_df: DataFrame,
    areas: DataFrame,
    directions: Sequence[str] = DIRECTIONS,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Aggregate current cargo observations into ``sea``, ``air`` and economy-wide ``total`` by area, direction and date.

    The result is partitioned by area.
    """
    port_values = (
        tag_extracts(cargo_df, build_direction_filters(directions, since), "direction")
        .filter(col("obs_value").isNotNull())
        .groupBy("economy_id", "label2", "direction", "obs_date")
        .agg(avg("obs_value").alias("obs_value"))
    )
    ports = (
        areas.dropna(subset=["seaport", "airport"])
        .withColumn("everywhere", lit(ALL_CARGO))
        .unpivot(
            ["area_id", "economy_id"],
            ["seaport", "airport", "everywhere"],
            "port",
            "label2",
        )
    )
    area_values = join_skew_aware(
        ports, port_values, ["economy_id", "label2"], "area_id"
    ).repartition("area_id")
    pivot_columns = {"sea": "seaport", "air": "airport", "total": "everywhere"}
    return pivot_mean(
        area_values,
        ["area_id", "direction", "obs_date"],
        "port",
        "obs_value",
        pivot_columns,
    )


def compute_annual_trade(
    cargo_df: DataFrame,
    areas: DataFrame,
    directions: Sequence[str] = DIRECTIONS,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Compute trailing annual totals and growth per quarter. The five growth rates are either all present or all null.

    Quarter ends are selected as every third row with a full 12-month window, which assumes that ``since`` starts a
    quarter and no month is missing. The first year of those rows is used only as the growth baseline and is dropped.
    """
    trade_window = series_window(["area_id", "direction"], "obs_date")
    annual_sums = {
        name: from_thousands(rolling_sum(port, MONTHS_PER_YEAR, trade_window))
        for name, port in (
            ("sea_value", "sea"),
            ("air_value", "air"),
            ("all_ports", "total"),
        )
    }
    annual_df = (
        compute_monthly_trade(cargo_df, areas, directions, since)
        .withColumns(annual_sums)
        .dropna(subset=list(annual_sums))
    )
    quarterly_df = (
        every_nth_row(annual_df, MONTHS_PER_QUARTER, trade_window)
        .withColumn("area_ports", subtotal("sea_value", "air_value"))
        .withColumn("other_ports", subtract_parts("all_ports", "area_ports"))
        .withColumns(
            {
                name: growth(value, lag(value, QUARTERS_PER_YEAR).over(trade_window))
                for name, value in zip(GROWTH_COLUMNS, VALUE_COLUMNS)
            }
        )
    )
    has_all_growth_rates = subtotal(*GROWTH_COLUMNS).isNotNull()
    return skip_rows(quarterly_df, QUARTERS_PER_YEAR, trade_window).select(
        "direction",
        "area_id",
        "obs_date",
        quarter_label("obs_date").alias("quarter_label"),
        *VALUE_COLUMNS,
        *(when(has_all_growth_rates, col(name)).alias(name) for name in GROWTH_COLUMNS),
    )


def load_annual_trade(
    run: Run, directions: Sequence[str] = DIRECTIONS, since: date = FIRST_TRADE_MONTH
) -> DataFrame:
    """Apply ``compute_annual_trade`` to the run's stored observations."""
    return compute_annual_trade(
        current(run.source("observations"), CARGO),
        run.source("areas"),
        directions,
        since,
    )


def publish(run: Run) -> None:
    """Publish all four sheets from one pass over the observations."""
    run.publish_all(load_annual_trade(run), *SHEETS)


def exports_annual(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Publish trailing twelve-month exports through each area's ports and all other ports, by quarter."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(load_annual_trade(run, ["exports"], since), EXPORTS_ANNUAL)


def exports_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Publish the year-on-year growth of annual exports through each area's ports and all other ports."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(load_annual_trade(run, ["exports"], since), EXPORTS_GROWTH)


def imports_annual(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Publish trailing twelve-month imports through each area's ports and all other ports, by quarter."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(load_annual_trade(run, ["imports"], since), IMPORTS_ANNUAL)


def imports_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = FIRST_TRADE_MONTH,
) -> DataFrame:
    """Publish the year-on-year growth of annual imports through each area's ports and all other ports."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(load_annual_trade(run, ["imports"], since), IMPORTS_GROWTH)
