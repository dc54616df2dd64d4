"""Labour force size, participation rate and growth per region."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import from_points, from_thousands, snap_to_zero
from areapulse.operators.series import lag_diff, pct_change
from areapulse.plans.regions import (
    QUARTERS_PER_YEAR,
    REGION_KEYS,
    region_window,
    code_starts_with,
    compute_regional_means,
    since_quarter,
)
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.releases import read_labour, parse_series_columns

# Series code prefixes for both sexes combined, and the status label for each measure.
CODES = ("HLFQ.S2C3", "HLFQ.S2D3", "HLFQ.S2E3", "HLFQ.S2Z3")
STATUSES = {
    "active": "Total Labour Force",
    "inactive": "Not in Labour Force",
    "population": "Working Age Population",
    "participation": "Labour Force Participation Rate",
}
DISPLAY_START_DATE = date(2000, 1, 1)

LEVELS = Sheet(
    "labour_force_levels",
    workbook="labour",
    slot=0,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "active_labour_force": "Active labour force (#)",
        "not_in_labour_force": "Not in labour force (#)",
        "working_age_population": "Working age population (#)",
    },
    formats={"B:D": "#,##0"},
)
PARTICIPATION = Sheet(
    "participation_rate",
    workbook="labour",
    slot=1,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "participation_rate": "Labour force participation rate (%)",
    },
    formats={"B": "0.0%"},
)
GROWTH = Sheet(
    "labour_force_growth",
    workbook="labour",
    slot=2,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "growth_rate": "Labour force growth rate (LHS, %)",
        "growth_level": "Labour force growth level (RHS, #)",
    },
    formats={"B": "0.0%", "C": "#,##0"},
)
SHEETS = (LEVELS, PARTICIPATION, GROWTH)


def compute_status_means(series: DataFrame) -> DataFrame:
    """Compute the mean of each labour force measure per region and quarter, in source units."""
    return compute_regional_means(
        series.filter(code_starts_with(*CODES)),
        "regional_council",
        "labour_status",
        STATUSES,
    )


def labour_force(
    series: DataFrame, first_shown: date = DISPLAY_START_DATE
) -> DataFrame:
    """Compute the columns for all three sheets. Quarters before ``first_shown`` are only used as growth baselines."""
    window = region_window()
    return (
        compute_status_means(series)
        .select(
            *REGION_KEYS,
            "quarter",
            quarter_label("quarter").alias("quarter_label"),
            from_thousands("active").alias("active_labour_force"),
            from_thousands("inactive").alias("not_in_labour_force"),
            from_thousands("population").alias("working_age_population"),
            from_points("participation").alias("participation_rate"),
            pct_change("active", QUARTERS_PER_YEAR, window).alias("growth_rate"),
            snap_to_zero(
                from_thousands(lag_diff("active", QUARTERS_PER_YEAR, window))
            ).alias("growth_level"),
        )
        .filter(since_quarter(first_shown))
    )


def publish(run: Run) -> None:
    """Publish all three sheets in a single pass over the series."""
    run.publish_all(
        labour_force(parse_series_columns(run.source("labour_series"))), *SHEETS
    )


def labour_force_levels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish the quarterly labour force, inactive population and working-age population of every region."""
    return Run(spark, input_dir, output_dir).publish(
        labour_force(read_labour(spark, input_dir), since), LEVELS
    )


def participation_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish the quarterly labour force participation rate of every region."""
    return Run(spark, input_dir, output_dir).publish(
        labour_force(read_labour(spark, input_dir), since), PARTICIPATION
    )


def labour_force_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish the year-on-year growth of every region's labour force, as a rate and as an absolute change."""
    return Run(spark, input_dir, output_dir).publish(
        labour_force(read_labour(spark, input_dir), since), GROWTH
    )
