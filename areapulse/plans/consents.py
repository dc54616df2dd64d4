"""Rolling annual building consent counts and year-on-year growth per region."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from areapulse.functions.dates import quarter_label
from areapulse.operators.series import pct_change, rolling_sum, skip_rows
from areapulse.plans.regions import (
    QUARTERS_PER_YEAR,
    REGION_KEYS,
    region_window,
    compute_regional_means,
    since_quarter,
)
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.releases import read_consents, parse_series_columns

# Series code pattern for regional consent counts, and the source label for each building type.
COUNT_CODE_PATTERN = r"\ABLDQ\.SF[0-9]{2}[12]000A1A\z"
BUILDING_TYPES = {
    "residential": "Residential buildings",
    "non_residential": "Non-residential buildings",
}
INPUT_START_DATE = date(2006, 1, 1)

ANNUAL = Sheet(
    "consents_annual",
    workbook="construction",
    slot=3,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "residential": "Residential consents issued",
        "non_residential": "Non-residential consents issued",
    },
    formats={"B:C": "#,##0"},
)
GROWTH = Sheet(
    "consents_growth",
    workbook="construction",
    slot=4,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "residential_growth": "Residential consents growth",
        "non_residential_growth": "Non-residential consents growth",
    },
    formats={"B:C": "0.0%"},
)
SHEETS = (ANNUAL, GROWTH)


def is_count() -> Column:
    """Return a predicate matching series that report consent counts rather than monetary values."""
    return col("series_reference").rlike(COUNT_CODE_PATTERN)


def compute_quarterly_consents(series: DataFrame) -> DataFrame:
    """Compute consent counts for each building type, per region and quarter."""
    return compute_regional_means(
        series.filter(is_count()), "series_title_1", "series_title_2", BUILDING_TYPES
    )


def annual_consents(
    series: DataFrame, first_read: date = INPUT_START_DATE
) -> DataFrame:
    """Compute rolling annual totals and growth. Each region's first eight rows are window warm-up and are dropped."""
    window = region_window()
    annual_totals = (
        compute_quarterly_consents(series.filter(since_quarter(first_read)))
        .withColumns(
            {
                name: rolling_sum(name, QUARTERS_PER_YEAR, window)
                for name in BUILDING_TYPES
            }
        )
        .withColumns(
            {
                f"{name}_growth": pct_change(name, QUARTERS_PER_YEAR, window)
                for name in BUILDING_TYPES
            }
        )
    )
    return skip_rows(annual_totals, 2 * QUARTERS_PER_YEAR, window).withColumn(
        "quarter_label", quarter_label("quarter")
    )


def publish(run: Run) -> None:
    """Publish both sheets in a single pass over the series."""
    run.publish_all(
        annual_consents(parse_series_columns(run.source("consent_series"))), *SHEETS
    )


def consents_annual(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = INPUT_START_DATE,
) -> DataFrame:
    """Publish rolling four-quarter totals of residential and non-residential building consents per region."""
    return Run(spark, input_dir, output_dir).publish(
        annual_consents(read_consents(spark, input_dir), since), ANNUAL
    )


def consents_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = INPUT_START_DATE,
) -> DataFrame:
    """Publish the year-on-year growth of every region's annual building consents."""
    return Run(spark, input_dir, output_dir).publish(
        annual_consents(read_consents(spark, input_dir), since), GROWTH
    )
