"""The rate of young people not in employment, education or training (NEET)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, substring

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import from_points
from areapulse.plans.regions import (
    REGION_KEYS,
    join_economy_totals,
    code_starts_with,
    compute_regional_means,
    since_quarter,
)
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.releases import read_labour, parse_series_columns

# The series code prefix, the final digit that identifies each age group, and the age group labels.
CODE_PREFIX = "HLFQ.S8CJ"
AGE_DIGITS = {"ages_15_19": "1", "ages_20_24": "2", "ages_15_24": "9"}
AGE_LABELS = {
    "ages_15_19": "Ages 15 to 19",
    "ages_20_24": "Ages 20 to 24",
    "ages_15_24": "Ages 15 to 24",
}
DISPLAY_START_DATE = date(2007, 1, 1)

BY_LOCATION = Sheet(
    "neet_by_location",
    workbook="youth",
    slot=0,
    keys=REGION_KEYS,
    headings={
        "quarter_label": "Quarter",
        "region_rate": "Region",
        "economy_rate": "Whole economy",
    },
    formats={"B:C": "0.0%"},
)
BY_AGE = Sheet(
    "neet_by_age",
    workbook="youth",
    slot=1,
    keys=REGION_KEYS,
    headings={"quarter_label": "Quarter", **AGE_LABELS},
    formats={"B:D": "0.0%"},
)
SHEETS = (BY_LOCATION, BY_AGE)


def _filter_neet_rates(
    series: DataFrame, start_date: date, *age_digits: str
) -> DataFrame:
    age_digit = substring("series_reference", -1, 1)
    return series.filter(
        code_starts_with(CODE_PREFIX)
        & age_digit.isin(*age_digits)
        & since_quarter(start_date)
    )


def compute_rates_by_location(
    series: DataFrame, start_date: date = DISPLAY_START_DATE
) -> DataFrame:
    """Compute each region's NEET rate for ages 15 to 24, joined with the economy-wide rate."""
    means = (
        _filter_neet_rates(series, start_date, AGE_DIGITS["ages_15_24"])
        .withColumnRenamed("regional_council", "region_name")
        .dropna(subset=["region_name", "data_value"])
        .groupBy(*REGION_KEYS, "quarter")
        .agg(from_points(avg("data_value")).alias("rate"))
    )
    return (
        join_economy_totals(means, ["rate"])
        .withColumnsRenamed({"rate": "region_rate", "total_rate": "economy_rate"})
        .withColumn("quarter_label", quarter_label("quarter"))
    )


def compute_rates_by_age(
    series: DataFrame, start_date: date = DISPLAY_START_DATE
) -> DataFrame:
    """Compute each region's NEET rate by age group."""
    rates = _filter_neet_rates(series, start_date, *AGE_DIGITS.values())
    means = compute_regional_means(
        rates, "regional_council", "youth_age_group", AGE_LABELS
    )
    fractions = {age: from_points(age) for age in AGE_LABELS}
    return means.withColumns({"quarter_label": quarter_label("quarter"), **fractions})


def publish(run: Run) -> None:
    """Publish both sheets."""
    series = parse_series_columns(run.source("labour_series"))
    run.publish(compute_rates_by_location(series), BY_LOCATION)
    run.publish(compute_rates_by_age(series), BY_AGE)


def neet_by_location(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish each region's youth NEET rate with the economy-wide rate."""
    rates = compute_rates_by_location(read_labour(spark, input_dir), since)
    return Run(spark, input_dir, output_dir).publish(rates, BY_LOCATION)


def neet_by_age(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DISPLAY_START_DATE,
) -> DataFrame:
    """Publish each region's youth NEET rate by age group."""
    return Run(spark, input_dir, output_dir).publish(
        compute_rates_by_age(read_labour(spark, input_dir), since), BY_AGE
    )
