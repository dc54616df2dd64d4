"""Fit long-run exponential trends to the quarterly labour series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, regr_slope

from areapulse.functions.dates import quarter_number
from areapulse.functions.numbers import finite
from areapulse.plans.regions import QUARTERS_PER_YEAR
from areapulse.sources.releases import (
    CODED_SERIES_KEYS,
    compute_quarterly_means,
    read_labour,
)

MIN_QUARTERS = 8


def fit_trends(series: DataFrame, min_quarters: int = MIN_QUARTERS) -> DataFrame:
    """Fit a log-linear trend to each series' positive values over calendar time and extrapolate one year ahead."""
    years = quarter_number("quarter") / QUARTERS_PER_YEAR
    log_value = log("mean_value")
    slope = regr_slope(log_value, years)
    log_projection = avg(log_value) + slope * (F.max(years) + 1 - avg(years))
    return (
        compute_quarterly_means(series.filter(col("data_value") > 0))
        .groupBy(*CODED_SERIES_KEYS)
        .agg(
            count("*").alias("quarter_count"),
            finite(exp(slope)).alias("yearly_factor"),
            finite(exp(log_projection)).alias("projected"),
        )
        .filter(col("quarter_count") >= min_quarters)
    )


def series_trend_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a long-run growth rate to every labour series and project it a year ahead."""
    return fit_trends(read_labour(spark, input_dir))
