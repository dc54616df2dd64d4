"""Completeness, freshness and latency metrics for the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    max_by,
    months_between,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
)

from areapulse.operators.series import series_window
from areapulse.operators.skew import by_series
from areapulse.sources.observations import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    get_current_values,
    dated,
    latest_deliveries,
    read_observations,
    with_obs_date,
)

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
# Quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def find_gaps(df: DataFrame) -> DataFrame:
    """Find consecutive observations more than one period apart, inferring each series' grain from its dates."""
    window = series_window(SERIES_KEYS, "obs_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday = F.weekday("obs_date")
    grain = (
        when(F.max(dayofmonth("obs_date")).over(full_window) == 1, "monthly")
        .when(
            F.min(weekday).over(full_window) == F.max(weekday).over(full_window),
            "weekly",
        )
        .otherwise("daily")
    )
    days_between = datediff("first_after", "last_before")
    periods_between = (
        when(col("grain") == "monthly", months_between("first_after", "last_before"))
        .when(col("grain") == "weekly", days_between / 7)
        .otherwise(days_between)
    )
    return (
        df.select(
            *SERIES_KEYS,
            col("obs_date").alias("last_before"),
            lead("obs_date").over(window).alias("first_after"),
            grain.alias("grain"),
        )
        .withColumn("missing_periods", periods_between.cast("int") - 1)
        .filter(col("missing_periods") > 0)
    )


def series_gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report gaps in every feed series, since they silently misalign lags, strides and overlays."""
    return find_gaps(get_current_values(read_observations(spark, input_dir)))


def compute_freshness(observations: DataFrame) -> DataFrame:
    """Return each series' delivery count, latest value and staleness in days relative to the feed's latest fetch."""
    as_of_date = observations.select(F.max("fetched_at").cast("date")).scalar()
    return by_series(observations, SERIES_KEYS, _aggregate_latest_values).withColumn(
        "days_behind", datediff(as_of_date, "last_day")
    )


def _aggregate_latest_values(observations: DataFrame) -> DataFrame:
    deliveries = with_obs_date(observations).drop("period_text").distinct()
    latest_per_day = latest_deliveries(
        deliveries, SERIES_DAY_KEYS, count("*").alias("deliveries")
    )
    date_with_value = when(col("obs_value").isNotNull(), col("obs_date"))
    return latest_per_day.groupBy(*SERIES_KEYS).agg(
        F.sum("deliveries").alias("delivery_count"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(date_with_value).alias("last_day"),
        max_by("obs_value", date_with_value).alias("latest_value"),
    )


def series_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the freshness of every feed series to help detect stale charts."""
    return compute_freshness(read_observations(spark, input_dir))


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct series and observations per resource and fetch month. Resource totals have a null month.

    Only fixed-size sketches are shuffled, and the totals merge the monthly sketches to avoid a second scan.
    """
    # xxhash64 skips null inputs, so include null indicators to distinguish which keys are null.
    series_hash = xxhash64(*SERIES_KEYS, *(col(name).isNull() for name in SERIES_KEYS))
    sketch_inputs = {
        "series_count": col("series"),
        "observation_count": xxhash64("series", "obs_date"),
    }
    monthly = (
        dated(observations)
        .withColumn("series", series_hash)
        .groupBy("resource_id", trunc("fetched_at", "month").alias("fetch_month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
                for name, key_hash in sketch_inputs.items()
            ),
        )
    )
    return monthly.groupingSets(
        [["resource_id", "fetch_month"], ["resource_id"]], "resource_id", "fetch_month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def approx_feed_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the feed's distinct series and observation counts per resource, both monthly and in total."""
    return estimate_coverage(read_observations(spark, input_dir))


def estimate_delays(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of hours from the start of ``obs_date`` to its first delivered value, by resource and year."""
    delay_hours = (
        expr(
            "timestampdiff(MICROSECOND, CAST(obs_date AS timestamp_ntz), first_fetched_at)"
        )
        / 3_600_000_000
    )
    return (
        dated(observations)
        .filter(col("obs_value").isNotNull())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .groupBy("resource_id", year("obs_date").alias("obs_year"))
        .agg(
            count("*").alias("observation_count"),
            percentile_approx(
                delay_hours, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(DELAY_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_delivery_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each resource's first-delivery latency to help choose a refresh interval."""
    return estimate_delays(read_observations(spark, input_dir))
