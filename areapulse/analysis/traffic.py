"""Same-weekday traffic comparisons: recovery against a base year, and outliers that suggest counter faults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    extract,
    lit,
    sort_array,
    trunc,
    try_divide,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from areapulse.functions.columns import evaluate_once
from areapulse.operators.series import series_window, value_at
from areapulse.plans.overlays import BASE_YEAR
from areapulse.sources.observations import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TRAFFIC,
    get_current_values,
    read_observations,
)

NEIGHBOUR_DAYS = (-14, -7, 7, 14)
OUTLIER_FACTOR = 2


def compute_weekday_recovery(
    counts: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute monthly traffic after the base year as a ratio to that year, matching days by ISO week and weekday."""
    week_and_weekday_window = Window.partitionBy(
        *SERIES_KEYS, weekofyear("obs_date"), weekday("obs_date")
    )
    in_base_year = extract(lit("YEAROFWEEK"), "obs_date") == base_year
    return (
        counts.repartition(*SERIES_KEYS)
        .withColumn(
            "base_value",
            F.max(when(in_base_year, col("obs_value"))).over(week_and_weekday_window),
        )
        .filter(
            col("base_value").isNotNull()
            & (col("obs_date") >= date(base_year + 1, 1, 1))
        )
        .groupBy(*SERIES_KEYS, trunc("obs_date", "month").alias("month_start"))
        .agg(
            count("*").alias("paired_days"),
            F.sum("obs_value").alias("traffic"),
            F.sum("base_value").alias("base_traffic"),
        )
        .withColumn("recovery", try_divide("traffic", "base_traffic"))
    )


def traffic_weekday_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly traffic as a share of 2019, comparing each day with the same weekday of the same week."""
    return compute_weekday_recovery(
        get_current_values(read_observations(spark, input_dir), TRAFFIC)
    )


def find_count_outliers(counts: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return days that deviate by more than ``factor`` from the same-weekday median of the four nearest weeks.

    A day is evaluated only if at least three of those four neighbours have a count and their median is positive.
    """
    day_window = series_window(SERIES_KEYS, "day_no")
    # Nulls sort first: with one null neighbour the median is the third element, and with more the median is null.
    lowest, second, third = (col("neighbours")[index] for index in range(3))
    median = when(lowest.isNotNull(), (second + third) / 2).when(
        second.isNotNull(), third
    )
    value = col("obs_value")
    baseline = col("usual_value")
    return (
        counts.withColumn("day_no", unix_date("obs_date"))
        .withColumn(
            "neighbours",
            array(
                *(
                    value_at("obs_value", offset, day_window)
                    for offset in NEIGHBOUR_DAYS
                )
            ),
        )
        .withColumn("neighbours", evaluate_once(sort_array("neighbours")))
        .select(*SERIES_DAY_KEYS, "obs_value", median.alias("usual_value"))
        .withColumn(
            "direction",
            when(value > baseline * factor, "high").when(
                value < baseline / factor, "low"
            ),
        )
        .filter((baseline > 0) & col("direction").isNotNull())
    )


def traffic_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag likely counter faults before they are smoothed into the traffic charts."""
    return find_count_outliers(
        get_current_values(read_observations(spark, input_dir), TRAFFIC)
    )
