"""Forecast four weeks of daily traffic from each counter's recent level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from areapulse.functions.numbers import finite
from areapulse.models.scoring import write_and_evaluate_predictions
from areapulse.run import Run
from areapulse.sources.observations import SERIES_KEYS, TRAFFIC, get_current_values

LAST_TRAINING_DAY = date(2022, 9, 2)
HORIZON_DAYS = 28
LEVEL_DAYS = 28
MIN_RECENT_VALUES = 14


def forecast_counts(
    counts: DataFrame, cutoff_date: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Forecast the days after ``cutoff_date`` as the series level multiplied by a day-of-week factor.

    Each weekday's factor is the median ratio of its value to the weekly median, over the full history. The level
    is the median of recent deseasonalized values. Using medians makes both robust to counter faults.
    Data after the cutoff is used only for ``actual``; ``baseline`` is the unadjusted mean of recent values.
    """
    days_ahead = col("ahead")
    value = col("obs_value")
    is_recent = days_ahead.between(1 - LEVEL_DAYS, 0)
    week_window = Window.partitionBy(*SERIES_KEYS, ceil(days_ahead / 7))
    weekday_window = Window.partitionBy(*SERIES_KEYS, "weekday")
    fitted_df = (
        counts.withColumns(
            {
                "ahead": datediff("obs_date", lit(cutoff_date)),
                "weekday": weekday("obs_date"),
            }
        )
        .filter(days_ahead <= HORIZON_DAYS)
        .repartition(*SERIES_KEYS)
        .withColumn("known", when(days_ahead <= 0, value))
        .withColumn("ratio", try_divide("known", median("known").over(week_window)))
        .withColumn("factor", median("ratio").over(weekday_window))
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if(is_recent).alias("recent_values"),
            avg(when(is_recent, value)).alias("baseline"),
            median(when(is_recent, try_divide(value, "factor"))).alias("level"),
            map_from_entries(collect_set(struct("weekday", "factor"))).alias("factors"),
            map_from_entries(
                collect_list(when(days_ahead > 0, struct("ahead", "obs_value")))
            ).alias("actuals"),
        )
    )
    forecast = finite(col("level") * try_element_at("factors", weekday("obs_date")))
    return (
        fitted_df.filter(col("recent_values") >= MIN_RECENT_VALUES)
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("obs_date", date_add(lit(cutoff_date), days_ahead))
        .select(
            *SERIES_KEYS,
            "obs_date",
            try_element_at("actuals", days_ahead).alias("actual"),
            "baseline",
            greatest(coalesce(forecast, finite("baseline")), lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def traffic_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast four weeks of daily traffic for every counter, and score the forecast on held-out days."""
    run = Run(spark, input_dir, output_dir)
    forecasts = forecast_counts(get_current_values(run.source("observations"), TRAFFIC))
    return write_and_evaluate_predictions(
        run, "traffic_forecast", forecasts, "forecast"
    )
