"""Impute suppressed transit station values from an area's other mobility measures."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    greatest,
    inline,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    regr_sxy,
    regr_syy,
    struct,
    try_divide,
    unix_date,
    when,
)

from areapulse.functions.numbers import finite, row_total
from areapulse.models.scoring import write_and_evaluate_predictions
from areapulse.operators.series import series_window
from areapulse.run import Run
from areapulse.sources.mobility import MEASURES, PLACE_KEYS, PLACE_DAY_KEYS, area_days

TARGET = "transit_stations"
PREDICTORS = (*(name for name in MEASURES if name != TARGET), "nearby")
HOLDOUT_DAYS = (10, 20, 30)
NEARBY_DAYS = 3
MIN_TRAINING_DAYS = 5
_MIN_VARIANCE = 1e-6
# Measures correlated with transit, used as a fallback for places that never reported it.
PROXY_MEASURES = ("retail_and_recreation", "workplaces")


def impute_transit(daily_df: DataFrame) -> DataFrame:
    """Estimate transit on days where it is missing, and on holdout days for evaluation.

    Fits one simple linear regression per area and predictor. The predictors are the other measures and the area's
    mean transit on nearby days. Each estimate is a weighted average over the available predictors, so any pattern
    of missing measures is handled. Weights are the inverse square of the residual variance.
    """
    is_holdout = dayofmonth("report_date").isin(*HOLDOUT_DAYS)
    row_to_impute = when(
        col("known").isNull(), struct("report_date", TARGET, *PREDICTORS)
    )
    predictions = [
        col(f"{name}_line.intercept") + col(f"{name}_line.slope") * col(name)
        for name in PREDICTORS
    ]
    weights = [
        when(col(name).isNotNull(), col(f"{name}_line.weight")) for name in PREDICTORS
    ]
    weighted_mean = try_divide(
        row_total(*map(operator.mul, weights, predictions)), row_total(*weights)
    )
    return (
        daily_df.withColumn("known", when(~is_holdout, col(TARGET)))
        .withColumn("nearby", _nearby_mean("known"))
        .groupBy(*PLACE_KEYS)
        .agg(
            avg("known").alias("baseline"),
            collect_list(row_to_impute).alias("unknown_days"),
            *(
                _fit_linear_regression("known", name).alias(f"{name}_line")
                for name in PREDICTORS
            ),
        )
        .select("*", inline("unknown_days"))
        .select(
            *PLACE_DAY_KEYS,
            col(TARGET).alias("actual"),
            "baseline",
            coalesce(
                finite(weighted_mean), finite("baseline"), *PROXY_MEASURES, lit(0.0)
            ).alias("estimate"),
        )
    )


def _fit_linear_regression(target: str, predictor: str) -> Column:
    """Return a struct of the least-squares slope, intercept and ensemble weight.

    The weight is null if there are too few training days or the slope is undefined.
    """
    num_days = regr_count(target, predictor)
    slope = regr_slope(target, predictor)
    residual_variance = try_divide(
        regr_syy(target, predictor) - slope * regr_sxy(target, predictor), num_days - 2
    )
    weight = F.pow(greatest(residual_variance, lit(_MIN_VARIANCE)), -2)
    return struct(
        slope.alias("slope"),
        (regr_avgy(target, predictor) - slope * regr_avgx(target, predictor)).alias(
            "intercept"
        ),
        when((num_days >= MIN_TRAINING_DAYS) & slope.isNotNull(), weight).alias(
            "weight"
        ),
    )


def _nearby_mean(value_col: str) -> Column:
    """Return the centred moving average, excluding the current day."""
    window = series_window(PLACE_KEYS, unix_date("report_date")).rangeBetween(
        -NEARBY_DAYS, NEARBY_DAYS
    )
    neighbour_count = count(value_col).over(window) - col(value_col).isNotNull().cast(
        "int"
    )
    return try_divide(
        F.sum(value_col).over(window) - coalesce(value_col, lit(0.0)), neighbour_count
    )


def mobility_impute(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute suppressed transit station values, and evaluate the estimates on holdout days."""
    run = Run(spark, input_dir, output_dir)
    estimates_df = impute_transit(area_days(run.source("mobility_reports")))
    return write_and_evaluate_predictions(
        run, "transit_estimates", estimates_df, "estimate"
    )
