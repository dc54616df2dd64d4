"""Nowcast quarterly unemployment from weekly jobseeker counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    trunc,
    try_divide,
    when,
)

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import finite, from_thousands
from areapulse.models.scoring import write_and_evaluate_predictions
from areapulse.operators.skew import join_skew_aware
from areapulse.plans.benefits import get_area_jobseekers, get_latest_jobseekers
from areapulse.plans.employment import UNEMPLOYED_CODE
from areapulse.plans.regions import code_starts_with, map_regions_to_areas
from areapulse.run import Run
from areapulse.session import materialize
from areapulse.sources.releases import read_labour

HOLDOUT_START_DATE = date(2021, 1, 1)


def build_quarterly_features(
    observations_df: DataFrame, labour_df: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return ``mean_jobseekers`` per area and quarter, joined to the ``actual`` unemployment count where available."""
    jobseekers_df = (
        get_area_jobseekers(get_latest_jobseekers(observations_df), areas)
        .filter(col("jobseekers") > 0)
        .groupBy("area_id", "economy_id", trunc("obs_date", "quarter").alias("quarter"))
        .agg(avg("jobseekers").alias("mean_jobseekers"))
    )
    unemployed_df = (
        labour_df.filter(code_starts_with(UNEMPLOYED_CODE))
        .groupBy("economy_id", col("regional_council").alias("region_name"), "quarter")
        .agg(from_thousands(avg("data_value")).alias("actual"))
    )
    return jobseekers_df.join(
        map_regions_to_areas(unemployed_df, areas), ["area_id", "quarter"], "left"
    )


def estimate_unemployment(
    features_df: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Scale jobseekers by the area's ratio of unemployed to jobseekers in the quarters before ``holdout_start``.

    Areas without training data fall back to their economy's ratio, then the global ratio, and finally 1.
    """
    features_df = materialize(features_df)
    is_training = (col("quarter") < holdout_start) & col("actual").isNotNull()

    def get_training_values(name: str) -> Column:
        return when(is_training, col(name))

    ratio = try_divide(
        F.sum(get_training_values("actual")),
        F.sum(get_training_values("mean_jobseekers")),
    )
    area_ratios_df = features_df.groupBy("area_id", "economy_id").agg(
        ratio.alias("area_ratio"), avg(get_training_values("actual")).alias("baseline")
    )
    economy_ratios_df = features_df.groupBy("economy_id").agg(
        ratio.alias("economy_ratio")
    )
    effective_ratio = coalesce(
        "area_ratio", "economy_ratio", features_df.select(ratio).scalar(), lit(1.0)
    )
    ratios_df = join_skew_aware(
        area_ratios_df, economy_ratios_df, ["economy_id"], "area_id"
    ).withColumn("ratio", effective_ratio)
    return (
        features_df.filter(col("quarter") >= holdout_start)
        .join(ratios_df, "area_id")
        .select(
            "area_id",
            quarter_label("quarter").alias("quarter_label"),
            "mean_jobseekers",
            "actual",
            "baseline",
            greatest(finite(col("mean_jobseekers") * col("ratio")), lit(0.0)).alias(
                "estimate"
            ),
        )
    )


def unemployment_nowcast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each area's unemployment from weekly jobseeker counts ahead of the quarterly release."""
    run = Run(spark, input_dir, output_dir)
    features_df = build_quarterly_features(
        run.source("observations"), read_labour(spark, input_dir), run.source("areas")
    )
    return write_and_evaluate_predictions(
        run, "unemployment_nowcast", estimate_unemployment(features_df), "estimate"
    )
