"""Daily activity index per area, based on the first principal component of the six mobility measures."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from areapulse.functions.numbers import subtotal
from areapulse.run import Run
from areapulse.session import materialize, create_small_df
from areapulse.sources.mobility import MEASURES, PLACE_DAY_KEYS, area_days

INDEX_MEAN = 100
INDEX_SCALE = 10
_WEIGHT_TOLERANCE = 1e-12
# Averaging identical values can introduce floating-point error, so a measure is treated as constant
# if its standard deviation is at most this fraction of its absolute mean.
_ROUNDING_TOLERANCE = 1e-10


class Loading(NamedTuple):
    """The mean, standard deviation and PCA weight of one measure."""

    measure_name: str
    mean: float
    deviation: float
    weight: float


def fit_loadings(daily_df: DataFrame) -> list[Loading]:
    """Fit PCA loadings on area-day rows with no nulls. Spark computes the six means and 6 x 6 covariance matrix."""
    pairs = combinations_with_replacement(MEASURES, 2)
    moments = daily_df.agg(
        array(*map(avg, MEASURES)), array(*(covar_pop(*pair) for pair in pairs))
    ).first()
    means, upper_triangle = (
        np.array([value or 0.0 for value in values]) for values in moments
    )
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    covariance[np.triu_indices(len(MEASURES))] = upper_triangle
    stddevs = np.sqrt(covariance.diagonal())
    stddevs[stddevs <= _ROUNDING_TOLERANCE * np.abs(means)] = 0
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    weights = np.linalg.eigh(covariance * np.outer(scales, scales), UPLO="U")[1][:, -1]
    weights *= np.sign(weights[np.abs(weights) > _WEIGHT_TOLERANCE][0])
    return [
        Loading(*loading)
        for loading in zip(MEASURES, means.tolist(), stddevs.tolist(), weights.tolist())
    ]


def score_days(daily_df: DataFrame, loadings: Sequence[Loading]) -> DataFrame:
    """Compute the index for each area and day from the given loadings, skipping zero-variance measures."""
    terms = [
        (col(name) - mean) / stddev * weight
        for name, mean, stddev, weight in loadings
        if stddev > 0
    ]
    return daily_df.select(
        *PLACE_DAY_KEYS,
        (INDEX_MEAN + INDEX_SCALE * subtotal(lit(0.0), *terms)).alias("activity_index")
    )


def mobility_activity_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the six mobility measures into one daily index, and save the loadings for scoring new data."""
    run = Run(spark, input_dir, output_dir)
    daily_df = materialize(area_days(run.source("mobility_reports")).dropna())
    loadings = fit_loadings(daily_df)
    schema = "measure_name string, mean double, deviation double, weight double"
    run.table("activity_loadings", "models").replace(
        create_small_df(spark, loadings, schema)
    )
    return score_days(daily_df, loadings)
