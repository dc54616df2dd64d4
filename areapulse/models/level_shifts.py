"""Change point detection in each area's retail mobility using optimal partitioning.

Uses PELT (Killick, Fearnhead and Eckley, 2012), which is exact and runs in linear time when the number of change
points grows in proportion to the series length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    explode_outer,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)

from areapulse.session import get_full_parallelism
from areapulse.sources.mobility import PLACE_KEYS, area_days, read_reports

SEGMENT_PENALTY = 1000.0
TIE_TOLERANCE = 1e-6


def find_optimal_breakpoints(values: np.ndarray, penalty: float) -> list[int]:
    """Return the breakpoints that minimise within-segment squared error plus a per-segment penalty.

    The result includes 0 and ``len(values)``. Ties are broken by the earliest start of the last segment,
    then of each preceding segment in turn.
    """
    centred = values - np.median(values)
    cumsum, cumsum_sq = (
        np.concatenate([[0.0], np.cumsum(terms)]) for terms in (centred, centred**2)
    )
    min_costs = np.zeros(len(values) + 1)

    def compute_costs(starts: np.ndarray, end: int) -> np.ndarray:
        squared_error = (
            cumsum_sq[end]
            - cumsum_sq[starts]
            - (cumsum[end] - cumsum[starts]) ** 2 / (end - starts)
        )
        return min_costs[starts] + squared_error + penalty

    candidates = np.array([0])
    for end in range(1, len(values) + 1):
        costs = compute_costs(candidates, end)
        min_costs[end] = costs.min()
        candidates = np.append(candidates[costs <= min_costs[end] + penalty], end)

    breakpoints = [len(values)]
    remaining_tolerance = TIE_TOLERANCE
    while end := breakpoints[-1]:
        costs = compute_costs(np.arange(end), end)
        excess_costs = costs - costs.min()
        breakpoints.append(int(np.argmax(excess_costs <= remaining_tolerance)))
        remaining_tolerance -= excess_costs[breakpoints[-1]]
    return breakpoints[::-1]


def detect_level_segments(
    daily_df: DataFrame, measure: str, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Split each place's non-null measure values into constant-mean segments. Expects one row per place and day."""

    @pandas_udf("array<int>")
    def find_breakpoints_udf(series: pd.Series) -> pd.Series:
        return series.map(lambda values: find_optimal_breakpoints(values, penalty))

    segments = transform(
        F.slice("cuts", 2, size("cuts")),
        lambda end, index: F.slice(
            "days", col("cuts")[index] + 1, end - col("cuts")[index]
        ),
    )
    segment_sum = aggregate(
        f"stretch.{measure}", lit(0.0), lambda acc, value: acc + value
    )
    return (
        daily_df.dropna(subset=[measure])
        .repartition(get_full_parallelism(daily_df.sparkSession), *PLACE_KEYS)
        .groupBy(*PLACE_KEYS)
        .agg(sort_array(collect_list(struct("report_date", measure))).alias("days"))
        .withColumn("cuts", find_breakpoints_udf(f"days.{measure}"))
        .select(*PLACE_KEYS, explode_outer(segments).alias("stretch"))
        .select(
            *PLACE_KEYS,
            array_min("stretch.report_date").alias("start_date"),
            array_max("stretch.report_date").alias("end_date"),
            size("stretch").alias("day_count"),
            (segment_sum / size("stretch")).alias("mean_level"),
        )
    )


def mobility_level_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment each area's retail mobility at level shifts to identify when restrictions began and eased."""
    return detect_level_segments(
        area_days(read_reports(spark, input_dir)), "retail_and_recreation"
    )
