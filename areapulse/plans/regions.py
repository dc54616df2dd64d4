"""Transformations shared by the quarterly regional tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from areapulse.functions.columns import any_of
from areapulse.operators.reshape import pivot_mean, union_by_name
from areapulse.operators.series import series_window
from areapulse.operators.skew import join_skew_aware
from areapulse.session import materialize

REGION_KEYS = ("economy_id", "region_name")
QUARTERS_PER_YEAR = 4

# Region name that the labour series use for the economy-wide total.
ALL_REGIONS = "Total All Regional Councils"


def code_starts_with(*prefixes: str) -> Column:
    """Return a predicate matching series codes with any of the prefixes. Supports predicate pushdown."""
    return any_of(col("series_reference").startswith(prefix) for prefix in prefixes)


def since_quarter(start_date: date) -> Column:
    return col("quarter") >= start_date


def region_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by quarter."""
    return series_window(REGION_KEYS, "quarter")


def compute_regional_means(
    series: DataFrame, region_col: str, label_col: str, labels: Mapping[str, str]
) -> DataFrame:
    """Pivot parsed series to one row per region and quarter, with the mean for each requested label."""
    regional_series = series.withColumn("region_name", col(region_col))
    return pivot_mean(
        regional_series, [*REGION_KEYS, "quarter"], label_col, "data_value", labels
    )


def map_regions_to_areas(regions: DataFrame, areas: DataFrame) -> DataFrame:
    """Replace the region keys with the dashboard's ``area_id``, dropping regions with no matching area."""
    area_lookup = areas.select(
        "area_id", "economy_id", col("area_name").alias("region_name")
    )
    return area_lookup.join(regions, list(REGION_KEYS)).drop(*REGION_KEYS)


def join_economy_totals(means: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Join economy-wide totals to each individual region as ``total_<measure>`` columns.

    Each region gets every quarter present in either its own rows or the totals. The result is partitioned by region.
    """
    means = materialize(means)
    is_total = col("region_name") == ALL_REGIONS
    total_aliases = {name: f"total_{name}" for name in measures}
    regional_means = means.filter(~is_total)
    totals = (
        means.filter(is_total).drop("region_name").withColumnsRenamed(total_aliases)
    )
    replicated_totals = join_skew_aware(
        regional_means.select(*REGION_KEYS).distinct(),
        totals,
        ["economy_id"],
        "region_name",
    )
    return (
        union_by_name([regional_means, replicated_totals])
        .repartition(*REGION_KEYS)
        .groupBy(*REGION_KEYS, "quarter")
        .agg(
            *(F.max(name).alias(name) for name in (*measures, *total_aliases.values()))
        )
    )
