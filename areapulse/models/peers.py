"""Find peer areas for comparison charts by nearest-neighbour search on mobility profiles across all economies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    flatten,
    quarter,
    size,
    sort_array,
    struct,
)

from areapulse.operators.neighbours import find_nearest_neighbours
from areapulse.plans.regions import QUARTERS_PER_YEAR
from areapulse.sources.mobility import (
    MEASURES,
    PLACE_KEYS,
    filter_area_reports,
    read_reports,
    with_area_id,
)
from areapulse.sources.tables import read_table

PROFILE_YEAR = 2021
NUM_PEERS = 5


def build_quarterly_profiles(
    reports_df: DataFrame, areas: DataFrame, year: int = PROFILE_YEAR
) -> DataFrame:
    """Build a feature ``vector`` of each measure's quarterly means for the year, dropping areas with missing means."""
    profiles_df = (
        filter_area_reports(reports_df)
        .filter(col("report_date").between(date(year, 1, 1), date(year, 12, 31)))
        .groupBy(*PLACE_KEYS, quarter("report_date").alias("quarter"))
        .agg(array_compact(array(*map(avg, MEASURES))).alias("means"))
        .groupBy(*PLACE_KEYS)
        .agg(
            flatten(
                sort_array(collect_list(struct("quarter", "means")))["means"]
            ).alias("vector")
        )
        .filter(size("vector") == QUARTERS_PER_YEAR * len(MEASURES))
    )
    return with_area_id(profiles_df, areas)


def approx_peer_areas(
    spark: SparkSession, input_dir: str, num_peers: int = NUM_PEERS
) -> DataFrame:
    """Find each area's ``num_peers`` approximate nearest neighbours by 2021 mobility, across all economies."""
    profiles_df = build_quarterly_profiles(
        read_reports(spark, input_dir), read_table(spark, input_dir, "areas")
    )
    neighbours_df = find_nearest_neighbours(
        profiles_df.withColumnRenamed("area_id", "id"), num_peers
    )
    return neighbours_df.select("id", "rank", "neighbour_id", "distance").toDF(
        "area_id", "peer_rank", "peer_id", "distance"
    )
