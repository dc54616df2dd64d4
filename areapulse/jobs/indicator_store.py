"""Build the indicator store: a long-format table of series, period and value across all sources."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from areapulse.operators.reshape import union_by_name
from areapulse.run import Run
from areapulse.session import run_concurrently
from areapulse.sources.mobility import MEASURES, PLACE_DAY_KEYS, filter_area_reports
from areapulse.sources.observations import get_current_values
from areapulse.sources.releases import parse_series_columns

COLUMNS = (
    "source_name",
    "economy_id",
    "series_code",
    "place",
    "label1",
    "label2",
    "measure_name",
    "period_date",
    "mean_value",
    "entry_count",
)


def quarterly_entries(series: DataFrame, place: str) -> DataFrame:
    """Aggregate stored quarterly series into indicator rows. ``place`` names the region column."""
    return (
        parse_series_columns(series)
        .dropna(subset=["quarter", "data_value"])
        .groupBy("economy_id", "series_reference", place, "quarter")
        .agg(avg("data_value"), count("*"))
        .toDF(
            "economy_id",
            "series_code",
            "place",
            "period_date",
            "mean_value",
            "entry_count",
        )
    )


def feed_entries(observations: DataFrame) -> DataFrame:
    """Map the feed to indicator rows. Each series has one current value per day, so no aggregation is needed."""
    renames = {
        "resource_id": "series_code",
        "geo": "place",
        "obs_date": "period_date",
        "obs_value": "mean_value",
    }
    return (
        get_current_values(observations)
        .withColumnsRenamed(renames)
        .withColumn("entry_count", lit(1).cast("bigint"))
    )


def mobility_entries(reports: DataFrame) -> DataFrame:
    """Build mobility indicator rows. Measures are aggregated in wide format and unpivoted after the shuffle."""
    measure_aggs = [
        struct(lit(name), avg(name).alias("mean"), count(name).alias("count"))
        for name in MEASURES
    ]
    return (
        filter_area_reports(reports)
        .groupBy(*PLACE_DAY_KEYS)
        .agg(array(*measure_aggs).alias("entries"))
        .select(*PLACE_DAY_KEYS, inline("entries"))
        .toDF(
            "economy_id",
            "place",
            "period_date",
            "series_code",
            "mean_value",
            "entry_count",
        )
        .filter(col("entry_count") > 0)
    )


SOURCES = {
    "feed": ("observations", feed_entries),
    "mobility": ("mobility_reports", mobility_entries),
    "labour": ("labour_series", partial(quarterly_entries, place="regional_council")),
    "consents": ("consent_series", partial(quarterly_entries, place="series_title_1")),
}


def rebuild_source(run: Run, source_name: str) -> None:
    """Overwrite one source's partition of the indicator store."""
    table_name, build_entries = SOURCES[source_name]
    entries = build_entries(run.source(table_name)).withColumn(
        "source_name", lit(source_name)
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in COLUMNS
        if name not in entries.columns
    }
    run.table(f"indicators/{source_name}").replace(
        entries.withColumns(missing_columns).select(*COLUMNS)
    )


def indicator_store_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = tuple(SOURCES),
) -> DataFrame:
    """Rebuild only the partitions for the given sources and return the full indicator store."""
    run = Run(spark, input_dir, output_dir)
    run_concurrently(spark, *(partial(rebuild_source, run, name) for name in sources))
    partitions = (run.table(f"indicators/{name}") for name in SOURCES)
    return union_by_name(
        [partition.read() for partition in partitions if partition.exists()]
    )
