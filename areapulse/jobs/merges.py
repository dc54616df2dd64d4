"""Merge late-arriving, revised and duplicate data into stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when, year

from areapulse.functions.dates import quarter_label
from areapulse.jobs.batches import FetchBatches
from areapulse.operators.reshape import latest, union_by_name
from areapulse.plans.mobility import TREND, compute_rolling_means
from areapulse.run import Run
from areapulse.session import run_concurrently, stage
from areapulse.sinks.tables import MergedTable, Transform
from areapulse.sources.downloads import FILE_VERSION_ORDER
from areapulse.sources.feed_pages import ValidatedPulls, current_records
from areapulse.sources.mobility import (
    PLACE_DAY_KEYS,
    area_days,
    parse_reports,
    with_area_id,
)
from areapulse.sources.observations import SERIES_DAY_KEYS, current, latest_of_batches
from areapulse.sources.releases import (
    CODED_SERIES_KEYS,
    CONSENTS_RELEASE,
    LABOUR_RELEASE,
    SERIES_QUARTER_KEYS,
    ReleaseSpec,
    compute_quarterly_means,
    parse_series_columns,
    unpack_release,
)

# A released mean within this absolute tolerance of the stored mean does not count as a revision.
REVISION_TOLERANCE = 1e-6


def get_current_table(run: Run) -> MergedTable:
    """Return the current observations table. It keeps the latest delivery, so batches may overlap or be out of order."""
    return MergedTable(run.table("current_observations"), latest_of_batches)


def feed_current_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current value of every observation, in one batch per fetch year."""
    run = Run(spark, input_dir, output_dir)
    table = get_current_table(run)
    batches = FetchBatches(run.source("observations"), year("fetched_at"))

    def merge_batches() -> None:
        for batch, step in batches:
            table.merge(batch, step)

    run_concurrently(
        spark, merge_batches, lambda: run.quarantine("observations", batches.undated())
    )
    return table.read()


def accumulate_downloads(
    run: Run, name: str, downloaded: DataFrame, deduplicate: Transform
) -> DataFrame:
    """Merge this run's downloaded rows with those of all earlier runs and return the deduplicated result."""
    table = MergedTable(run.table(name, "downloads"), deduplicate)
    table.merge(deduplicate(downloaded), run.step)
    return table.read()


def make_deduplicator(keys: Sequence[str]) -> Transform:
    """Return a transform that deduplicates on ``keys``, keeping the row from the latest file."""
    return partial(latest, keys=keys, order=FILE_VERSION_ORDER)


def merge_pulled(stored: DataFrame, pulled: DataFrame) -> DataFrame:
    """Upsert pulled values into stored ones. Both have one ``obs_value`` and ``fetched_at`` per series and date.

    The result has the same grain and adds ``old_value`` and ``change_kind``: ``kept`` (not pulled), ``inserted``,
    ``stale`` (pulled no later than the stored value), ``unchanged`` or ``updated``.
    """

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        value = col("obs_value").alias(f"{prefix}_value")
        time = col("fetched_at").alias(f"{prefix}_time")
        return df.select(*SERIES_DAY_KEYS, value, time)

    paired = (
        union_by_name(
            [select_with_prefix(stored, "old"), select_with_prefix(pulled, "new")]
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old_value", "old_time", "new_value", "new_time")
            )
        )
    )
    change_kind = (
        when(col("new_time").isNull(), "kept")
        .when(col("old_time").isNull(), "inserted")
        .when(col("new_time") <= col("old_time"), "stale")
        .when(col("new_value").eqNullSafe(col("old_value")), "unchanged")
        .otherwise("updated")
    )
    use_stored_value = col("change_kind").isin("kept", "stale")
    return paired.withColumn("change_kind", change_kind).select(
        *SERIES_DAY_KEYS,
        "change_kind",
        "old_value",
        when(use_stored_value, col("old_value"))
        .otherwise(col("new_value"))
        .alias("obs_value"),
        greatest("old_time", "new_time").alias("fetched_at"),
    )


def feed_pages_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge complete feed pulls into the stored observations and return the merge outcome of each pulled record."""
    run = Run(spark, input_dir, output_dir)
    pulled = accumulate_downloads(
        run,
        "pulled_records",
        ValidatedPulls(run.source("feed_pages")).records(),
        current_records,
    )
    merged = (
        run.table("merged_observations")
        .replace(merge_pulled(current(run.source("observations")), pulled))
        .read()
    )
    changes = merged.filter(col("change_kind") != "kept")
    return changes.withColumnRenamed("obs_value", "merged_value").drop("fetched_at")


def merge_releases(stored: DataFrame, released: DataFrame) -> DataFrame:
    """Upsert released values (one ``mean_value`` and ``file_id`` per series and quarter) into typed stored series."""
    stored_means = compute_quarterly_means(
        stored.dropna(subset=["data_value"])
    ).withColumnRenamed("mean_value", "old_value")
    change_kind = (
        when(col("old_value").isNull(), "inserted")
        .when(col("mean_value").isNull(), "kept")
        .when(
            F.abs(col("mean_value") - col("old_value")) > REVISION_TOLERANCE, "revised"
        )
        .otherwise("unchanged")
    )
    return stored_means.join(released, list(SERIES_QUARTER_KEYS), "full").select(
        *CODED_SERIES_KEYS,
        quarter_label("quarter").alias("quarter_label"),
        "old_value",
        coalesce("mean_value", "old_value").alias("merged_value"),
        "file_id",
        change_kind.alias("change_kind"),
    )


def _store_merged_series(run: Run, source: str, release: ReleaseSpec) -> DataFrame:
    records = unpack_release(run.source("release_archives"), release).dropna(
        subset=["data_value"]
    )
    means = compute_quarterly_means(records, *FILE_VERSION_ORDER)
    released = accumulate_downloads(
        run, f"{release.name}_means", means, make_deduplicator(SERIES_QUARTER_KEYS)
    )
    return (
        run.table(f"merged_{source}")
        .replace(merge_releases(parse_series_columns(run.source(source)), released))
        .read()
    )


def labour_release_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge downloaded labour releases into the stored series, inserting new quarters and flagging revised ones."""
    return _store_merged_series(
        Run(spark, input_dir, output_dir), "labour_series", LABOUR_RELEASE
    )


def consents_release_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge downloaded consent releases into the stored series, inserting new quarters and flagging revised ones."""
    return _store_merged_series(
        Run(spark, input_dir, output_dir), "consent_series", CONSENTS_RELEASE
    )


def load_downloaded_reports(run: Run) -> DataFrame:
    """Return the records with a valid date from the run's mobility files, and quarantine the rest."""
    records = stage(parse_reports(run.source("csv_downloads"), "fetched_at"))
    run.quarantine("mobility_downloads", records.filter(col("problem").isNotNull()))
    return records.filter(col("problem").isNull())


def mobility_csv_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily rows from downloaded mobility files into the stored data, and publish the resulting trend.

    Each place and date uses the latest file that contains it. Unmatched stored rows are kept with a null ``file_id``.
    """
    run = Run(spark, input_dir, output_dir)
    deduplicate = make_deduplicator(PLACE_DAY_KEYS)
    downloaded = accumulate_downloads(
        run,
        "mobility_days",
        area_days(load_downloaded_reports(run), also_by=FILE_VERSION_ORDER),
        deduplicate,
    )
    merged = deduplicate(
        union_by_name([area_days(run.source("mobility_reports")), downloaded])
    ).drop("fetched_at")
    daily_mobility = run.table("merged_mobility_days").replace(merged).read()
    run.publish(
        with_area_id(compute_rolling_means(daily_mobility), run.source("areas")), TREND
    )
    return daily_mobility
