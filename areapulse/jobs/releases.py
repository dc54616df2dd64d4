"""Publish tables directly from raw downloads, bypassing the stored series."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from areapulse.operators.reshape import latest
from areapulse.operators.skew import join_skew_aware
from areapulse.plans import consents, labour, trade
from areapulse.plans.regions import REGION_KEYS, code_starts_with
from areapulse.run import Run
from areapulse.session import run_concurrently, stage
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.downloads import FILE_VERSION_ORDER
from areapulse.sources.feed_pages import ValidatedPulls, current_records
from areapulse.sources.links import get_linked_file_ids
from areapulse.sources.releases import (
    CONSENTS_RELEASE,
    INVALID_PERIOD,
    LABOUR_RELEASE,
    ReleaseSpec,
    unpack_release,
)


def load_linked_records(
    run: Run, release: ReleaseSpec, predicate: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return a release's valid records from all archives, and the file IDs linked from each economy's landing pages.

    Errors in linked archives are reported or quarantined. Records that do not match ``predicate`` have their payload
    columns set to null, so they still represent their file but take up almost no space.
    """
    archives = run.source("release_archives")
    metadata_columns = ["economy_id", *FILE_VERSION_ORDER]
    records = unpack_release(archives, release)
    if predicate is not None:
        keep_payload = predicate | col("problem").isNotNull()
        payload_columns = records.drop(*metadata_columns).columns
        records = records.withColumns(
            {name: when(keep_payload, col(name)) for name in payload_columns}
        )
    linked_file_ids = get_linked_file_ids(
        archives, run.source("landing_pages"), "economy_id"
    )
    records, linked_file_ids = run_concurrently(
        run.spark, partial(stage, records), partial(stage, linked_file_ids)
    )

    errors = records.filter(col("problem").isNotNull()).join(
        linked_file_ids, "file_id", "left_semi"
    )
    invalid_archives = errors.filter(col("problem") != INVALID_PERIOD).select(
        "file_id", "economy_id", "problem"
    )
    run_concurrently(
        run.spark,
        lambda: run.report(f"{release.name}_archives", invalid_archives),
        lambda: run.quarantine(
            f"{release.name}_release", errors.filter(col("problem") == INVALID_PERIOD)
        ),
    )
    return records.filter(col("problem").isNull()), linked_file_ids


def publish_release(
    run: Run,
    release: ReleaseSpec,
    predicate: Column,
    transform: Callable[[DataFrame], DataFrame],
    sheets: Sequence[Sheet],
) -> DataFrame:
    """Publish regional sheets from each economy's latest archive that is linked from its landing pages and has records.

    Returns the sheets as one wide DataFrame, with the ``file_id`` of the source archive.
    """
    records, linked_file_ids = load_linked_records(run, release, predicate)
    archive_counts = records.groupBy("economy_id", *FILE_VERSION_ORDER).agg(
        count("record_no").alias("count")
    )
    latest_archives = stage(
        latest(
            archive_counts.join(linked_file_ids, "file_id", "left_semi"),
            ["economy_id"],
            FILE_VERSION_ORDER,
        )
    )
    series = join_skew_aware(
        records.filter(predicate),
        latest_archives.select("file_id"),
        ["file_id"],
        "record_no",
        group_sizes=latest_archives,
    )
    published = run.publish_all(transform(series), *sheets)
    value_columns = [
        name for sheet in sheets for name in sheet.headings if name != "quarter_label"
    ]
    with_lineage = join_skew_aware(
        published,
        latest_archives,
        ["economy_id"],
        "region_name",
        group_sizes=latest_archives,
    )
    return with_lineage.select(*REGION_KEYS, "quarter_label", "file_id", *value_columns)


def labour_release_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each economy's labour archive from its landing page, unpack it and publish the labour force tables."""
    run = Run(spark, input_dir, output_dir)
    return publish_release(
        run,
        LABOUR_RELEASE,
        code_starts_with(*labour.CODES),
        labour.labour_force,
        labour.SHEETS,
    )


def consents_release_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each economy's consent archive from its landing page, unpack it and publish the construction tables."""
    run = Run(spark, input_dir, output_dir)
    return publish_release(
        run,
        CONSENTS_RELEASE,
        consents.is_count(),
        consents.annual_consents,
        consents.SHEETS,
    )


def trade_pages_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four trade tables from the raw pages of complete feed pulls, and report the incomplete pulls."""
    run = Run(spark, input_dir, output_dir)
    pulls = ValidatedPulls(run.source("feed_pages"))
    annual_trade = trade.compute_annual_trade(
        current_records(pulls.records()), run.source("areas")
    )
    published, _ = run_concurrently(
        spark,
        lambda: run.publish_all(annual_trade, *trade.SHEETS),
        lambda: run.report("incomplete_pulls", pulls.incomplete()),
    )
    return published
