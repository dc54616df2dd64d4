"""Refresh all dashboard tables by merging downloads into the stored sources and publishing from the result.

Deduplicated download rows are persisted across runs, so merges are idempotent and order-independent.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from areapulse.functions.columns import all_of
from areapulse.functions.dates import parse_year_month
from areapulse.jobs.dashboards import (
    DAILY,
    WEEKLY,
    Dashboard,
    build_daily_dashboard,
    build_feed_filter,
    publish_dashboard,
    read_published_cells,
    read_published_rows,
    unpivot_sheet,
)
from areapulse.jobs.merges import (
    accumulate_downloads,
    load_downloaded_reports,
    make_deduplicator,
)
from areapulse.jobs.releases import load_linked_records
from areapulse.operators.incremental import within_batch_bounds
from areapulse.operators.reshape import union_by_name
from areapulse.operators.skew import by_series
from areapulse.plans import key_charts, overlays, patronage, spending
from areapulse.run import Run
from areapulse.session import run_concurrently
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.downloads import FILE_VERSION_ORDER
from areapulse.sources.feed_pages import ValidatedPulls, current_records
from areapulse.sources.mobility import (
    PLACE_DAY_KEYS,
    filter_area_reports,
    is_about_area,
)
from areapulse.sources.observations import (
    EXTRACTS,
    SERIES_KEYS,
    drop_superseded_deliveries,
    undated,
)
from areapulse.sources.releases import (
    CONSENTS_RELEASE,
    LABOUR_RELEASE,
    SERIES_QUARTER_KEYS,
    ReleaseSpec,
)

# A value counts as revised only if it changes by more than this tolerance times max(1, abs(old value)).
CHANGE_TOLERANCE = 1e-9


def merge_archives(
    run: Run, stored: DataFrame, source: str, release: ReleaseSpec
) -> DataFrame:
    """Overwrite each series and quarter with its numeric rows from the latest linked archive that contains any."""
    records, linked_file_ids = load_linked_records(run, release)
    released = records.dropna(subset=["series_reference", "data_value"]).join(
        linked_file_ids, "file_id", "left_semi"
    )
    released = released.withColumn("data_value", col("data_value").cast("string"))
    stored_with_keys = stored.withColumn(
        "quarter", trunc(parse_year_month("period_text"), "quarter")
    )
    return _store_refreshed_source(
        run,
        source,
        _replace_from_files(
            run, source, stored_with_keys, released, SERIES_QUARTER_KEYS
        ).drop("quarter"),
    )


def merge_report_files(run: Run, stored: DataFrame) -> DataFrame:
    """Overwrite each area and date with its rows from the latest mobility file that contains any."""
    stored_with_keys, downloaded = (
        df.withColumn("is_area", is_about_area())
        for df in (stored, load_downloaded_reports(run))
    )
    merged = _replace_from_files(
        run,
        "mobility_reports",
        stored_with_keys,
        filter_area_reports(downloaded),
        [*PLACE_DAY_KEYS, "is_area"],
    )
    return _store_refreshed_source(run, "mobility_reports", merged.drop("is_area"))


def merge_pulls(run: Run, stored: DataFrame) -> DataFrame:
    """Append the records of complete pulls to the feed as new deliveries, and drop superseded deliveries.

    Ties on ``fetched_at`` prefer the stored delivery, then the later page and record. To enforce this order, pulled
    records get synthetic IDs that count down from just below the minimum 64-bit integer.
    """
    pulls = ValidatedPulls(run.source("feed_pages"))
    records = pulls.records()
    pulled, *_ = run_concurrently(
        run.spark,
        lambda: accumulate_downloads(
            run,
            "observations",
            records,
            partial(by_series, series=SERIES_KEYS, transform=current_records),
        ),
        lambda: run.report("incomplete_pulls", pulls.incomplete()),
        lambda: run.quarantine(
            "pulled_records", undated(records.filter(col("obs_date").isNull()))
        ),
    )
    tiebreak_window = Window.partitionBy(
        "economy_id", "obs_date", "fetched_at"
    ).orderBy(desc("page_id"), desc("record_no"))
    obs_id = (
        lit(-(2**63)).cast("decimal(19, 0)") - row_number().over(tiebreak_window)
    ).alias("obs_id")
    period_text = col("obs_date").cast("string").alias("period_text")
    deliveries = pulled.select(
        obs_id, *SERIES_KEYS, period_text, "obs_value", "fetched_at"
    )
    return _store_refreshed_source(
        run,
        "observations",
        drop_superseded_deliveries(stored.unionByName(deliveries)).drop("obs_date"),
    )


def _replace_from_files(
    run: Run, source: str, stored: DataFrame, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each key's stored rows with all of its records from the latest file across all runs.

    The first two ``keys`` identify the series and the third is the period. Stored rows outside the downloaded period
    range cannot match, so they bypass the join and are not shuffled.
    """
    value_columns = [
        name for name in stored.columns if name in records.columns and name not in keys
    ]
    rows_agg = collect_list(struct(*value_columns)).alias("rows")
    versions = by_series(
        records,
        keys[:2],
        lambda df: df.groupBy(*keys, *FILE_VERSION_ORDER).agg(rows_agg),
    )
    latest_versions = accumulate_downloads(
        run, source, versions, make_deduplicator(keys)
    )
    has_key = all_of(col(name).isNotNull() for name in keys)
    is_candidate = coalesce(
        has_key & within_batch_bounds(latest_versions, keys[2]), lit(False)
    )
    unmatched = stored.filter(is_candidate).join(
        latest_versions, list(keys), "left_anti"
    )
    return union_by_name(
        [
            stored.filter(~is_candidate),
            unmatched,
            latest_versions.select(*keys, inline("rows")),
        ]
    )


def _store_refreshed_source(run: Run, source: str, merged: DataFrame) -> DataFrame:
    return run.table(f"refreshed_{source}").replace(merged, run.step).read()


# The merge function and download tables for each stored source.
_MERGES = {
    "labour_series": partial(
        merge_archives, source="labour_series", release=LABOUR_RELEASE
    ),
    "consent_series": partial(
        merge_archives, source="consent_series", release=CONSENTS_RELEASE
    ),
    "observations": merge_pulls,
    "mobility_reports": merge_report_files,
}
_DOWNLOADS = {
    "labour_series": ["landing_pages", "release_archives"],
    "consent_series": ["landing_pages", "release_archives"],
    "observations": ["feed_pages"],
    "mobility_reports": ["csv_downloads"],
}


def with_downloads(dashboard: Dashboard) -> Dashboard:
    """Return a copy of the dashboard that merges downloads into its sources before publishing."""
    merges = {name: _MERGES[name] for name in dashboard.sources if name in _MERGES}
    sources = sorted(
        {*dashboard.sources, *(table for name in merges for table in _DOWNLOADS[name])}
    )
    return replace(
        dashboard, name=f"{dashboard.name}_refresh", sources=sources, merges=merges
    )


# Compare only the weekly and daily sections that read a stored source, since a merge cannot affect the others.
_FILE_SOURCED_SHEETS = (
    key_charts.UNEMPLOYMENT,
    key_charts.CONFIDENCE_RECENT,
    patronage.PATRONAGE,
    spending.SPENDING,
)
_COMPARISON_DASHBOARD = Dashboard(
    name="compared",
    sources=[*_MERGES, "areas"],
    sections=[
        section
        for section in (*WEEKLY.sections, *DAILY.sections)
        if section.sheets[0] not in _FILE_SOURCED_SHEETS
    ],
    screens={
        **WEEKLY.screens,
        **DAILY.screens,
        "observations": build_feed_filter(*EXTRACTS),
    },
)


def weekly_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge linked releases and complete pulls, publish the 16 weekly tables, and return their cells."""
    run = publish_dashboard(
        with_downloads(WEEKLY), spark, input_dir, output_dir, run_id
    )
    return read_published_cells(run, WEEKLY.sheets).drop("geo", "label2")


def daily_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    year: int = overlays.CURRENT_YEAR,
) -> DataFrame:
    """Merge complete pulls and mobility files, publish the seven daily tables, and return their cells."""
    run = publish_dashboard(
        with_downloads(build_daily_dashboard(year)),
        spark,
        input_dir,
        output_dir,
        run_id,
    )
    return read_published_cells(run, DAILY.sheets).drop("region_name")


def diff_cells(sheet: Sheet, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cells that were ``added``, ``withdrawn`` or ``revised`` between two versions of a sheet.

    Label matching is null-safe. Both versions are repartitioned by the sheet keys as wide rows, before being unpivoted.
    """
    value_columns = ("old_value", "new_value")
    old_value, new_value = map(col, value_columns)
    change_kind = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "withdrawn")
        .when(
            F.abs(new_value - old_value)
            > CHANGE_TOLERANCE * greatest(lit(1.0), F.abs(old_value)),
            "revised",
        )
    )
    combined = union_by_name([old_df, new_df], ordinal="edition").repartition(
        *sheet.keys
    )
    non_null_cells = unpivot_sheet(sheet, combined, "edition").dropna(
        subset="cell_value"
    )
    cell_keys = non_null_cells.drop("cell_value", "edition").columns
    values = (
        when(col("edition") == index, col("cell_value"))
        for index in range(len(value_columns))
    )
    paired = non_null_cells.groupBy(*cell_keys).agg(
        *(F.max(value).alias(name) for name, value in zip(value_columns, values))
    )
    return paired.select(
        *cell_keys, change_kind.alias("change_kind"), *value_columns
    ).dropna(subset="change_kind")


def dashboard_change_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every chart value that the downloads would add, revise or withdraw, for review before a refresh.

    Both dashboard versions are built in the shared directory. The new version includes the downloads that earlier
    refreshes merged into the output directory. Only the report is written to the output directory.
    """
    run = Run(spark, input_dir, output_dir)
    dry_run = Run(spark, input_dir)
    for source in _MERGES:
        if run.table(source, "downloads").exists():
            dry_run.table(source, "downloads").replace(
                run.table(source, "downloads").read()
            )
    versions = run_concurrently(
        spark,
        partial(publish_dashboard, _COMPARISON_DASHBOARD, spark, input_dir),
        partial(
            publish_dashboard,
            with_downloads(_COMPARISON_DASHBOARD),
            spark,
            input_dir,
            dry_run.output_dir,
        ),
    )
    changes = [
        diff_cells(
            sheet, *(read_published_rows(version, sheet) for version in versions)
        )
        for sheet in _COMPARISON_DASHBOARD.sheets
    ]
    return (
        run.table("dashboard_changes", "reports").replace(union_by_name(changes)).read()
    )
