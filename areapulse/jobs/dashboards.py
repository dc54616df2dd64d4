"""Resumable weekly and daily jobs that publish all dashboard tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from areapulse.files import fingerprint
from areapulse.functions.columns import evaluate_once, named
from areapulse.functions.dates import parse_day, parse_year_month
from areapulse.operators.reshape import union_by_name
from areapulse.plans import (
    benefits,
    consents,
    employment,
    key_charts,
    labour,
    mobility,
    overlays,
    patronage,
    spending,
    trade,
    youth,
)
from areapulse.plans.regions import code_starts_with
from areapulse.run import Run
from areapulse.session import run_concurrently, create_small_df, stage
from areapulse.sinks.tables import IdempotentStep
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.mobility import INVALID_DATE, is_about_area
from areapulse.sources.observations import INVALID_DAY, has_labels_of
from areapulse.sources.releases import INVALID_PERIOD
from areapulse.sources.spending import find_empty_files
from areapulse.sources.tables import check_schema, table_path

log = logging.getLogger(__name__)

PLACE_LABELS = ("region_name", "geo", "label2")


@dataclass(frozen=True)
class Section:
    """A group of sheets that are computed together, and the function that publishes them.

    A section is considered complete once its sheets are published, so the function must write any reports first.
    """

    sheets: Sequence[Sheet]
    publish: Callable[[Run], object]


@dataclass(frozen=True)
class SourceFilter:
    """A single-pass filter on a large source that keeps the rows sections need and quarantines all invalid rows."""

    is_wanted: Callable[[], Column]
    is_unusable: Callable[[], Column]
    problem: str

    def apply(
        self, run: Run, source_name: str, source: DataFrame, copy: bool = True
    ) -> DataFrame:
        """Quarantine invalid rows and return the valid rows that match the filter.

        Pass ``copy=False`` for a table that this run has just written, to skip staging and read it in place.
        """
        flagged_df = source.withColumn(
            "problem", evaluate_once(when(self.is_unusable(), self.problem))
        )
        filtered_df = flagged_df.filter(self.is_wanted() | col("problem").isNotNull())
        if copy:
            filtered_df = stage(filtered_df)
        run.quarantine(source_name, filtered_df.filter(col("problem").isNotNull()))
        return filtered_df.filter(col("problem").isNull()).drop("problem")


@dataclass(frozen=True)
class Dashboard:
    """The sources that a run reads and the sections that it publishes.

    Each source is preprocessed by its function in ``merges``, if any, and then by its filter in ``screens``.
    """

    name: str
    sources: Sequence[str]
    sections: Sequence[Section]
    screens: Mapping[str, SourceFilter]
    merges: Mapping[str, Callable[[Run, DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    @property
    def sheets(self) -> list[Sheet]:
        return [sheet for section in self.sections for sheet in section.sheets]


def _key_charts_section(*sheets: Sheet) -> Section:
    return Section(sheets, partial(key_charts.publish, sheets=sheets))


def _publish_spending(run: Run) -> None:
    run.quarantine("csv_downloads", find_empty_files(run.source("csv_downloads")))
    spending.publish(run)


def _build_series_filter(predicate: Callable[[], Column]) -> SourceFilter:
    return SourceFilter(
        predicate, lambda: parse_year_month("period_text").isNull(), INVALID_PERIOD
    )


def build_feed_filter(*extracts: str) -> SourceFilter:
    """Build a source filter that keeps the deliveries for the given extracts."""
    return SourceFilter(
        partial(has_labels_of, *extracts),
        lambda: parse_day("period_text").isNull(),
        INVALID_DAY,
    )


REPORTS_FILTER = SourceFilter(
    is_about_area, lambda: col("report_date").isNull(), INVALID_DATE
)
_LABOUR_CODES = (
    *labour.CODES,
    employment.EMPLOYED_CODE,
    employment.UNEMPLOYED_CODE,
    youth.CODE_PREFIX,
)

WEEKLY = Dashboard(
    name="weekly",
    sources=[
        "labour_series",
        "consent_series",
        "observations",
        "workbook_files",
        "areas",
    ],
    sections=[
        Section(trade.SHEETS, trade.publish),
        _key_charts_section(key_charts.UNEMPLOYMENT, key_charts.CONFIDENCE_HISTORY),
        Section(employment.SHEETS, employment.publish),
        Section(labour.SHEETS, labour.publish),
        Section(youth.SHEETS, youth.publish),
        Section(benefits.SHEETS, benefits.publish),
        Section(consents.SHEETS, consents.publish),
    ],
    screens={
        "labour_series": _build_series_filter(
            partial(code_starts_with, *_LABOUR_CODES)
        ),
        "consent_series": _build_series_filter(consents.is_count),
        "observations": build_feed_filter("exports", "imports", "jobseekers", "relief"),
    },
)


def build_daily_dashboard(year: int = overlays.CURRENT_YEAR) -> Dashboard:
    """Build the daily dashboard definition, with overlays for the given year."""
    downloads = ["workbook_files", "landing_pages", "csv_downloads"]
    return Dashboard(
        name=f"daily_{year}",
        sources=[
            "mobility_reports",
            "observations",
            "published_patronage",
            "areas",
            *downloads,
        ],
        sections=[
            Section(patronage.SHEETS, partial(patronage.publish, year=year)),
            _key_charts_section(key_charts.CONFIDENCE_RECENT),
            Section(spending.SHEETS, _publish_spending),
            Section(
                overlays.TRAFFIC_SHEETS, partial(overlays.publish_traffic, year=year)
            ),
            Section([overlays.ARRIVALS], partial(overlays.publish_arrivals, year=year)),
            Section(mobility.SHEETS, mobility.publish),
        ],
        screens={
            "observations": build_feed_filter(
                "light_traffic", "heavy_traffic", "arrivals"
            ),
            "mobility_reports": REPORTS_FILTER,
        },
    )


DAILY = build_daily_dashboard()


def run_dashboard(
    dashboard: Dashboard,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish a dashboard and return the control totals for its sheets."""
    return compute_control_totals(
        publish_dashboard(dashboard, spark, input_dir, output_dir, run_id),
        dashboard.sheets,
    )


def publish_dashboard(
    dashboard: Dashboard,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> Run:
    """Validate the source schemas and publish all sections concurrently.

    Each sheet records the ``run_id`` that wrote it, so a rerun with the same id skips completed work. Without an id,
    the previous run is resumed only if it did not finish and no source file has changed since.
    A failing section does not block the others; its error is raised once they have finished.
    """
    paths = [table_path(input_dir, name) for name in dashboard.sources]
    schema_checks = (
        partial(check_schema, spark, input_dir, name) for name in dashboard.sources
    )
    *_, source_fingerprint = run_concurrently(
        spark, *schema_checks, partial(fingerprint, spark, *paths)
    )
    run = Run(spark, input_dir, output_dir)
    finished_runs = run.table(dashboard.name, "runs")
    run.step = IdempotentStep(
        f"{dashboard.name} {run_id or (finished_runs.version(), source_fingerprint)}"
    )
    for name, merge in dashboard.merges.items():
        run.prepare(name, partial(merge, run))
    for name, source_filter in dashboard.screens.items():
        run.prepare(
            name,
            partial(source_filter.apply, run, name, copy=name not in dashboard.merges),
        )
    run_concurrently(
        spark,
        *(partial(_publish_section, run, section) for section in dashboard.sections),
    )
    finished_runs.replace_files(lambda directory: None, step=run.step)
    return run


def read_published_rows(run: Run, sheet: Sheet) -> DataFrame:
    """Read a published sheet, excluding historical rows that its last run only carried over."""
    return run.slot(sheet).read().filter(sheet.fresh_rows)


def read_published_cells(run: Run, sheets: Sequence[Sheet]) -> DataFrame:
    """Read the published sheets as one row per numeric cell, including nulls."""
    return union_by_name(
        [unpivot_sheet(sheet, read_published_rows(run, sheet)) for sheet in sheets]
    )


def unpivot_sheet(sheet: Sheet, df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot a sheet's rows to one row per numeric cell, retaining ``passthrough_cols``.

    A cell is keyed by its table, its area or economy (``owner_id``), whichever ``PLACE_LABELS`` the table has, the
    period or position of its row as a string (``row_key``), and its column.
    """
    cell_structs = (
        struct(lit(name).alias("column_name"), named(name).alias("cell_value"))
        for name, dtype in df.dtypes
        if dtype == "double"
    )
    return df.select(
        lit(sheet.name).alias("table_name"),
        col(sheet.keys[0]).alias("owner_id"),
        *(
            (col(name) if name in sheet.keys else lit(None)).cast("string").alias(name)
            for name in PLACE_LABELS
        ),
        col(sheet.order).cast("string").alias("row_key"),
        inline(array(*cell_structs)),
        *passthrough_cols,
    )


def compute_control_totals(run: Run, sheets: Sequence[Sheet]) -> DataFrame:
    """Compute each published sheet's row count, non-null numeric cell count and sum of absolute values."""

    def read_numeric_values(sheet: Sheet, sheet_no: int) -> DataFrame:
        df = run.slot(sheet).read().filter(sheet.fresh_rows)
        numeric_values = array(
            *(named(name) for name, dtype in df.dtypes if dtype == "double")
        )
        return df.select(
            lit(sheet_no).alias("sheet_no"),
            posexplode(numeric_values).alias("column_no", "value"),
        )

    totals = (
        union_by_name(
            [
                read_numeric_values(sheet, sheet_no)
                for sheet_no, sheet in enumerate(sheets)
            ]
        )
        .groupBy("sheet_no")
        .agg(
            count_if(col("column_no") == 0).alias("row_count"),
            count("value").alias("filled_cells"),
            F.sum(F.abs("value")).alias("abs_sum"),
        )
    )
    sheet_metadata = create_small_df(
        run.spark,
        [
            (sheet_no, sheet.workbook, sheet.slot, sheet.name)
            for sheet_no, sheet in enumerate(sheets)
        ],
        "sheet_no int, workbook string, slot int, table_name string",
    )
    return sheet_metadata.join(totals, "sheet_no", "left").drop("sheet_no").fillna(0)


def _publish_section(run: Run, section: Section) -> None:
    sheet_names = ", ".join(sheet.name for sheet in section.sheets)
    if all(run.slot(sheet).has(run.step) for sheet in section.sheets):
        log.info("already published: %s", sheet_names)
        return
    try:
        section.publish(run)
    except Exception:
        log.error("failed to publish: %s", sheet_names)
        raise
    log.info("published: %s", sheet_names)


def weekly_dashboard_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the 16 labour, benefit, youth, confidence, construction and trade tables for every area."""
    return run_dashboard(WEEKLY, spark, input_dir, output_dir, run_id)


def daily_dashboard_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    year: int = overlays.CURRENT_YEAR,
) -> DataFrame:
    """Publish the seven confidence, mobility, transport, arrival and spending tables for every area."""
    return run_dashboard(
        build_daily_dashboard(year), spark, input_dir, output_dir, run_id
    )
