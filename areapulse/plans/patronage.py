"""Public transport patronage, the only sheet that is updated incrementally from its previous output.

Source workbooks do not cover the base year, so the published sheet is the only record of it.
Each run reads the published sheet and overwrites a single year's column.
"""

import re
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, trim

from areapulse.functions.dates import date_from_label, parse_iso_date
from areapulse.functions.numbers import parse_grouped_number
from areapulse.operators.align import refresh_column
from areapulse.operators.series import series_window
from areapulse.plans.overlays import BASE_YEAR, CURRENT_YEAR, smoothed_count
from areapulse.run import Run
from areapulse.session import materialize, run_concurrently
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.downloads import get_latest_files
from areapulse.sources.links import get_linked_file_ids
from areapulse.sources.patronage import get_daily_boardings
from areapulse.sources.tables import table_path

# ``date_text`` preserves dates that could not be parsed. ``refreshed`` flags areas that had a workbook.
# The year columns, and any other columns in the stored table, follow the date column.
PATRONAGE = Sheet(
    "patronage_overlay",
    workbook="transport",
    slot=2,
    keys=["area_id", "row_no", "date_text", "refreshed"],
    headings={"base_date": "Date"},
    formats={"A": "dd-mmm"},
    order="row_no",
    fresh_rows="refreshed",
)
SHEETS = (PATRONAGE,)

_YEAR_COLUMN = re.compile("y[0-9]{4}")


def parse_history(raw_history: DataFrame) -> DataFrame:
    """Parse a patronage table saved as formatted strings. Only the two charted years are converted to numbers."""
    year_cols = [
        name
        for name in (f"y{BASE_YEAR}", f"y{CURRENT_YEAR}")
        if name in raw_history.columns
    ]
    new_cols = {"base_date": parse_iso_date("date_text"), "refreshed": lit(False)}
    return raw_history.withColumns(
        new_cols | {name: parse_grouped_number(name) for name in year_cols}
    )


def prepare_chart_data(history: DataFrame) -> DataFrame:
    """Return the sheet with all year columns numeric and labels such as ``05-Mar`` parsed as base-year dates."""
    month_day = regexp_replace(
        trim("date_text"), r"\A([0-9]{1,2})-([A-Za-z]{3})\z", "$2-$1"
    )
    date_cols = {
        "base_date": coalesce("base_date", date_from_label(month_day, lit(BASE_YEAR)))
    }
    year_cols = {
        name: _as_number(history, name)
        for name in history.columns
        if _YEAR_COLUMN.fullmatch(name)
    }
    return _build_history_sheet(history).lay_out(
        history.withColumns(date_cols | year_cols)
    )


def _build_history_sheet(history: DataFrame) -> Sheet:
    """Build the sheet definition, appending every extra column in ``history`` after the date column."""
    extra_cols = [name for name in history.columns if name not in PATRONAGE.columns]
    headings = {
        name: name[1:] if _YEAR_COLUMN.fullmatch(name) else name for name in extra_cols
    }
    return replace(PATRONAGE, headings={**PATRONAGE.headings, **headings})


def _as_number(history: DataFrame, column: str) -> Column:
    dtype = dict(history.dtypes).get(column)
    return (
        parse_grouped_number(column)
        if dtype == "string"
        else (col(column) if dtype else lit(None)).cast("double")
    )


def _get_latest_workbooks(boardings: DataFrame) -> DataFrame:
    return get_latest_files(
        boardings.filter(col("problem").isNull() & (col("row_pos") == 0)), ["area_id"]
    )


def get_latest_boardings(boardings: DataFrame) -> DataFrame:
    """Return the rows of each area's latest readable, non-empty workbook."""
    return boardings.join(_get_latest_workbooks(boardings), "file_id", "left_semi")


def smooth_boardings_for_year(
    boardings: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Smooth each workbook's boardings, then filter to ``year``. The first row is always kept as a file marker."""
    smoothed = boardings.withColumn(
        "smoothed", smoothed_count("boardings", series_window(["file_id"], "row_pos"))
    )
    return smoothed.filter((F.year("business_date") == year) | (col("row_pos") == 0))


def refresh_history(
    history: DataFrame, smoothed: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Overwrite a year's column by row position from each area's latest workbook. Areas without one keep their rows."""
    year_col = f"y{year}"
    updates = (
        get_latest_boardings(smoothed)
        .filter(F.year("business_date") == year)
        .withColumnRenamed("smoothed", year_col)
    )
    latest_workbooks = _get_latest_workbooks(smoothed)
    refreshed = refresh_column(
        history.join(latest_workbooks, "area_id", "left_semi"),
        updates,
        ["area_id"],
        "row_no",
        "row_pos",
        year_col,
    )
    unchanged = history.join(latest_workbooks, "area_id", "left_anti").withColumn(
        year_col, _as_number(history, year_col)
    )
    return refreshed.withColumn("refreshed", lit(True)).unionByName(
        unchanged.withColumn("refreshed", lit(False))
    )


def initialize_history(run: Run, raw_history: DataFrame) -> None:
    """Initialize the sheet from a table saved as formatted strings."""
    history = parse_history(raw_history)
    run.slot(PATRONAGE).replace(_build_history_sheet(history).lay_out(history))


def published_history(run: Run) -> DataFrame:
    """Read the last published sheet. The first run initializes it from all columns of ``published_patronage``."""
    if not run.slot(PATRONAGE).exists():
        initialize_history(
            run,
            run.spark.read.parquet(table_path(run.input_dir, "published_patronage")),
        )
    return run.slot(PATRONAGE).read()


def publish(run: Run, year: int = CURRENT_YEAR) -> DataFrame:
    """Refresh a year's column from the workbooks linked from a landing page, and quarantine unreadable ones."""
    workbooks = run.source("workbook_files")
    linked_ids = get_linked_file_ids(workbooks, run.source("landing_pages"))
    smoothed = smooth_boardings_for_year(get_daily_boardings(workbooks), year).join(
        linked_ids, "file_id", "left_semi"
    )
    history, boardings = run_concurrently(
        run.spark, partial(published_history, run), partial(materialize, smoothed)
    )
    unreadable_files = boardings.filter(col("problem").isNotNull()).select(
        "file_id", "area_id", "problem"
    )
    run.quarantine("patronage_workbooks", unreadable_files)
    refreshed = refresh_history(history, boardings, year)
    return run.publish(refreshed, _build_history_sheet(refreshed))


def patronage_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Refresh or add one year's column of each area's published patronage table, and return the refreshed areas."""
    return (
        publish(Run(spark, input_dir, output_dir), year)
        .filter(PATRONAGE.fresh_rows)
        .drop("date_text", "refreshed")
    )


def patronage_year_rollover(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Roll the patronage table over to a new year: finalize the previous year's column, then add the new one."""
    run = Run(spark, input_dir, output_dir)
    publish(run, year - 1)
    return publish(run, year).drop("date_text", "refreshed")
