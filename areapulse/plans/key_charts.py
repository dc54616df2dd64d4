"""Unemployment and confidence data from each area's manually maintained key-charts workbook."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from areapulse.functions.columns import evaluate_once
from areapulse.functions.dates import quarter_label
from areapulse.run import Run
from areapulse.session import materialize, run_concurrently
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.downloads import get_latest_files
from areapulse.sources.workbooks import cell_date, select_sheet_range, read_sheet_rows

# Header row for each workbook tab.
HEADER_ROWS = {"Unemployment": 4, "Confidence": 7}
HISTORY_START = date(2000, 1, 1)
RECENT_START = date(2021, 1, 1)

UNEMPLOYMENT = Sheet(
    "unemployment_rate",
    workbook="employment",
    slot=0,
    keys=["area_id", "row_no"],
    headings={
        "quarter_label": "Quarter",
        "area_rate": "Area",
        "rest_rate": "Rest of the economy",
    },
    formats={"B:C": "0.0%"},
    order="row_no",
)
_confidence_sheet = partial(
    Sheet,
    slot=0,
    keys=["area_id", "row_no"],
    headings={
        "quarter_label": "Period",
        "consumer_index": "Consumer Confidence Index (LHS)",
        "business_confidence": "Business confidence (RHS, %)",
    },
    formats={"B": "0.0", "C": "0.0%"},
    order="row_no",
)
CONFIDENCE_HISTORY = _confidence_sheet("confidence_history", workbook="confidence")
CONFIDENCE_RECENT = _confidence_sheet("confidence_recent", workbook="recent_confidence")


class KeyCharts:
    """Reader for selected tabs of each area's latest readable key-charts workbook. Each workbook is opened once."""

    def __init__(self, workbooks: DataFrame, tabs: Sequence[str] = tuple(HEADER_ROWS)):
        files = workbooks.filter(col("book_kind") == "key_charts").drop(
            "book_kind", "url"
        )
        self._rows = materialize(read_sheet_rows(files, tabs))

    def problems(self, tab: str) -> DataFrame:
        """Return the workbooks that are unreadable or missing the given tab."""
        has_error = col("problem").isNotNull() & (
            coalesce("sheet_name", lit(tab)) == tab
        )
        return self._rows.filter(has_error).select(
            "file_id", "area_id", "sheet_name", "problem"
        )

    def unemployment(self) -> DataFrame:
        """Return unemployment rows where both rates are non-null."""
        return self.dated_rows("Unemployment", "area_rate", "rest_rate").dropna()

    def confidence(self, since: date = HISTORY_START) -> DataFrame:
        """Return confidence rows dated on or after ``since`` with at least one non-null measure."""
        measures = ["consumer_index", "business_confidence"]
        return (
            self.dated_rows("Confidence", *measures)
            .filter(col("day") >= since)
            .dropna(thresh=1, subset=measures)
        )

    def dated_rows(self, tab: str, col_b_alias: str, col_c_alias: str) -> DataFrame:
        """Return a tab's rows with a date in column A, aliasing the numeric values in columns B and C."""
        readable_files = self._rows.filter(col("row_no") == 0)
        latest_rows = self._rows.join(
            get_latest_files(readable_files, ["area_id"]), "file_id", "left_semi"
        )
        return (
            select_sheet_range(
                latest_rows, tab, HEADER_ROWS[tab], {"a": "A", "b": "B", "c": "C"}
            )
            .withColumn("day", evaluate_once(cell_date("a")))
            .filter(col("day").isNotNull())
            .select(
                "area_id",
                "row_no",
                "day",
                quarter_label("day").alias("quarter_label"),
                col("b.number_value").alias(col_b_alias),
                col("c.number_value").alias(col_c_alias),
            )
        )


_SHEET_SOURCES = {
    UNEMPLOYMENT.name: ("Unemployment", KeyCharts.unemployment),
    CONFIDENCE_HISTORY.name: ("Confidence", KeyCharts.confidence),
    CONFIDENCE_RECENT.name: (
        "Confidence",
        partial(KeyCharts.confidence, since=RECENT_START),
    ),
}


def publish(run: Run, sheets: Sequence[Sheet]) -> list[DataFrame]:
    """Publish the given sheets and, for each source tab, quarantine workbooks that are unreadable or missing it."""
    tabs, builders = zip(*(_SHEET_SOURCES[sheet.name] for sheet in sheets))
    charts = KeyCharts(run.source("workbook_files"), sorted(set(tabs)))
    quarantine_tables = {
        f"key_charts_{tab.lower()}": charts.problems(tab) for tab in tabs
    }
    run_concurrently(
        run.spark,
        *(partial(run.quarantine, name, df) for name, df in quarantine_tables.items()),
    )
    return [run.publish(build(charts), sheet) for build, sheet in zip(builders, sheets)]


def unemployment_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quarterly unemployment rate of each area and of the rest of its economy."""
    return publish(Run(spark, input_dir, output_dir), [UNEMPLOYMENT])[0]


def confidence_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the consumer and business confidence of each area since 2000."""
    return publish(Run(spark, input_dir, output_dir), [CONFIDENCE_HISTORY])[0]


def confidence_recent(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the consumer and business confidence of each area since 2021."""
    return publish(Run(spark, input_dir, output_dir), [CONFIDENCE_RECENT])[0]
