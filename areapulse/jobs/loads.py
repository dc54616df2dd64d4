"""Load downloads incrementally into typed tables.

Each job appends only the downloads that are not yet loaded and returns the full table. Invalid input, such as corrupt
files and records without a date, goes to the table's rejects (see ``LoadTable``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from areapulse.run import Run
from areapulse.session import run_concurrently
from areapulse.sinks.loads import LoadTable
from areapulse.sources.feed_pages import ValidatedPulls
from areapulse.sources.mobility import parse_reports
from areapulse.sources.patronage import get_daily_boardings
from areapulse.sources.releases import (
    CONSENTS_RELEASE,
    LABOUR_RELEASE,
    ReleaseSpec,
    unpack_release,
)
from areapulse.sources.spending import explode_matrix_cells, parse_matrix_files
from areapulse.sources.workbooks import explode_cells, read_sheet_rows


def load_release(run: Run, release: ReleaseSpec) -> DataFrame:
    """Load the archives for one release type."""
    columns = [
        "file_id",
        "record_no",
        "economy_id",
        "series_reference",
        "period_date",
        "quarter_label",
        "data_value",
    ]

    def parse_archives(archives: DataFrame) -> DataFrame:
        return unpack_release(archives, release).select(
            *columns, *release.labels, "period_text", "problem"
        )

    table = LoadTable(run.table(f"{release.name}_records"), evidence=["period_text"])
    return table.load(run.source("release_archives"), parse_archives)


def labour_archive_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the labour series from every downloaded archive into one typed table."""
    return load_release(Run(spark, input_dir, output_dir), LABOUR_RELEASE)


def consents_archive_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the quarterly building consents from every downloaded archive into one typed table."""
    return load_release(Run(spark, input_dir, output_dir), CONSENTS_RELEASE)


def workbook_cells_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every downloaded workbook into a cell-level table that can be queried by sheet or range."""
    run = Run(spark, input_dir, output_dir)
    cell_keys = ["file_id", "sheet_no", "row_no", "column_no"]

    def parse_workbooks(workbooks: DataFrame) -> DataFrame:
        cells = explode_cells(
            read_sheet_rows(workbooks.select("file_id", "file_bytes"))
        )
        return cells.select(
            *cell_keys,
            "sheet_name",
            "number_value",
            "text_value",
            "date_value",
            "problem",
        )

    return LoadTable(run.table("workbook_cells")).load(
        run.source("workbook_files"), parse_workbooks
    )


def patronage_sheets_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the sheets of every public transport workbook, reversing their order from newest first to oldest first."""
    run = Run(spark, input_dir, output_dir)
    columns = [
        "file_id",
        "row_pos",
        "area_id",
        "sheet_no",
        "row_no",
        "business_date",
        "boardings",
        "problem",
    ]
    table = LoadTable(run.table("patronage_days"))
    return table.load(
        run.source("workbook_files"),
        lambda workbooks: get_daily_boardings(workbooks).select(columns),
    )


def mobility_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every downloaded mobility file, applying the schema by column name rather than position."""
    run = Run(spark, input_dir, output_dir)
    table = LoadTable(run.table("mobility_records"), evidence=["date_text"])
    return table.load(run.source("csv_downloads"), parse_reports)


def spending_matrix_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot every card-spending crosstab into dated rows, and report column labels that do not parse as dates."""
    run = Run(spark, input_dir, output_dir)

    def parse_downloads(downloads: DataFrame) -> DataFrame:
        return explode_matrix_cells(parse_matrix_files(downloads)).withColumn(
            "problem", lit(None).cast("string")
        )

    cells = LoadTable(run.table("spending_cells")).load(
        run.source("csv_downloads"), parse_downloads
    )
    undated_labels = cells.filter(col("week_date").isNull() & (col("line_no") == 1))
    run.report(
        "undated_spending_labels",
        undated_labels.select("file_id", "week_no", "week_label"),
    )
    return cells


def feed_pages_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the pages of all complete feed pulls into one typed table, and quarantine the pages of other pulls.

    A late-arriving page can complete a pull or supersede one of its pages, so this load overwrites instead of appending.
    """
    run = Run(spark, input_dir, output_dir)
    pulls = ValidatedPulls(run.source("feed_pages"))
    records, _ = run_concurrently(
        spark,
        lambda: run.table("feed_records").replace(pulls.records()).read(),
        lambda: run.quarantine("feed_pages", pulls.unusable_responses()),
    )
    counts = [
        count("*").alias("records"),
        count_if(col("obs_date").isNull()).alias("non_date_periods"),
    ]
    run.report("feed_records", records.agg(*counts))
    return records
