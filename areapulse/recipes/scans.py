"""Read-only recipes for inspecting raw downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from areapulse.operators.reshape import flatten_structs
from areapulse.plans.key_charts import HEADER_ROWS
from areapulse.sources.archives import read_zip_member
from areapulse.sources.csv_text import explode_records, split_files
from areapulse.sources.feed_pages import ValidatedPulls, explode_page_elements
from areapulse.sources.links import RELEASE_LINKS, find_links
from areapulse.sources.observations import EXTRACTS, dated, read_observations
from areapulse.sources.patronage import parse_boardings
from areapulse.sources.releases import COMMON_HEADERS, LABOUR_RELEASE
from areapulse.sources.spending import explode_matrix_cells, parse_matrix_files
from areapulse.sources.tables import read_table
from areapulse.sources.workbooks import cell_date, select_sheet_range, read_sheet_rows


def csv_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode CSV downloads into one row per field with its header and text. Fields missing from short lines are null."""
    files = read_table(spark, input_dir, "csv_downloads").select("file_id", "body")
    records = explode_records(split_files(files)).filter(col("record_no").isNotNull())
    return records.select(
        "*", posexplode("header").alias("field_no", "heading")
    ).select(
        "file_id",
        "record_no",
        "field_no",
        "heading",
        get("fields", "field_no").alias("text"),
    )


def cross_tab_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cells of every card-spending cross-tab with their line and column positions."""
    cells = explode_matrix_cells(
        parse_matrix_files(read_table(spark, input_dir, "csv_downloads"))
    )
    return cells.select(
        "file_id", "line_no", "week_no", "series_name", "week_label", "points"
    )


def labour_member_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw codes, periods and values from each labour archive, or its error if it cannot be read."""
    archives = read_table(spark, input_dir, "release_archives").filter(
        col("url").contains(RELEASE_LINKS["labour"])
    )
    contents = archives.select("file_id", "file_bytes")
    records = read_zip_member(
        contents, LABOUR_RELEASE.member, COMMON_HEADERS, LABOUR_RELEASE.encoding
    )
    return records.select("file_id", "record_no", *COMMON_HEADERS, "problem")


def unemployment_tab_editions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read columns A to C below the header of the unemployment sheet in every workbook that has one."""
    files = read_table(spark, input_dir, "workbook_files").select(
        "file_id", "file_bytes"
    )
    sheet_name = "Unemployment"
    return select_sheet_range(
        read_sheet_rows(files, [sheet_name]),
        sheet_name,
        HEADER_ROWS[sheet_name],
        {"a": "A", "b": "B", "c": "C"},
    ).select(
        "file_id",
        "row_no",
        cell_date("a").alias("day"),
        col("b.number_value").alias("area_rate"),
        col("c.number_value").alias("rest_rate"),
    )


def patronage_tabs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the dated rows from all sheets of every patronage workbook, matching columns by header."""
    valid_df = parse_boardings(read_table(spark, input_dir, "workbook_files")).filter(
        col("problem").isNull()
    )
    return valid_df.select(
        "file_id", "sheet_no", "row_no", "business_date", "boardings"
    )


def pulled_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the records from all pages of the complete feed pulls."""
    return ValidatedPulls(read_table(spark, input_dir, "feed_pages")).records()


def flat_page_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the records of every valid response, keeping the source field names and using dot notation for nesting."""
    elements = explode_page_elements(read_table(spark, input_dir, "feed_pages"))
    return flatten_structs(elements.select("page_id", "record_no", "record.*"))


def export_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all versions of the export observations. Predicate pushdown and column pruning both apply to the scan."""
    observations = dated(read_observations(spark, input_dir), EXTRACTS["exports"])
    return observations.select(
        "obs_id", "economy_id", "label2", "obs_date", "obs_value"
    )


def first_download_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first archive or workbook link on each landing page."""
    links = find_links(
        read_table(spark, input_dir, "landing_pages"),
        {"download": r"(?i)\.(zip|xlsx)(\?|\z)"},
    )
    return links.select("snapshot_id", "href", "link_url")
