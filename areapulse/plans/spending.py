"""Weekly change in card spending for each area, its peer and its economy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, posexplode, struct

from areapulse.functions.numbers import from_points
from areapulse.operators.reshape import latest
from areapulse.operators.skew import join_skew_aware
from areapulse.run import Run
from areapulse.session import materialize
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.downloads import FILE_VERSION_ORDER
from areapulse.sources.spending import (
    NATIONAL,
    REGIONAL,
    parse_matrix_files,
    explode_matrix_lines,
    parse_week_points,
)

# Series name for total spending in the national file.
NATIONAL_TOTAL = "Total"

SPENDING = Sheet(
    "card_spending",
    workbook="spending",
    slot=0,
    keys=["area_id", "week_no"],
    headings={
        "week_date": "Date",
        "area_change": "Area",
        "peer_change": "Peer",
        "economy_change": "Whole economy",
    },
    formats={"A": "dd-mmm-yy", "B:D": "0.0%"},
    order="week_no",
)
SHEETS = (SPENDING,)


def get_latest_lines(downloads: DataFrame) -> DataFrame:
    """Return the first line per series name from each economy's latest national and regional files."""
    lines = explode_matrix_lines(
        latest(
            parse_matrix_files(downloads),
            ["economy_id", "file_kind"],
            FILE_VERSION_ORDER,
        )
    )
    line_struct = struct("fields", col("weeks.week_date").alias("week_dates"))
    keys = ["economy_id", "file_kind", "series_name"]
    return (
        lines.groupBy(keys)
        .agg(min_by(line_struct, "line_no").alias("line"))
        .select(*keys, "line.*")
    )


def spending(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per area and week of its regional series. Lines are joined before being exploded into weeks."""
    regional_lines = lines.filter(col("file_kind") == REGIONAL)
    area_lines = regional_lines.select(
        "economy_id", col("series_name").alias("area_name"), "week_dates", "fields"
    )
    peer_lines = regional_lines.select(
        "economy_id", col("series_name").alias("peer_name"), col("fields").alias("peer")
    )
    totals = lines.filter(
        (col("file_kind") == NATIONAL) & (col("series_name") == NATIONAL_TOTAL)
    ).select("economy_id", col("fields").alias("total"))
    with_total = join_skew_aware(areas, totals, ["economy_id"], "area_id", "left")
    peer_keys = ["economy_id", "peer_name"]
    return (
        join_skew_aware(
            with_total,
            peer_lines,
            peer_keys,
            "area_id",
            "left",
            group_sizes=areas.groupBy(peer_keys).count(),
        )
        .join(area_lines, ["economy_id", "area_name"])
        .select(
            "area_id",
            "fields",
            "peer",
            "total",
            posexplode("week_dates").alias("week_no", "week_date"),
        )
        .select(
            "area_id",
            "week_no",
            "week_date",
            from_points(parse_week_points("fields")).alias("area_change"),
            from_points(parse_week_points("peer")).alias("peer_change"),
            from_points(parse_week_points("total")).alias("economy_change"),
        )
    )


def find_missing_areas(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the areas missing from their economy's regional file."""
    source_areas = lines.filter(col("file_kind") == REGIONAL).select(
        "economy_id", col("series_name").alias("area_name")
    )
    return areas.select("area_id", "economy_id", "area_name").join(
        source_areas, ["economy_id", "area_name"], "left_anti"
    )


def publish(run: Run) -> DataFrame:
    """Publish the card spending sheet and report areas with no spending data."""
    lines = materialize(get_latest_lines(run.source("csv_downloads")))
    areas = run.source("areas")
    run.report("areas_without_spending", find_missing_areas(lines, areas))
    return run.publish(spending(lines, areas), SPENDING)


def card_spending(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weekly change in card spending of each area, its peer and its economy."""
    return publish(Run(spark, input_dir, output_dir))
