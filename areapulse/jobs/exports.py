"""Jobs for consumers outside Spark: exporting feed extracts and display text, and clearing workbook slots."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from areapulse.functions.columns import any_of
from areapulse.operators.reshape import union_by_name
from areapulse.operators.series import row_position, series_window
from areapulse.operators.skew import by_series
from areapulse.plans import benefits, key_charts, labour, mobility, trade
from areapulse.run import Run
from areapulse.session import materialize, run_concurrently, stage
from areapulse.sinks.csv_files import export_csv
from areapulse.sinks.formats import (
    headings,
    get_all_display_formats,
    render_formatted_columns,
)
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.observations import (
    EXTRACTS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    current,
    has_labels_of,
    undated,
)
from areapulse.sources.releases import read_labour


def build_extracts(observations: DataFrame) -> DataFrame:
    """Return one row per current observation and matching extract, numbered in date order within each series."""
    predicates = {name: extract.matches() for name, extract in EXTRACTS.items()}

    def explode_by_extract(deliveries: DataFrame) -> DataFrame:
        return (
            current(deliveries)
            .filter(any_of(predicates.values()))
            .withColumn(
                "extract_name",
                explode(
                    array(*(when(pred, name) for name, pred in predicates.items()))
                ),
            )
            .filter(col("extract_name").isNotNull())
            .withColumn(
                "row_pos",
                row_position(series_window(["extract_name", *SERIES_KEYS], "obs_date")),
            )
            .drop("fetched_at")
        )

    return by_series(
        observations.filter(has_labels_of(*EXTRACTS)), SERIES_KEYS, explode_by_extract
    )


def feed_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the seven dashboard extracts as CSV, partitioned by extract, with each series sorted by date."""
    run = Run(spark, input_dir, output_dir)
    observations = run.source("observations")
    extracts, _ = run_concurrently(
        spark,
        lambda: stage(build_extracts(observations)),
        lambda: run.quarantine("observations", undated(observations)),
    )
    sorted_df = extracts.sortWithinPartitions("extract_name", *SERIES_DAY_KEYS)
    export_csv(
        sorted_df, run.table("feed_extracts", "exports"), partition_by=["extract_name"]
    )
    return extracts.select(
        "extract_name",
        "obs_id",
        "economy_id",
        "geo",
        "label2",
        "obs_date",
        "row_pos",
        "obs_value",
    )


def export_display_text(run: Run, sheet: Sheet, frame: DataFrame) -> DataFrame:
    """Export an area-level sheet as CSV with display formats applied, and return one row per formatted cell."""
    table = sheet.lay_out(frame)
    display_df = materialize(
        render_formatted_columns(
            table.withColumn(
                "row_pos", row_position(series_window(["area_id"], sheet.order))
            )
        )
    )
    sorted_df = display_df.sortWithinPartitions("area_id", "row_pos").drop("row_pos")
    export_csv(sorted_df.toDF(*headings(table)), run.table(sheet.name, "exports"))
    formatted_cols = [
        field.name for field in table.schema if get_all_display_formats(field)
    ]
    cells = display_df.withColumn("table_name", lit(sheet.name))
    return cells.unpivot(
        ["table_name", "area_id", "row_pos"], formatted_cols, "column_name", "shown"
    )


def display_text_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export four tables as display text, applying each column's number, percent, currency or date format."""
    run = Run(spark, input_dir, output_dir)
    areas = run.source("areas")
    export = partial(export_display_text, run)
    cell_dfs = run_concurrently(
        spark,
        lambda: export(
            benefits.RECIPIENTS,
            benefits.build_benefits(run.source("observations"), areas),
        ),
        lambda: export(trade.EXPORTS_ANNUAL, trade.load_annual_trade(run, ["exports"])),
        lambda: export(
            mobility.TREND, mobility.build_trend(run.source("mobility_reports"), areas)
        ),
        lambda: export(
            key_charts.CONFIDENCE_HISTORY,
            key_charts.KeyCharts(run.source("workbook_files")).confidence(),
        ),
    )
    return union_by_name(cell_dfs)


def published_slots_clear(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    slots_to_clear: Sequence[int] = (0,),
) -> DataFrame:
    """Publish the labour workbook, clear the given slots, and report each slot's row count before and after."""
    workbook = Run(spark, input_dir, output_dir).workbook(labour.LEVELS.workbook)
    labour_df = materialize(labour.labour_force(read_labour(spark, input_dir)))
    workbook.publish(
        [sheet.lay_out(labour_df) for sheet in labour.SHEETS],
        [sheet.slot for sheet in labour.SHEETS],
    )
    before_by_slot = {sheet.slot: workbook.read(sheet.slot) for sheet in labour.SHEETS}
    workbook.clear(slots_to_clear)

    def build_slot_summary(sheet: Sheet) -> DataFrame:
        after_df = workbook.read(sheet.slot)
        return union_by_name(
            [before_by_slot[sheet.slot], after_df], ordinal="reading"
        ).agg(
            lit(sheet.slot).alias("slot"),
            lit(sheet.name).alias("table_name"),
            count_if(col("reading") == 0).alias("rows_before"),
            count_if(col("reading") == 1).alias("rows_after"),
            lit(",".join(after_df.columns)).alias("column_names"),
        )

    return union_by_name([build_slot_summary(sheet) for sheet in labour.SHEETS])
