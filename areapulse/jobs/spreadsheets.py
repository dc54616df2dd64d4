"""Export each published workbook as one XLSX file per area for use by a chart service."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when

from areapulse.jobs.dashboards import DAILY, WEEKLY, run_dashboard
from areapulse.operators.reshape import union_by_name
from areapulse.operators.skew import join_skew_aware
from areapulse.plans import patronage, trade
from areapulse.plans.regions import map_regions_to_areas
from areapulse.run import Run
from areapulse.session import get_full_parallelism, materialize, run_concurrently, stage
from areapulse.sinks.workbooks import Sheet
from areapulse.sinks.xlsx import Tab, export_workbooks
from areapulse.sources.downloads import read_landed_files
from areapulse.sources.workbooks import explode_cells, cell_at, read_sheet_rows


def assign_rows_to_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Map a published table's rows to the areas whose charts use them. Site-level rows are not charted and are dropped."""
    if "area_id" in df.columns:
        return df
    if "region_name" in df.columns:
        return map_regions_to_areas(df, areas)
    if "geo" in df.columns:
        return map_regions_to_areas(
            df.filter(col("label2").isNull()).withColumnRenamed("geo", "region_name"),
            areas,
        )
    return join_skew_aware(
        areas.select("area_id", "economy_id"), df, ["economy_id"], "area_id"
    )


def export_for_areas(
    run: Run, workbook: str, tables: Sequence[tuple[Sheet, DataFrame]]
) -> DataFrame:
    """Write one file per area, with each table on the tab for its slot, then read back and return the data rows.

    Raises ``OSError`` if any file cannot be read back.
    """
    areas = run.source("areas")
    tabs_by_slot = {
        sheet.slot: Tab(sheet.name, assign_rows_to_areas(df, areas), sheet.order)
        for sheet, df in tables
    }
    tabs = [
        tabs_by_slot.get(slot, Tab(f"slot_{slot}"))
        for slot in range(max(tabs_by_slot) + 1)
    ]
    export_dir = export_workbooks(
        tabs, "area_id", run.table(f"{workbook}_workbooks", "exports")
    )

    area_id = regexp_extract("url", r"(-?[0-9]+)\.xlsx\z", 1).cast("bigint")
    files = read_landed_files(run.spark, export_dir, "*.xlsx").select(
        area_id.alias("area_id"), "file_bytes"
    )
    # Coalesce to avoid a separate task, Python call and output file for every few of these small files.
    rows = stage(read_sheet_rows(files.coalesce(get_full_parallelism(run.spark))))
    if error_row := rows.filter(col("problem").isNotNull()).first():
        raise OSError(
            f"the {workbook} workbook of area {error_row.area_id} cannot be read back: {error_row.problem}"
        )
    return rows.filter(col("row_no") > 1)


def area_workbook_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a formatted trade spreadsheet for each area, then read back and return the file contents."""
    run = Run(spark, input_dir, output_dir)
    annual_trade = materialize(trade.load_annual_trade(run))
    return export_for_areas(
        run, "trade", [(sheet, sheet.lay_out(annual_trade)) for sheet in trade.SHEETS]
    ).select(
        "area_id",
        col("sheet_no").alias("slot"),
        "row_no",
        cell_at(1)["text_value"].alias("quarter_label"),
        *(
            cell_at(column_no)["number_value"].alias(f"value_{letter}")
            for column_no, letter in enumerate("bcdef", 2)
        ),
    )


def dashboard_workbooks_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all dashboard workbooks as spreadsheets for each area, and return control totals per tab.

    Both dashboards are brought up to date first.
    """
    run = Run(spark, input_dir, output_dir)
    for dashboard in (WEEKLY, DAILY):
        run_dashboard(dashboard, spark, input_dir, run.output_dir)
    sheets = [*WEEKLY.sheets, *DAILY.sheets]

    def read_chart_data(sheet: Sheet) -> DataFrame:
        df = run.slot(sheet).read()
        return patronage.prepare_chart_data(df) if sheet is patronage.PATRONAGE else df

    def export(workbook: str) -> DataFrame:
        tables = [
            (sheet, read_chart_data(sheet))
            for sheet in sheets
            if sheet.workbook == workbook
        ]
        return export_for_areas(run, workbook, tables).withColumn(
            "workbook", lit(workbook)
        )

    exported_dfs = run_concurrently(
        spark, *(partial(export, name) for name in {sheet.workbook for sheet in sheets})
    )
    return (
        explode_cells(union_by_name(exported_dfs))
        .groupBy(
            "workbook",
            "area_id",
            col("sheet_no").alias("slot"),
            col("sheet_name").alias("table_name"),
        )
        .agg(
            (F.max("row_no") - 1).alias("row_count"),
            F.sum(when(col("date_value").isNull(), F.abs("number_value"))).alias(
                "abs_sum"
            ),
        )
    )
