"""Recipes that publish, read, format and clear workbook slots directly."""

from pyspark.sql import DataFrame, SparkSession

from areapulse.operators.reshape import union_by_name
from areapulse.plans import consents
from areapulse.plans.regions import REGION_KEYS
from areapulse.run import Run
from areapulse.session import materialize
from areapulse.sinks.csv_files import export_csv
from areapulse.sinks.formats import format_columns, render_formatted_columns
from areapulse.sinks.workbooks import Workbook
from areapulse.sources.csv_files import read_csv_strings
from areapulse.sources.releases import read_consents


def _publish_construction_workbook(run: Run) -> Workbook:
    workbook = run.workbook(consents.ANNUAL.workbook)
    annual_df = materialize(
        consents.annual_consents(read_consents(run.spark, run.input_dir))
    )
    workbook.publish(
        [sheet.lay_out(annual_df) for sheet in consents.SHEETS],
        [sheet.slot for sheet in consents.SHEETS],
    )
    return workbook


def published_consent_slots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both construction tables in one call, then read their slots back and join them."""
    workbook = _publish_construction_workbook(Run(spark, input_dir, output_dir))
    return workbook.read(consents.ANNUAL.slot).join(
        workbook.read(consents.GROWTH.slot), [*REGION_KEYS, "quarter_label"]
    )


def consent_slots_without_growth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both construction tables, clear the growth slot, and return the union of both slots."""
    workbook = _publish_construction_workbook(Run(spark, input_dir, output_dir))
    workbook.clear([consents.GROWTH.slot])
    return union_by_name([workbook.read(sheet.slot) for sheet in consents.SHEETS])


def consents_as_displayed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish annual consents, export the formatted values to CSV, and read them back as a chart service would."""
    run = Run(spark, input_dir, output_dir)
    published_df = run.publish(
        consents.annual_consents(read_consents(spark, input_dir)), consents.ANNUAL
    )
    export_dir = export_csv(
        render_formatted_columns(published_df),
        run.table(consents.ANNUAL.name, "exports"),
    )
    return read_csv_strings(spark, export_dir, line_breaks=True)


def consent_growth_in_whole_percent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Override the consent growth format with whole percentages, using a column range wider than the table."""
    growth_df = consents.GROWTH.lay_out(
        consents.annual_consents(read_consents(spark, input_dir))
    )
    return render_formatted_columns(
        format_columns(growth_df, {"B:G": "0%"}, keys=REGION_KEYS)
    )
