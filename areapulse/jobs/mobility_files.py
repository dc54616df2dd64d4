"""Publish the mobility trend from standalone worldwide CSV files of any size."""

from pyspark.sql import DataFrame, SparkSession

from areapulse.jobs.dashboards import REPORTS_FILTER
from areapulse.plans.mobility import TREND, TREND_MEASURES, build_trend
from areapulse.run import Run
from areapulse.sources.csv_files import read_csv_strings
from areapulse.sources.mobility import parse_report_records


def mobility_file_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Publish every area's seven-day trend from a worldwide CSV file, and quarantine records without a valid date.

    ``csv_path`` is a file or directory and defaults to ``mobility_reports.csv`` in ``input_dir``. Each file is split
    across tasks and parsed once, so any file size is supported but multiline fields are not.
    """
    run = Run(spark, input_dir, output_dir)
    raw_reports = read_csv_strings(
        spark, csv_path or f"{input_dir}/mobility_reports.csv"
    )
    reports = REPORTS_FILTER.apply(
        run, "mobility_files", parse_report_records(raw_reports, TREND_MEASURES)
    )
    return run.publish(build_trend(reports, run.source("areas")), TREND)
