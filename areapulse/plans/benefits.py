"""Weekly benefit recipients per area: jobseekers plus the area's share of economy-wide relief recipients."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from areapulse.functions.numbers import scale_by_band, blank_zero, row_total
from areapulse.operators.series import row_position, series_window
from areapulse.operators.skew import join_skew_aware
from areapulse.run import Run
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.observations import EXTRACTS, current

# Relief is only reported at economy level. Maps the starting week index to an area's estimated share.
RELIEF_SHARES = {0: 0.395, 9: 0.43, 14: 0.49}

RECIPIENTS = Sheet(
    "benefit_recipients",
    workbook="employment",
    slot=3,
    keys=["area_id"],
    headings={
        "obs_date": "Date",
        "jobseekers": "Jobseekers",
        "relief_recipients": "Relief payment recipients",
        "total_recipients": "Total",
    },
    formats={"A": "yyyy-mm-dd", "B:D": "#,##0"},
    order="obs_date",
)
SHEETS = (RECIPIENTS,)


def get_latest_jobseekers(observations: DataFrame) -> DataFrame:
    """Return the latest jobseeker count per economy, ``geo`` and date."""
    return current(observations, EXTRACTS["jobseekers"], ["economy_id", "geo"])


def get_latest_relief(observations: DataFrame) -> DataFrame:
    """Return the latest relief recipient count per economy and date."""
    return current(observations, EXTRACTS["relief"], ["economy_id"])


def apportion_relief(
    relief: DataFrame, shares: Mapping[int, float] = RELIEF_SHARES
) -> DataFrame:
    """Estimate an area's ``relief_recipients`` by scaling each economy-wide count by that week's share."""
    week_index = row_position(series_window(["economy_id"], "obs_date"))
    return relief.select(
        "economy_id",
        "obs_date",
        scale_by_band("obs_value", week_index, shares).alias("relief_recipients"),
    )


def get_area_jobseekers(jobseekers: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each area to the latest counts for its metro zone, aliased as ``jobseekers``."""
    metros = areas.select("area_id", "economy_id", col("metro_name").alias("geo"))
    counts = jobseekers.select(
        "economy_id", "geo", "obs_date", col("obs_value").alias("jobseekers")
    )
    return join_skew_aware(metros, counts, ["economy_id", "geo"], "area_id")


def combine_benefits(
    jobseekers: DataFrame,
    relief: DataFrame,
    areas: DataFrame,
    shares: Mapping[int, float] = RELIEF_SHARES,
) -> DataFrame:
    """Join the latest counts into one row per area and jobseeker date. Relief is null, not zero, outside the scheme."""
    area_jobseekers = get_area_jobseekers(jobseekers, areas)
    area_relief = apportion_relief(relief, shares)
    group_sizes = areas.select("economy_id", lit(1).alias("count"))
    return (
        join_skew_aware(
            area_jobseekers,
            area_relief,
            ["economy_id", "obs_date"],
            "area_id",
            "left",
            group_sizes,
        )
        .fillna({"jobseekers": 0.0})
        .select(
            "area_id",
            "economy_id",
            "obs_date",
            "jobseekers",
            blank_zero("relief_recipients").alias("relief_recipients"),
            row_total("jobseekers", "relief_recipients").alias("total_recipients"),
        )
    )


def build_benefits(
    observations: DataFrame,
    areas: DataFrame,
    shares: Mapping[int, float] = RELIEF_SHARES,
) -> DataFrame:
    """Build the benefit table for all areas from raw observations."""
    return combine_benefits(
        get_latest_jobseekers(observations),
        get_latest_relief(observations),
        areas,
        shares,
    )


def publish(run: Run, shares: Mapping[int, float] = RELIEF_SHARES) -> DataFrame:
    """Publish the benefit recipients sheet."""
    return run.publish(
        build_benefits(run.source("observations"), run.source("areas"), shares),
        RECIPIENTS,
    )


def benefit_recipients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shares: Mapping[int, float] = RELIEF_SHARES,
) -> DataFrame:
    """Publish the weekly jobseekers of each area plus its share of the economy's relief payment recipients."""
    return publish(Run(spark, input_dir, output_dir), shares)
