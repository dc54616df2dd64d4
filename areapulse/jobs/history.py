"""Feed history: SCD Type 2 versions of each observation and monthly point-in-time snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
)

from areapulse.functions.dates import month_number
from areapulse.operators.series import series_window
from areapulse.operators.versions import build_scd2_history
from areapulse.run import Run
from areapulse.sources.observations import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    dated,
    latest_deliveries,
)
from areapulse.sources.tables import read_table

FIRST_CUTOFF = date(2019, 1, 1)
LAST_CUTOFF = date(2022, 10, 1)


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per delivery that changed the value for its series and date."""
    return build_scd2_history(
        dated(observations), SERIES_DAY_KEYS, "fetched_at", "obs_id", "obs_value"
    )


def feed_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of every observation, with the validity interval of each value."""
    run = Run(spark, input_dir, output_dir)
    return (
        run.table("observation_history")
        .replace(build_revision_history(run.source("observations")))
        .read()
    )


def build_monthly_snapshots(
    observations: DataFrame, start: date = FIRST_CUTOFF, end: date = LAST_CUTOFF
) -> DataFrame:
    """Return each series' latest value as of the beginning of each month from ``start`` to ``end``, inclusive.

    Each value is valid for an interval of cutoffs. Only the latest date per interval can appear in a snapshot, so rows
    are aggregated before the intervals are exploded into cutoffs. This avoids a row per delivery and month.
    """
    num_cutoffs = (end.year - start.year) * 12 + end.month - start.month + 1
    next_cutoff = month_number("fetched_at") + 1 - month_number(lit(start))
    known_from = least(greatest(next_cutoff, lit(0)), lit(num_cutoffs))
    deliveries = dated(observations).withColumn("known_from", known_from)
    revision_window = series_window(SERIES_DAY_KEYS, "known_from")
    intervals = (
        latest_deliveries(deliveries, [*SERIES_DAY_KEYS, "known_from"])
        .repartition(*SERIES_KEYS)
        .withColumn(
            "known_until", lead("known_from", 1, num_cutoffs).over(revision_window) - 1
        )
        .withColumn(
            "final_value",
            last("obs_value").over(
                revision_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        )
        .filter(col("obs_value").isNotNull() & (col("known_from") < num_cutoffs))
        .withColumnRenamed("obs_value", "known_value")
    )
    latest_date_aggs = [
        F.max("obs_date").alias("obs_date"),
        *(
            max_by(name, "obs_date").alias(name)
            for name in ("known_value", "final_value")
        ),
    ]
    return (
        intervals.groupBy(*SERIES_KEYS, "known_from", "known_until")
        .agg(*latest_date_aggs)
        .withColumn("cutoff_no", explode(sequence("known_from", "known_until")))
        .groupBy(
            *SERIES_KEYS,
            add_months(lit(start.replace(day=1)), "cutoff_no").alias("cutoff_date")
        )
        .agg(*latest_date_aggs)
    )


def feed_as_of_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each series' latest value as of the start of every month, along with its final revised value."""
    return build_monthly_snapshots(read_table(spark, input_dir, "observations"))
