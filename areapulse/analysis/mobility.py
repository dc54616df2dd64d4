"""Gap filling, rollups, slump detection and percentile bands for daily area mobility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    grouping,
    inline,
    lead,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from areapulse.functions.numbers import from_points, snap_to_zero
from areapulse.operators.series import row_position, series_window
from areapulse.plans.mobility import build_trend
from areapulse.sources.mobility import (
    MEASURES,
    PLACE_KEYS,
    PLACE_DAY_KEYS,
    area_days,
    read_reports,
)
from areapulse.sources.tables import read_table

SLUMP_THRESHOLD = -0.3
RECOVERY_THRESHOLD = -0.1
COMPARISON_DECIMALS = 9
BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Quantile rank error is at most 1/1000 of the area count.
QUANTILE_ACCURACY = 1_000


def fill_gaps(daily_df: DataFrame) -> DataFrame:
    """Forward-fill and interpolate each place and measure daily between its first and last non-null values.

    Each observation is exploded into one row per day until the next observation, which avoids a calendar join.
    """
    window = series_window([*PLACE_KEYS, "measure_name"], "report_date")
    delta = coalesce(col("next_value") - col("carried"), lit(0.0))
    return (
        daily_df.repartition(*PLACE_KEYS)
        .unpivot(list(PLACE_DAY_KEYS), list(MEASURES), "measure_name", "carried")
        .filter(col("carried").isNotNull())
        .withColumn("next_value", lead("carried").over(window))
        .withColumn(
            "span",
            coalesce(datediff(lead("report_date").over(window), "report_date"), lit(1)),
        )
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *PLACE_KEYS,
            "measure_name",
            date_add("report_date", "step").alias("report_date"),
            (col("step") > 0).alias("is_filled"),
            snap_to_zero("carried").alias("carried"),
            snap_to_zero(col("carried") + delta * col("step") / col("span")).alias(
                "interpolated"
            ),
        )
    )


def mobility_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a continuous daily mobility series for each area by filling suppressed and missing days."""
    return fill_gaps(area_days(read_reports(spark, input_dir)))


def roll_up_months(daily_df: DataFrame) -> DataFrame:
    """Compute monthly means per area, per economy and overall, weighting each area-day equally.

    Rows are pre-aggregated by area and month, so only the partial aggregates are expanded to the three grouping sets.
    """
    area_months = daily_df.groupBy(
        trunc("report_date", "month").alias("month_start"), *PLACE_KEYS
    ).agg(
        count("*").alias("days"),
        *(F.sum(name).alias(f"{name}_sum") for name in MEASURES),
        *(count(name).alias(f"{name}_days") for name in MEASURES),
    )
    grouping_sets = [
        ["month_start", *PLACE_KEYS],
        ["month_start", "economy_id"],
        ["month_start"],
    ]
    is_all_economies, is_all_areas = (grouping(name) == 1 for name in PLACE_KEYS)
    geo_level = (
        when(is_all_economies, "all").when(is_all_areas, "economy").otherwise("area")
    )
    return (
        area_months.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            geo_level.alias("geo_level"),
            F.sum("days").alias("area_days"),
            *(
                from_points(
                    try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_days"))
                ).alias(name)
                for name in MEASURES
            ),
        )
        .select("geo_level", *PLACE_KEYS, "month_start", "area_days", *MEASURES)
    )


def mobility_monthly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mean monthly mobility per area, per economy and overall."""
    return roll_up_months(area_days(read_reports(spark, input_dir)))


def find_slump_periods(
    trends: DataFrame,
    slump_threshold: float = SLUMP_THRESHOLD,
    recovery_threshold: float = RECOVERY_THRESHOLD,
) -> DataFrame:
    """Find consecutive days with an area's retail trend at or below ``slump_threshold``, and each recovery date."""
    # Sort by descending date so the next recovery date can be computed as a running minimum.
    desc_window = series_window(["area_id"], desc("report_date"))
    recovery_date = when(col("level") >= recovery_threshold, col("report_date"))
    return (
        trends.withColumn(
            "level", F.round("retail_and_recreation", COMPARISON_DECIMALS)
        )
        .withColumn(
            "recovered_on",
            F.min(recovery_date).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("level") <= slump_threshold)
        .withColumn("spell", date_add("report_date", row_position(desc_window)))
        .groupBy("area_id", "spell")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            count("*").cast("int").alias("spell_days"),
            F.min("retail_and_recreation").alias("lowest"),
            max_by("recovered_on", "report_date").alias("recovered_on"),
        )
        .drop("spell")
    )


def mobility_slump_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find periods when an area's smoothed retail mobility stayed well below baseline, with their recovery dates."""
    return find_slump_periods(
        build_trend(
            read_reports(spark, input_dir), read_table(spark, input_dir, "areas")
        )
    )


def compute_percentile_bands(daily_df: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of each measure across all areas."""
    summaries = [
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("area_count"),
            percentile_approx(
                name, list(BAND_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in MEASURES
    ]
    return (
        daily_df.groupBy("report_date")
        .agg(array(*summaries).alias("summaries"))
        .select("report_date", inline("summaries"))
        .filter(col("area_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(BAND_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_mobility_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily mobility percentiles across all areas, for use as reference bands in per-area charts."""
    return compute_percentile_bands(area_days(read_reports(spark, input_dir)))
