"""Area-level indicators that combine multiple sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    max_by,
    posexplode,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from areapulse.functions.numbers import from_points
from areapulse.operators.align import as_of_join
from areapulse.operators.reshape import union_by_name
from areapulse.operators.series import series_window, value_at
from areapulse.plans.benefits import build_benefits
from areapulse.plans.consents import annual_consents
from areapulse.plans.employment import employment
from areapulse.plans.key_charts import KeyCharts
from areapulse.plans.labour import labour_force
from areapulse.plans.regions import REGION_KEYS, map_regions_to_areas
from areapulse.plans.spending import get_latest_lines, spending
from areapulse.plans.trade import load_annual_trade
from areapulse.plans.youth import compute_rates_by_location
from areapulse.run import Run
from areapulse.session import materialize, run_concurrently
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.mobility import (
    PLACE_KEYS,
    PLACE_DAY_KEYS,
    area_days,
    read_reports,
    with_area_id,
)
from areapulse.sources.observations import (
    EXTRACTS,
    get_current_values,
    read_observations,
)
from areapulse.sources.releases import read_consents, read_labour
from areapulse.sources.tables import read_table

MAX_LAG_DAYS = 7

SCORECARD = Sheet(
    "area_quarterly_scorecard",
    workbook="scorecard",
    slot=0,
    keys=["area_id"],
    headings={
        "quarter_label": "Quarter",
        "participation_rate": "Participation rate",
        "employment_growth": "Employment growth",
        "neet_rate": "Youth NEET rate",
        "residential_consents": "Residential consents",
        "area_exports": "Exports",
        "consumer_index": "Consumer confidence",
    },
    formats={"B:D": "0.0%", "E": "#,##0", "F": "$#,###", "G": "0.0"},
)


def scorecard(run: Run) -> DataFrame:
    """Return each area's headline indicators for the quarters in which it has a participation rate."""
    labour = read_labour(run.spark, run.input_dir)
    consents = read_consents(run.spark, run.input_dir)
    region_join_keys = [*REGION_KEYS, "quarter_label"]
    area_join_keys = ["area_id", "quarter_label"]

    def materialize_metric(df: DataFrame, column: str, alias: str) -> DataFrame:
        return materialize(df.select(*region_join_keys, col(column).alias(alias)))

    (
        regional_metrics,
        employment_growth,
        neet_rates,
        residential_consents,
        exports,
        confidence,
    ) = run_concurrently(
        run.spark,
        lambda: materialize_metric(
            labour_force(labour), "participation_rate", "participation_rate"
        ),
        lambda: materialize_metric(
            employment(labour), "region_growth", "employment_growth"
        ),
        lambda: materialize_metric(
            compute_rates_by_location(labour), "region_rate", "neet_rate"
        ),
        lambda: materialize_metric(
            annual_consents(consents), "residential", "residential_consents"
        ),
        lambda: materialize(
            load_annual_trade(run, ["exports"]).select(
                *area_join_keys, "obs_date", "area_ports"
            )
        ),
        lambda: KeyCharts(run.source("workbook_files"), ["Confidence"]).confidence(),
    )
    for metric_df in (employment_growth, neet_rates, residential_consents):
        regional_metrics = regional_metrics.join(metric_df, region_join_keys, "left")
    latest_exports = exports.groupBy(area_join_keys).agg(
        max_by("area_ports", "obs_date").alias("area_exports")
    )
    mean_confidence = confidence.groupBy(area_join_keys).agg(
        avg("consumer_index").alias("consumer_index")
    )
    return (
        map_regions_to_areas(regional_metrics, run.source("areas"))
        .join(latest_exports, area_join_keys, "left")
        .join(mean_confidence, area_join_keys, "left")
    )


def area_quarterly_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a quarterly scorecard of labour, youth, construction, trade and confidence indicators per area."""
    run = Run(spark, input_dir, output_dir)
    return run.publish(scorecard(run), SCORECARD)


def compute_recipient_shares(
    recipients: DataFrame, labour_levels: DataFrame, areas: DataFrame
) -> DataFrame:
    """Divide weekly benefit recipients by the labour force of the latest completed quarter as of that week."""
    area_levels = map_regions_to_areas(
        labour_levels.dropna(subset=["active_labour_force"]), areas
    ).select(
        "area_id",
        add_months("quarter", 3).alias("day_after"),
        col("quarter_label").alias("survey_quarter"),
        col("active_labour_force").alias("labour_force"),
    )
    weekly_recipients = recipients.select("area_id", "obs_date", "total_recipients")
    return (
        as_of_join(weekly_recipients, area_levels, ["area_id"], "obs_date", "day_after")
        .drop("day_after")
        .withColumn("recipient_share", try_divide("total_recipients", "labour_force"))
    )


def jobseeker_share_of_labour_force(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each area's weekly benefit recipients as a share of its most recently measured labour force."""
    areas = read_table(spark, input_dir, "areas")
    recipients = build_benefits(read_observations(spark, input_dir), areas)
    return compute_recipient_shares(
        recipients, labour_force(read_labour(spark, input_dir)), areas
    )


def add_weekly_retail_mobility(
    spending_df: DataFrame, reports: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add the area's trailing seven-day mean retail mobility to each dated week of card spending.

    Weekly and daily rows are unioned and aggregated over a range frame per area, which avoids a range join.
    """
    daily_mobility = with_area_id(area_days(reports, ["retail_and_recreation"]), areas)
    dated_weeks = spending_df.dropna(subset=["week_date"]).select(
        "area_id", "week_no", "week_date", "area_change"
    )
    week_window = series_window(["area_id"], "day_no").rangeBetween(-6, 0)
    return (
        union_by_name([dated_weeks, daily_mobility])
        .withColumn("day_no", unix_date(coalesce("week_date", "report_date")))
        .select(
            "area_id",
            "week_no",
            "week_date",
            col("area_change").alias("spending_change"),
            count("retail_and_recreation").over(week_window).alias("mobility_days"),
            from_points(avg("retail_and_recreation").over(week_window)).alias(
                "retail_change"
            ),
        )
        .filter(col("week_no").isNotNull())
    )


def spending_with_mobility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each area's weekly card spending with its retail mobility over the same seven days."""
    areas = read_table(spark, input_dir, "areas")
    lines = materialize(get_latest_lines(read_table(spark, input_dir, "csv_downloads")))
    return add_weekly_retail_mobility(
        spending(lines, areas), read_reports(spark, input_dir), areas
    )


def compute_lagged_correlations(
    reports: DataFrame,
    observations: DataFrame,
    areas: DataFrame,
    max_lag: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Cross-correlate each area's workplace mobility and light traffic at leads and lags up to ``max_lag`` days.

    Both series are unioned and partitioned by place, so pairs for all lags are built and aggregated without a join.
    """
    area_totals = observations.filter(col("label2").isNull())
    traffic = get_current_values(
        area_totals, EXTRACTS["light_traffic"], ["economy_id", "geo"]
    ).select(
        "economy_id",
        col("geo").alias("sub_region_1"),
        col("obs_date").alias("report_date"),
        "obs_value",
    )
    window = series_window(PLACE_KEYS, "day_no")
    lagged_traffic = array(
        *(value_at("obs_value", lag, window) for lag in range(-max_lag, max_lag + 1))
    )
    has_variance = (F.min("workplaces") < F.max("workplaces")) & (
        F.min("traffic") < F.max("traffic")
    )
    stddev_product = stddev_pop("workplaces") * stddev_pop("traffic")
    correlation = try_divide(covar_pop("workplaces", "traffic"), stddev_product)
    place_correlations = (
        union_by_name([area_days(reports, ["workplaces"]), traffic])
        .repartition(*PLACE_KEYS)
        .groupBy(*PLACE_DAY_KEYS)
        .agg(
            F.max("workplaces").alias("workplaces"),
            F.max("obs_value").alias("obs_value"),
        )
        .withColumn("day_no", unix_date("report_date"))
        .withColumn("partners", lagged_traffic)
        .select(
            *PLACE_KEYS, "workplaces", posexplode("partners").alias("index", "traffic")
        )
        .dropna(subset=["workplaces", "traffic"])
        .groupBy(*PLACE_KEYS, (col("index") - max_lag).alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            when(has_variance, correlation).alias("correlation"),
        )
    )
    return with_area_id(place_correlations, areas)


def mobility_traffic_lead_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure whether workplace mobility leads or lags road traffic in each area."""
    areas = read_table(spark, input_dir, "areas")
    return compute_lagged_correlations(
        read_reports(spark, input_dir), read_observations(spark, input_dir), areas
    )
