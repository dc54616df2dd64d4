"""Data quality checks for source rows that the dashboards would silently drop, average or override."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from areapulse.functions.columns import any_of, evaluate_once
from areapulse.functions.dates import parse_day, parse_year_month
from areapulse.functions.numbers import to_number
from areapulse.operators.reshape import union_by_name
from areapulse.operators.skew import by_series, join_skew_aware
from areapulse.run import Run
from areapulse.session import run_concurrently, stage
from areapulse.sources.mobility import MEASURES
from areapulse.sources.observations import SERIES_KEYS
from areapulse.sources.releases import CODED_SERIES_KEYS

REASONS = ("repeated", "bad_period", "missing_value", "conflicting")


@dataclass(frozen=True)
class QualityRules:
    """Validation rules for a source: series keys, period expression and the value to check for conflicts."""

    series: Sequence[str]
    period: Column
    value: Column
    also_required: Sequence[str] = ()


def get_quality_rules() -> dict[str, QualityRules]:
    """Return the data quality rules, keyed by table name."""
    quarterly_rules = QualityRules(
        CODED_SERIES_KEYS,
        trunc(parse_year_month("period_text"), "quarter"),
        to_number("data_value"),
    )
    location_keys = ("economy_id", "sub_region_1", "sub_region_2", "metro_area")
    return {
        "observations": QualityRules(
            SERIES_KEYS, parse_day("period_text"), col("obs_value")
        ),
        "mobility_reports": QualityRules(
            location_keys, col("report_date"), col("workplaces"), MEASURES
        ),
        "labour_series": quarterly_rules,
        "consent_series": quarterly_rules,
    }


def find_invalid_rows(table: DataFrame, rules: QualityRules) -> DataFrame:
    """Return distinct invalid rows with ``period``, an occurrence count (``copies``) and a flag per violation type."""
    flags = {
        "repeated": col("copies") > 1,
        "bad_period": col("period").isNull(),
        "missing_value": _is_missing_value(rules),
        "conflicting": col("conflicting").isNotNull(),
    }
    return (
        by_series(
            table,
            rules.series,
            partial(_flag_conflicts_in_partition, rules=rules),
            partial(_flag_conflicts_by_join, rules=rules),
        )
        .withColumns(flags)
        .filter(any_of(map(col, REASONS)))
        .select(*table.columns, "period", "copies", *REASONS)
    )


def _is_missing_value(rules: QualityRules) -> Column:
    return any_of(map(isnull, [rules.value, *rules.also_required]))


def _flag_conflicts_in_partition(table: DataFrame, rules: QualityRules) -> DataFrame:
    """Return distinct, potentially invalid rows with ``period``, ``copies`` and ``conflicting`` (true or null)."""
    # Put the hash first in the partition key so the sort avoids most string comparisons.
    window = Window.partitionBy("_hash", *rules.series, "period")
    has_conflict = F.min("_value").over(window) < F.max("_value").over(window)
    return (
        table.withColumn("period", evaluate_once(rules.period))
        .withColumns(
            {"_value": rules.value, "_hash": xxhash64(*rules.series, "period")}
        )
        .withColumns({"_differs": has_conflict, "_rows": count("*").over(window)})
        .filter((col("_rows") > 1) | col("period").isNull() | _is_missing_value(rules))
        .withColumn(
            "conflicting", when(col("_differs") & col("period").isNotNull(), True)
        )
        .groupBy(*table.columns, "period", "conflicting")
        .agg(count("*").alias("copies"))
    )


def _flag_conflicts_by_join(table: DataFrame, rules: QualityRules) -> DataFrame:
    """Like ``_flag_conflicts_in_partition``, for skewed series where one period may be too large for a single task."""
    join_key = struct(*rules.series, "period")
    conflicts = stage(
        table.withColumn("period", evaluate_once(rules.period))
        .withColumn("_value", evaluate_once(rules.value))
        .groupBy(*rules.series, "period")
        .agg(
            (F.min("_value") < F.max("_value")).alias("conflicting"),
            count("*").alias("count"),
        )
        .filter(col("conflicting") & col("period").isNotNull())
        .select(join_key.alias("_key"), "conflicting", "count")
    )
    distinct_df = (
        table.groupBy(table.columns)
        .agg(count("*").alias("copies"))
        .withColumn("period", evaluate_once(rules.period))
        .withColumn("_key", join_key)
    )
    joined = join_skew_aware(
        distinct_df,
        conflicts,
        ["_key"],
        struct(table.columns),
        "left",
        group_sizes=conflicts,
    )
    return joined.select(*table.columns, "period", "conflicting", "copies")


def count_violations(
    table: DataFrame, invalid_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Count the rows in ``table`` and the violations in ``invalid_df`` per economy."""
    copies = col("copies")
    violations = invalid_df.groupBy("economy_id").agg(
        F.sum(copies - 1).alias("repeated_rows"),
        F.sum(when(col("bad_period"), copies)).alias("bad_periods"),
        F.sum(when(col("missing_value"), copies)).alias("missing_values"),
        count_distinct(when(col("conflicting"), struct(*rules.series, "period"))).alias(
            "conflicting_keys"
        ),
    )
    return (
        table.groupBy("economy_id")
        .agg(count("*").alias("row_count"))
        .join(violations, "economy_id", "left")
        .fillna(0)
    )


def _check_table(run: Run, name: str, rules: QualityRules) -> DataFrame:
    table = run.source(name)
    invalid_df = (
        run.table(f"offending_{name}", "reports")
        .replace(find_invalid_rows(table, rules))
        .read()
    )
    return count_violations(table, invalid_df, rules).select(
        lit(name).alias("table_name"), "*"
    )


def source_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per source and economy, and write the invalid rows with their violation flags."""
    run = Run(spark, input_dir, output_dir)
    checks = (
        partial(_check_table, run, name, rules)
        for name, rules in get_quality_rules().items()
    )
    return union_by_name(run_concurrently(spark, *checks))
