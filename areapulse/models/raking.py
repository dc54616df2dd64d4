"""Reconcile regional labour figures with economy totals using iterative proportional fitting (raking)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    exists,
    first,
    inline,
    lit,
    struct,
    substring,
    zip_with,
)

from areapulse.functions.dates import quarter_label
from areapulse.functions.numbers import from_thousands, subtotal
from areapulse.operators.skew import (
    broadcast_if_small,
    join_skew_aware,
    split_by_group_size,
)
from areapulse.plans.regions import (
    ALL_REGIONS,
    REGION_KEYS,
    code_starts_with,
    compute_regional_means,
)
from areapulse.session import materialize, stage
from areapulse.sources.releases import read_labour

# Series code prefix for each measure. The first three add up to the working-age population.
CODES = {
    "employed": "HLFQ.S2A3",
    "unemployed": "HLFQ.S2B3",
    "not_in_labour_force": "HLFQ.S2C3",
    "population": "HLFQ.S2D3",
}
STATUS_COLUMNS = ("employed", "unemployed", "not_in_labour_force")
TOTAL_COLUMNS = tuple(f"total_{name}" for name in STATUS_COLUMNS)
TABLE_KEYS = ("economy_id", "quarter")

TOLERANCE = 1e-11
MAX_REGIONS_PER_TASK = 100_000
MAX_PASSES_IN_TASK = 200_000
MAX_DISTRIBUTED_PASSES = 1_000


def build_raking_input(series: DataFrame) -> DataFrame:
    """Return the region-quarter rows that have all four measures, joined to their economy's three status totals."""
    valid_df = series.filter(
        code_starts_with(*CODES.values()) & (col("data_value") > 0)
    )
    coded_df = valid_df.withColumn(
        "code", substring("series_reference", 1, len(CODES["employed"]))
    )
    means = compute_regional_means(coded_df, "regional_council", "code", CODES)
    headcounts = materialize(
        means.withColumns({name: from_thousands(name) for name in CODES})
    )
    is_total = col("region_name") == ALL_REGIONS
    totals = (
        headcounts.filter(is_total)
        .select(*TABLE_KEYS, *STATUS_COLUMNS)
        .toDF(*TABLE_KEYS, *TOTAL_COLUMNS)
    )
    return join_skew_aware(
        headcounts.filter(~is_total).dropna(),
        totals.dropna(),
        TABLE_KEYS,
        "region_name",
    )


def rake(df: DataFrame, max_regions: int = MAX_REGIONS_PER_TASK) -> DataFrame:
    """Scale each economy-quarter table to match its status totals and regional population shares.

    Small tables are fitted in batches within tasks. Tables with more than about ``max_regions``
    regions use a distributed fit, which runs one aggregation per iteration.
    """
    small_df, large_df = split_by_group_size(df, TABLE_KEYS, max_regions)
    raked_df = _rake_in_tasks(small_df)
    if large_df is not None:
        raked_df = raked_df.unionByName(_rake_distributed(materialize(large_df)))
    return raked_df.select(
        *REGION_KEYS, quarter_label("quarter").alias("quarter_label"), *STATUS_COLUMNS
    )


def labour_raking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adjust regional labour figures to be consistent with economy totals and regional populations."""
    return rake(build_raking_input(read_labour(spark, input_dir)))


def _apply_factors(regions: DataFrame) -> DataFrame:
    """Weight each region's values by its table's ``factors``, then rescale them to sum to its share of the total."""
    weighted = [
        col(name) * col("factors")[index] for index, name in enumerate(STATUS_COLUMNS)
    ]
    scale = col("population") * col("coverage") / subtotal(*weighted)
    fitted = [
        (value * scale).alias(name) for value, name in zip(weighted, STATUS_COLUMNS)
    ]
    return regions.select(*TABLE_KEYS, "region_name", *fitted)


def _build_target_aggregates() -> list[Column]:
    """Build aggregates for a table's ``totals`` and ``coverage`` (the sum of the totals divided by the population)."""
    totals = [first(name) for name in TOTAL_COLUMNS]
    return [
        array(*totals).alias("totals"),
        (subtotal(*totals) / F.sum("population")).alias("coverage"),
    ]


def _rake_in_tasks(df: DataFrame) -> DataFrame:
    @arrow_udf("array<double>")
    def fit_factors_udf(
        regions: pa.Array, totals: pa.Array, coverage: pa.Array
    ) -> pa.Array:
        rows = regions.flatten()
        table_ids = np.repeat(np.arange(len(regions)), regions.value_lengths())
        cells = np.column_stack([rows.field(name) for name in STATUS_COLUMNS])
        row_targets = (
            rows.field("population").to_numpy() * coverage.to_numpy()[table_ids]
        )
        factors = fit_column_factors(
            cells,
            table_ids,
            row_targets,
            totals.flatten().to_numpy().reshape(-1, len(STATUS_COLUMNS)),
        )
        return pa.array(factors.tolist(), pa.list_(pa.float64()))

    return _apply_factors(
        df.groupBy(*TABLE_KEYS)
        .agg(
            collect_list(struct("region_name", *CODES)).alias("regions"),
            *_build_target_aggregates(),
        )
        .withColumn("factors", fit_factors_udf("regions", "totals", "coverage"))
        .select(*TABLE_KEYS, "factors", "coverage", inline("regions"))
    )


def fit_column_factors(
    cells: np.ndarray,
    table_ids: np.ndarray,
    row_targets: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Fit column factors for stacked tables, skipping each once it converges. ``table_ids`` maps rows to tables."""
    factors = np.ones_like(totals)
    for _ in range(MAX_PASSES_IN_TASK):
        weighted = cells * factors[table_ids]
        fitted = weighted * (row_targets / weighted.sum(axis=1))[:, None]
        active_tables, start_indices, inverse_indices = np.unique(
            table_ids, return_index=True, return_inverse=True
        )
        corrections = totals[active_tables] / np.add.reduceat(fitted, start_indices)
        factors[active_tables] *= corrections
        unconverged = (np.abs(corrections - 1).max(axis=1) > TOLERANCE)[inverse_indices]
        if not unconverged.any():
            return factors
        cells = cells[unconverged]
        table_ids = table_ids[unconverged]
        row_targets = row_targets[unconverged]
    raise ArithmeticError(f"raking did not converge in {MAX_PASSES_IN_TASK} passes")


def _rake_distributed(df: DataFrame) -> DataFrame:
    """Rake using distributed aggregations. Each iteration updates only the factors (one row per table)."""
    factors_df = stage(
        df.groupBy(*TABLE_KEYS).agg(
            *_build_target_aggregates(),
            lit([1.0] * len(STATUS_COLUMNS)).alias("factors"),
        )
    )
    for _ in range(MAX_DISTRIBUTED_PASSES):
        fitted_df = _apply_factors(
            df.join(broadcast_if_small(factors_df), list(TABLE_KEYS))
        )
        sums_df = fitted_df.groupBy(*TABLE_KEYS).agg(
            array(*map(F.sum, STATUS_COLUMNS)).alias("sums")
        )
        corrections = zip_with(
            "totals", "sums", lambda total, fitted_sum: total / fitted_sum
        )
        factors_df = stage(
            factors_df.join(sums_df, list(TABLE_KEYS))
            .withColumn(
                "factors",
                zip_with(
                    "factors",
                    corrections,
                    lambda factor, correction: factor * correction,
                ),
            )
            .withColumn(
                "unfinished",
                exists(
                    corrections, lambda correction: F.abs(correction - 1) > TOLERANCE
                ),
            )
            .drop("sums")
        )
        if factors_df.filter("unfinished").isEmpty():
            return _apply_factors(
                df.join(broadcast_if_small(factors_df), list(TABLE_KEYS))
            )
    raise ArithmeticError(f"raking did not converge in {MAX_DISTRIBUTED_PASSES} passes")
