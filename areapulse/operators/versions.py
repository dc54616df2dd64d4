"""Build SCD Type 2 history from repeated observations of a value, with support for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from areapulse.operators.series import series_window
from areapulse.operators.skew import split_by_group_size
from areapulse.session import materialize

MAX_ROWS_PER_WINDOW = 200_000


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Build one row for each interval in which a key's value is unchanged.

    Returns the keys, a one-based ``version_no``, the value, ``valid_from`` and ``valid_to`` (null for the current version).
    Both keys and values are compared using null-safe equality.
    Each key normally uses one window partition; keys with more than about ``max_rows`` rows are split across tasks.
    """
    records = df.select(
        *keys,
        xxhash64(*keys).alias("_hash"),
        col(time_col).alias("valid_from"),
        col(tiebreak_col).alias("_tie"),
        # Wrap in a struct to distinguish a null value from a missing previous row.
        struct(value_col).alias("_stated"),
    )
    small_df, large_df = split_by_group_size(records, ["_hash"], max_rows)
    versions = _build_versions_by_key(small_df, keys)
    if large_df is not None:
        versions = versions.unionByName(_build_versions_by_chunk(large_df, keys))
    return versions.select(*keys, "version_no", "_stated.*", "valid_from", "valid_to")


def _build_versions_by_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = series_window(["_hash", *keys], "valid_from", "_tie")
    return (
        records.withColumn("_before", lag("_stated").over(key_window))
        .filter(~col("_stated").eqNullSafe(col("_before")))
        .select(
            *keys,
            row_number().over(key_window).alias("version_no"),
            "_stated",
            "valid_from",
            lead("valid_from").over(key_window).alias("valid_to"),
        )
    )


def _build_versions_by_chunk(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build versions in range-partitioned chunks, using one-row chunk summaries to resolve the boundaries."""
    chunk_keys = ["_key", "_chunk"]
    chunk_window = series_window(chunk_keys, "valid_from", "_tie")
    cross_chunk_window = series_window(["_key"], "_chunk")
    chunked_df = materialize(
        records.distinct()
        .select(struct(*keys).alias("_key"), "valid_from", "_tie", "_stated")
        .repartitionByRange("_key", "valid_from", "_tie")
        .withColumn("_chunk", spark_partition_id())
    )
    previous_chunk_values = (
        chunked_df.groupBy(chunk_keys)
        .agg(max_by("_stated", struct("valid_from", "_tie")).alias("_last"))
        .select(*chunk_keys, lag("_last").over(cross_chunk_window).alias("_inherited"))
    )
    changes = materialize(
        chunked_df.join(previous_chunk_values, chunk_keys)
        .withColumn(
            "_before", coalesce(lag("_stated").over(chunk_window), "_inherited")
        )
        .filter(~col("_stated").eqNullSafe(col("_before")))
    )
    version_offset = F.sum("_count").over(
        cross_chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("_count")
    chunk_summaries = (
        changes.groupBy(chunk_keys)
        .agg(count("*").alias("_count"), F.min("valid_from").alias("_start"))
        .select(
            *chunk_keys,
            version_offset.alias("_earlier"),
            lead("_start").over(cross_chunk_window).alias("_next"),
        )
    )
    return changes.join(chunk_summaries, chunk_keys).select(
        "_key.*",
        (col("_earlier") + row_number().over(chunk_window))
        .cast("int")
        .alias("version_no"),
        "_stated",
        "valid_from",
        coalesce(lead("valid_from").over(chunk_window), "_next").alias("valid_to"),
    )
