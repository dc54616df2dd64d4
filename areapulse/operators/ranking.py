"""Compute exact ranks within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log1p, signum

# Buckets are log-scaled, so a few million cover the full range of doubles.
BUCKETS_PER_LOG_UNIT = 4_096


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's distinct values in descending order. Ties share a rank and leave a gap, as in SQL ``RANK``.

    Returns the group and value columns with ``rank`` and ``group_size``, both based on row counts in ``df``.
    Ties are first aggregated into one row. Values are then ranked within narrow buckets and offset by the row count
    of all higher buckets, so no task has to sort a whole group. Group keys and values must not be null.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*group_cols, value_col).count().withColumn("_band", bucket)
    )

    def count_preceding_rows(keys: Sequence[str], order_col: str):
        window = (
            Window.partitionBy(*keys)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(window) - col("count")

    bucket_offsets = (
        df.groupBy(*group_cols, bucket.alias("_band"))
        .count()
        .select(
            *group_cols,
            "_band",
            count_preceding_rows(group_cols, "_band").alias("_above"),
            F.sum("count").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    rank = col("_above") + count_preceding_rows([*group_cols, "_band"], value_col) + 1
    return value_counts.join(bucket_offsets, [*group_cols, "_band"]).select(
        *group_cols, value_col, rank.alias("rank"), "group_size"
    )
