"""Skew-aware joins and aggregations that preserve parallelism when the data has hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from areapulse.functions.columns import ColumnOrName
from areapulse.session import materialize

MAX_BROADCAST_ROWS = 100_000
SAMPLES_PER_LARGE_GROUP = 100
ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 4_096
# Salt only the largest keys to bound the broadcast size. Any other key holds under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
MAX_ROWS_PER_SERIES = 100_000


def join_skew_aware(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
    group_sizes: DataFrame | None = None,
    members_per_split: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join detail rows to group-level rows, such as areas to their economy's totals, salting skewed keys.

    Equivalent to ``left.join(right, on, how)`` for an inner or left join, but large groups are salted by a hash of
    ``salt_by`` and only their right-side rows are replicated. Spark's skew join optimization does not help here: it
    relies on input size, while these joins have small inputs and large outputs, and it skips a just-aggregated side.

    Pass ``group_sizes`` (the ``on`` columns and a ``count``) if available; otherwise sizes are computed from ``left``.
    It may omit join keys that do not affect group size, such as the period.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"copied rows would show in a {how} join")
    sizes = left.withColumn("count", lit(1)) if group_sizes is None else group_sizes
    group_hash = xxhash64(*(name for name in on if name in sizes.columns))
    large_groups = (
        sizes.groupBy(group_hash.alias("_group"))
        .agg(
            least(
                ceil(F.sum("count") / members_per_split), lit(MAX_SALT_BUCKETS)
            ).alias("_splits")
        )
        .filter(col("_splits") > 1)
        .orderBy(desc("_splits"), "_group")
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = coalesce("_splits", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(large_groups), group_hash == col("_group"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_group", "_splits")

    salted_left = add_salt(left, pmod(xxhash64(salt_by), num_buckets))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_buckets - 1)))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate groups that fit in one task from those that need distributed processing.

    Returns the rows of groups with up to about ``max_rows`` rows, and the remaining rows (None if there are none).
    Sizes are estimated from a small sample to avoid a full shuffle; sampling error affects only which output a whole
    group is assigned to. The keys must not be null.
    """
    fraction = min(1.0, SAMPLES_PER_LARGE_GROUP / max_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    large_keys = sample_counts.filter(col("count") > max_rows * fraction).drop("count")
    if large_keys.isEmpty():
        return df, None
    large_keys = broadcast_if_small(materialize(large_keys))
    return df.join(large_keys, list(keys), "left_anti"), df.join(
        large_keys, list(keys), "left_semi"
    )


def split_large_series(
    rows: DataFrame, series: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into series that fit in one task and the rest (None if there are none). Key matching is null-safe."""
    hashed_df = rows.withColumn("_series", xxhash64(*series))
    small_df, large_df = split_by_group_size(
        hashed_df, ["_series"], MAX_ROWS_PER_SERIES
    )
    return small_df.drop("_series"), (
        None if large_df is None else large_df.drop("_series")
    )


def by_series(
    rows: DataFrame,
    series: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    if_large: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a ``transform`` that treats each series independently, using one small shuffle.

    Grouping by series and day spreads a series across all partitions, repeating its keys in every row.
    Repartitioning by series colocates its rows, so the keys compress well and per-series aggregations and windows
    need no further shuffle. Oversized series use the transform's own shuffles, or ``if_large`` if provided.
    """
    small_df, large_df = split_large_series(rows, series)
    result = transform(small_df.repartition(*series))
    return (
        result
        if large_df is None
        else result.unionByName((if_large or transform)(large_df))
    )
