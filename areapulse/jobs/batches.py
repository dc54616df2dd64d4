"""Batching of feed deliveries for idempotent table writes."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from areapulse.session import stage
from areapulse.sinks.tables import IdempotentStep
from areapulse.sources.observations import (
    SERIES_DAY_KEYS,
    drop_superseded_deliveries,
    undated,
)


class FetchBatches:
    """Feed deliveries split into one batch per ``period``, oldest first.

    ``period`` must be a coarse, non-decreasing function of ``fetched_at``, such as its year.
    The feed is scanned once and partitioned by period, with each period deduplicated to its latest delivery per series
    and day. A batch's step name includes a checksum of those deliveries, so a rerun skips completed periods unless
    they have changed. Empty input yields a single empty batch.
    """

    def __init__(self, deliveries: DataFrame, period: Column):
        # Stage the input because deduplication reads it more than once.
        staged_df = stage(deliveries).withColumn("period", period)
        self._periods = stage(
            drop_superseded_deliveries(staged_df, "period"), partition_by="period"
        )

    def __iter__(self) -> Iterator[tuple[DataFrame, IdempotentStep]]:
        valid_df = self._periods.filter(col("obs_date").isNotNull())
        checksums = sorted(
            valid_df.groupBy("period").agg(bit_xor(xxhash64("obs_id"))).collect()
        )
        for period, checksum in checksums or [(None, None)]:
            df = valid_df.filter(col("period") == period).select(
                *SERIES_DAY_KEYS, "obs_value", "obs_id", "fetched_at"
            )
            yield df, IdempotentStep(f"period {period}, checksum {checksum}")

    def undated(self) -> DataFrame:
        """Return the deliveries excluded from all batches for having no valid date, with a ``problem`` column."""
        return undated(
            self._periods.filter(col("obs_date").isNull()).drop("period", "obs_date")
        )
