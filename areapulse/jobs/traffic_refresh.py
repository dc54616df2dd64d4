"""Incrementally refresh smoothed traffic from new observations, without a full rebuild."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from areapulse.functions.numbers import band_number
from areapulse.jobs.batches import FetchBatches
from areapulse.operators.incremental import RecomputeScope
from areapulse.operators.reshape import union_by_name
from areapulse.operators.series import series_window
from areapulse.plans.overlays import SMOOTHING_WINDOW_ROWS, smoothed_count
from areapulse.run import Run
from areapulse.sinks.tables import IdempotentStep, StoredTable, UpsertedTable
from areapulse.sources.observations import SERIES_KEYS, TRAFFIC, deduplicate_by_series

# The initial load covers everything fetched before the first date. Each date starts a new incremental batch.
REFRESH_STARTS = (date(2022, 8, 1), date(2022, 9, 1))


class SmoothedTraffic:
    """Persisted table of the latest counts and trailing moving averages for each traffic series."""

    def __init__(self, table: StoredTable, series: Sequence[str] = SERIES_KEYS):
        self._series = series
        self._keys = [*series, "obs_date"]
        self.days = UpsertedTable(table, self._keys, sort_by=["obs_date"])

    def refresh(self, updates_df: DataFrame, step: IdempotentStep) -> None:
        """Upsert a batch's latest record per series and day, skipping steps already committed to the table.

        Each series is recomputed only from its earliest date in the batch, and only changed rows are written.
        """
        if not self.days.table.has(step):
            self.days.upsert(
                (
                    self._changes(updates_df)
                    if self.days.table.exists()
                    else self._smooth(updates_df)
                ),
                step,
            )

    def read(self) -> DataFrame:
        return self.days.read().select(*self._keys, "obs_value", "smoothed")

    def _changes(self, updates_df: DataFrame) -> DataFrame:
        scope = RecomputeScope(
            updates_df, self._series, "obs_date", SMOOTHING_WINDOW_ROWS
        )
        previous_cols = {"old_id": col("obs_id"), "old_mean": col("smoothed")}
        existing_df = self.days.read(at_least=scope.with_run_up).withColumns(
            previous_cols
        )
        # The existing row wins ties, so a redelivered duplicate does not count as a change.
        merged_df = deduplicate_by_series(
            union_by_name([existing_df, updates_df]), self._series, tie_break=["old_id"]
        )
        is_unchanged = col("obs_id").eqNullSafe(col("old_id")) & col(
            "smoothed"
        ).eqNullSafe(col("old_mean"))
        return scope.without_run_up(self._smooth(merged_df).filter(~is_unchanged)).drop(
            *previous_cols
        )

    def _smooth(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "smoothed",
            smoothed_count("obs_value", series_window(self._series, "obs_date")),
        )


def traffic_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start_dates: Sequence[date] = REFRESH_STARTS,
) -> DataFrame:
    """Load smoothed traffic, then refresh it batch by batch, recomputing averages affected by late-arriving data."""
    run = Run(spark, input_dir, output_dir)
    traffic = SmoothedTraffic(run.table("smoothed_traffic"))
    observations_df = run.source("observations").filter(TRAFFIC.matches())
    for batch_df, step in FetchBatches(
        observations_df, band_number(to_date("fetched_at"), start_dates)
    ):
        traffic.refresh(batch_df, step)
    return traffic.read()
