"""Streaming tables over the statistics feed: current values, delivery counts, revision alerts and pull states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from areapulse.operators.incremental import within_batch_bounds
from areapulse.operators.reshape import sum_by
from areapulse.operators.skew import by_series, join_skew_aware
from areapulse.run import Run
from areapulse.session import materialize, run_concurrently
from areapulse.sinks.tables import IdempotentStep
from areapulse.sources.feed_pages import (
    pull_states,
    summarize_requests,
    summarize_responses,
)
from areapulse.sources.observations import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    current,
    dated,
    latest_of_batches,
    undated,
    with_obs_date,
)
from areapulse.streaming.live_table import StreamingTable

LATE_THRESHOLD_DAYS = 60
# An alert opens when a revision exceeds 1/20 (5%) of the initial value.
ALERT_DIVISOR = 20
# Maximum number of observation key hashes to broadcast.
MAX_PICKED_OBSERVATIONS = 1_000_000


class CurrentObservations(StreamingTable):
    """The latest value of every observation. Each batch is merged without reading existing state."""

    name = "current_observations"
    source = "observations"

    def open_state(self) -> None:
        self._current = self.merged_table("current", latest_of_batches, ["obs_date"])

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        quarantine = self.run.table("streamed_observations", "quarantine")
        write_quarantine = quarantine.append if step.number else quarantine.replace
        run_concurrently(
            self.run.spark,
            lambda: self._current.merge(
                by_series(batch_df, SERIES_KEYS, current), step
            ),
            lambda: write_quarantine(undated(batch_df).hint("rebalance"), step),
        )

    def read(self) -> DataFrame:
        return self._current.read()


class DeliveryCounts(StreamingTable):
    """Weekly counts of deduplicated deliveries.

    Duplicates share a fetch time, so deduplication only scans the state within the batch's range of fetch dates.
    """

    name = "delivery_counts"
    source = "observations"
    _WEEK = ("economy_id", "resource_id", "week_start")

    def open_state(self) -> None:
        # Batches never overlap here, so there is nothing to combine.
        self._seen = self.merged_table("seen", lambda df: df, ["fetched_on"])
        self._counts = self.merged_table("counts", lambda df: sum_by(df, self._WEEK))

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        flags = {
            "null_values": col("obs_value").isNull(),
            "invalid_days": col("obs_date").isNull(),
            "old_days": datediff("fetched_at", "obs_date") > LATE_THRESHOLD_DAYS,
        }
        flagged_df = with_obs_date(batch_df).withColumns(
            flags | {"fetched_on": to_date("fetched_at")}
        )
        new_df = flagged_df.select(
            "obs_id", "economy_id", "resource_id", "fetched_on", *flags
        ).distinct()
        if self._seen.table.exists():
            new_df = new_df.join(
                self._seen.read().filter(within_batch_bounds(flagged_df, "fetched_on")),
                "obs_id",
                "left_anti",
            )
        self._seen.merge(new_df, step)
        by_week = (
            self._seen.last_batch()
            .withColumn("week_start", trunc("fetched_on", "week"))
            .groupBy(*self._WEEK)
        )
        counts_df = by_week.agg(
            count("*").alias("delivery_count"),
            *(count_if(name).alias(name) for name in flags),
        )
        self._counts.merge(counts_df, step)

    def read(self) -> DataFrame:
        return self._counts.read()


class RevisionAlerts(StreamingTable):
    """Observations whose latest value differs from the initial value by more than the alert threshold.

    An observation needs at least two deliveries to open or close an alert. Each batch reads the state in its date
    range. Small batches narrow that with a semi-join on the key hash; a collision only re-evaluates an extra row.
    Large batches re-evaluate the whole range, since the semi-join would cost another shuffle of the same rows.
    """

    name = "revision_alerts"
    source = "observations"
    state_layout = "-deliveries"

    def open_state(self) -> None:
        self._ends = self.merged_table(
            "ends", lambda df: by_series(df, SERIES_KEYS, self._outermost), ["obs_date"]
        )
        self._alerts = self.upserted_table("alerts", SERIES_DAY_KEYS)

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        self._ends.merge(by_series(batch_df, SERIES_KEYS, self._ends_of), step)
        first_last_df = self._ends.read(at_least=self._touched).filter(
            col("last").isNotNull()
        )
        revisions_df = first_last_df.select(
            *SERIES_DAY_KEYS,
            col("first.obs_value").alias("initial_value"),
            col("last.obs_value").alias("latest_value"),
            col("last.fetched_at").alias("revised_at"),
        )
        is_open = ALERT_DIVISOR * F.abs(
            col("latest_value") - col("initial_value")
        ) > F.abs("initial_value")
        self._alerts.upsert(revisions_df.withColumn("is_open", is_open), step)

    def read(self) -> DataFrame:
        return self._alerts.read().filter("is_open").drop("is_open")

    def _touched(self, state_df: DataFrame) -> DataFrame:
        batch_df = self._ends.last_batch()
        key_hash = xxhash64(*SERIES_DAY_KEYS)
        pruned_df = state_df.filter(within_batch_bounds(batch_df, "obs_date"))
        if batch_df.count() > MAX_PICKED_OBSERVATIONS:
            return pruned_df
        return pruned_df.join(
            broadcast(batch_df.select(key_hash.alias("touched"))),
            key_hash == col("touched"),
            "left_semi",
        )

    def _ends_of(self, batch_df: DataFrame) -> DataFrame:
        delivery_cols = ["fetched_at", "obs_id", "obs_value"]
        valid_df = dated(batch_df).dropna(subset=delivery_cols)
        return self._outermost(
            valid_df.withColumns(
                dict.fromkeys(["first", "last"], struct(*delivery_cols))
            )
        )

    @staticmethod
    def _outermost(df: DataFrame) -> DataFrame:
        """Return the ``first`` and ``last`` delivery of each observation. ``last`` is null if they are the same."""
        first_last_df = df.groupBy(*SERIES_DAY_KEYS).agg(
            F.min("first").alias("first"),
            F.max(coalesce("last", "first")).alias("last"),
        )
        return first_last_df.withColumn(
            "last", when(col("last") != col("first"), col("last"))
        )


class PullStates(StreamingTable):
    """The state of every pull. Each batch's pages are parsed once, and only the affected pulls are re-evaluated."""

    name = "pull_states"
    source = "feed_pages"

    def open_state(self) -> None:
        self._requests = self.merged_table("requests", summarize_requests, ["pull_id"])
        self._states = self.upserted_table("states", ["pull_id"])

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        self._requests.merge(summarize_requests(summarize_responses(batch_df)), step)
        self._states.upsert(
            pull_states(
                materialize(self._requests.read(at_least=self._of_touched_pulls))
            ),
            step,
        )

    def read(self) -> DataFrame:
        return self._states.read()

    def _of_touched_pulls(self, state_df: DataFrame) -> DataFrame:
        pull_ids_df = self._requests.last_batch().select("pull_id")
        pruned_df = state_df.filter(within_batch_bounds(pull_ids_df, "pull_id"))
        return join_skew_aware(
            pruned_df, pull_ids_df.distinct(), ["pull_id"], "request_url"
        )


def stream_feed_current(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the latest value of every observation from feed deliveries."""
    return CurrentObservations(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_delivery_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Track weekly counts of feed deliveries, including how many had null values, had invalid dates or were late."""
    return DeliveryCounts(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_revision_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Track the observations that were revised by more than 5% of their initial value."""
    return RevisionAlerts(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_feed_pulls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Track each pull's state as feed pages arrive, so that complete pulls can be used immediately."""
    return PullStates(Run(spark, input_dir, output_dir), source_dir).catch_up()
