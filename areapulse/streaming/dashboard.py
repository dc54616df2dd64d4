"""Streaming dashboard tables, published to their workbook slots.

All of them depend on row position, so a late row changes the rows after it. Each stores one row per series and
day as state, and a micro-batch reruns the batch transformation on only the part of each series it can affect.
"""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from areapulse.functions.columns import any_of
from areapulse.jobs.traffic_refresh import SmoothedTraffic
from areapulse.operators.align import join_null_safe, build_year_overlay
from areapulse.operators.incremental import RecomputeScope, get_batch_bounds
from areapulse.operators.reshape import sum_by, union_by_name
from areapulse.operators.skew import join_skew_aware
from areapulse.plans.benefits import RECIPIENTS, combine_benefits
from areapulse.plans.mobility import (
    TREND,
    TREND_MEASURES,
    TREND_WINDOW_ROWS,
    compute_rolling_means,
)
from areapulse.plans.overlays import (
    ARRIVALS,
    BASE_YEAR,
    COUNTER_KEYS,
    CURRENT_YEAR,
    TRAFFIC_SHEETS,
    VEHICLE_TYPES,
)
from areapulse.run import Run
from areapulse.session import materialize, stage
from areapulse.sinks.tables import MergedTable, IdempotentStep, Transform, UpsertedTable
from areapulse.sources.mobility import (
    PLACE_KEYS,
    PLACE_DAY_KEYS,
    filter_area_reports,
    with_area_id,
)
from areapulse.sources.observations import (
    EXTRACTS,
    current,
    get_current_series,
    dated,
    has_labels_of,
    latest_deliveries,
    tag_extracts,
)
from areapulse.streaming.live_table import StreamingTable


class MobilityTrend(StreamingTable):
    """Seven-day mobility trend per area, computed from running sums and counts of each day's reports."""

    name = "mobility_trend"
    source = "mobility_reports"

    def open_state(self) -> None:
        self._days = self.merged_table(
            "days", lambda df: sum_by(df, PLACE_DAY_KEYS), ["report_date"]
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return filter_area_reports(df)

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        count_cols = (
            col(name).isNotNull().cast("bigint").alias(f"{name}_count")
            for name in TREND_MEASURES
        )
        self._days.merge(
            sum_by(
                batch_df.select(*PLACE_DAY_KEYS, *TREND_MEASURES, *count_cols),
                PLACE_DAY_KEYS,
            ),
            step,
        )
        add_area_id = partial(with_area_id, areas=self.run.source("areas"))
        self.publish(
            TREND,
            step,
            lambda: add_area_id(self._changed_tails()),
            lambda: add_area_id(self._smoothed()),
        )

    def read(self) -> DataFrame:
        return self.run.slot(TREND).read()

    def _changed_tails(self) -> DataFrame:
        scope = RecomputeScope(
            self._days.last_batch(), PLACE_KEYS, "report_date", TREND_WINDOW_ROWS
        )
        return scope.without_run_up(self._smoothed(scope.with_run_up))

    def _smoothed(self, prefilter: Transform | None = None) -> DataFrame:
        means = {name: try_divide(name, f"{name}_count") for name in TREND_MEASURES}
        return compute_rolling_means(self._days.read(prefilter).withColumns(means))


class BenefitRecipients(StreamingTable):
    """Benefit recipients per area, computed from the latest jobseeker and relief counts.

    Each batch rewrites an economy's rows from its earliest changed date, because a late relief record shifts the row
    numbers of later days, which may move them to another band.
    """

    name = "benefit_recipients"
    source = "observations"

    def open_state(self) -> None:
        self._counts = self.merged_table(
            "counts", self._keep_current, ["is_relief", "obs_date"]
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(has_labels_of("jobseekers", "relief"))

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        is_relief = EXTRACTS["relief"].matches()
        deliveries_df = dated(batch_df).withColumns(
            {"is_relief": is_relief, "geo": when(~is_relief, col("geo"))}
        )
        self._counts.merge(self._keep_current(deliveries_df), step)
        self.publish(
            RECIPIENTS,
            step,
            partial(self._recipients, self._affected),
            self._recipients,
        )

    def read(self) -> DataFrame:
        return self.run.slot(RECIPIENTS).read()

    def _recipients(self, prefilter: Transform | None = None) -> DataFrame:
        counts_df = materialize(self._counts.read(prefilter))
        return combine_benefits(
            counts_df.filter("NOT is_relief"),
            counts_df.filter("is_relief"),
            self.run.source("areas"),
        )

    def _affected(self, state_df: DataFrame) -> DataFrame:
        batch_df = self._counts.last_batch()
        pruned_df = state_df.filter(
            col("is_relief")
            | (col("obs_date") >= get_batch_bounds(batch_df, "obs_date")[0])
        )
        min_dates_df = batch_df.groupBy("economy_id").agg(
            F.min("obs_date").alias("first_touched")
        )
        return join_skew_aware(pruned_df, min_dates_df, ["economy_id"], "geo").filter(
            "is_relief OR obs_date >= first_touched"
        )

    @staticmethod
    def _keep_current(deliveries_df: DataFrame) -> DataFrame:
        return latest_deliveries(
            deliveries_df, ["economy_id", "is_relief", "geo", "obs_date"]
        )


class _YearOverlay(StreamingTable):
    """Base class for overlays of the current year on the base year. ``_days`` holds a daily ``_VALUE`` per ``_SERIES``.

    Series with a changed date in either year are realigned and rewritten from the first pair containing a changed
    date, since inserting a date shifts all later ones.
    """

    source = "observations"
    _DAY_COLUMNS = {BASE_YEAR: "obs_date", CURRENT_YEAR: f"day_{CURRENT_YEAR}"}
    _SERIES: tuple[str, ...]
    _VALUE: str
    _days: MergedTable | UpsertedTable

    def _changed_pairs(self) -> DataFrame:
        obs_date = col("obs_date")
        min_date_cols = (
            F.min(when(F.year(obs_date) == year, obs_date)).alias(f"first_{year}")
            for year in self._DAY_COLUMNS
        )
        changed_df = stage(
            self._shown_days(self._days.last_batch())
            .groupBy(*self._SERIES)
            .agg(*min_date_cols)
        )
        pairs_df = self._pairs(
            lambda df: join_null_safe(
                self._shown_days(df), changed_df, self._SERIES, "left_semi"
            )
        )
        is_affected = any_of(
            col(name) >= col(f"first_{year}")
            for year, name in self._DAY_COLUMNS.items()
        )
        return join_null_safe(pairs_df, changed_df, self._SERIES).filter(is_affected)

    def _pairs(self, prefilter: Transform) -> DataFrame:
        daily_df = self._days.read(
            lambda state_df: prefilter(state_df).repartition(*self._SERIES)
        )
        return build_year_overlay(
            daily_df, self._SERIES, "obs_date", self._VALUE, BASE_YEAR, [CURRENT_YEAR]
        )

    def _shown_days(self, daily_df: DataFrame) -> DataFrame:
        year_ranges = (
            (date(year, 1, 1), date(year, 12, 31)) for year in self._DAY_COLUMNS
        )
        return daily_df.filter(
            any_of(col("obs_date").between(*bounds) for bounds in year_ranges)
        )


class TrafficOverlays(_YearOverlay):
    """Light and heavy traffic overlays. Each batch first recomputes the smoothed counts it affects."""

    name = "traffic_overlays"
    _SERIES = (*COUNTER_KEYS, "vehicles")
    _VALUE = "smoothed"

    def open_state(self) -> None:
        self._traffic = SmoothedTraffic(self.stored_table("smoothed"), self._SERIES)
        self._days = self._traffic.days

    def relevant(self, df: DataFrame) -> DataFrame:
        return tag_extracts(
            df,
            {kind: EXTRACTS[f"{kind}_traffic"].matches() for kind in VEHICLE_TYPES},
            "vehicles",
        )

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        self._traffic.refresh(
            stage(get_current_series(batch_df, series=self._SERIES)), step
        )
        get_changed_rows = cache(lambda: materialize(self._changed_pairs()))
        get_all_rows = cache(lambda: materialize(self._pairs(self._shown_days)))
        for sheet in TRAFFIC_SHEETS:
            self.publish(sheet, step, get_changed_rows, get_all_rows)

    def read(self) -> DataFrame:
        labels = (
            lit(EXTRACTS[f"{kind}_traffic"].label1).alias("label1")
            for kind in VEHICLE_TYPES
        )
        sheet_dfs = (self.run.slot(sheet).read() for sheet in TRAFFIC_SHEETS)
        return union_by_name(
            [df.select(label, "*") for label, df in zip(labels, sheet_dfs)]
        )


class ArrivalsOverlay(_YearOverlay):
    """Border arrivals overlay per economy, built from the latest count for each day of the base and current years."""

    name = "arrivals_overlay"
    _SERIES = ("economy_id",)
    _VALUE = "obs_value"

    def open_state(self) -> None:
        keep_latest = partial(latest_deliveries, keys=[*self._SERIES, "obs_date"])
        self._days = self.merged_table("days", keep_latest, ["obs_date"])

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(has_labels_of("arrivals"))

    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        self._days.merge(
            self._shown_days(current(batch_df, EXTRACTS["arrivals"], self._SERIES)),
            step,
        )
        self.publish(
            ARRIVALS, step, self._changed_pairs, partial(self._pairs, self._shown_days)
        )

    def read(self) -> DataFrame:
        return self.run.slot(ARRIVALS).read()


def stream_mobility_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each area's seven-day mobility trend, handling late, duplicate and restated reports."""
    return MobilityTrend(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_benefit_recipients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each area's benefit table by joining jobseeker and relief deliveries."""
    return BenefitRecipients(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_traffic_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the light and heavy traffic overlays, handling arbitrarily late data."""
    return TrafficOverlays(Run(spark, input_dir, output_dir), source_dir).catch_up()


def stream_arrivals_overlay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the border arrivals overlay, handling arbitrarily late data."""
    return ArrivalsOverlay(Run(spark, input_dir, output_dir), source_dir).catch_up()
