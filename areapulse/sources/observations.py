"""The statistics feed: series keys, dashboard extracts, and deduplication to the latest delivery per series and day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from areapulse.functions.columns import all_of, any_of, evaluate_once
from areapulse.functions.dates import parse_day
from areapulse.operators.series import series_window
from areapulse.operators.skew import by_series, split_large_series
from areapulse.sources.tables import read_table

SERIES_KEYS = ("economy_id", "resource_id", "geo", "label1", "label2", "measure_name")
SERIES_DAY_KEYS = (*SERIES_KEYS, "obs_date")
DELIVERY_COLUMNS = ("obs_value", "obs_id", "fetched_at")
INVALID_DAY = "invalid day"


@dataclass(frozen=True)
class Extract:
    """Filter criteria for a subset of the feed. Unset fields are not filtered on."""

    resource_id: str | None = None
    label1: str | None = None
    measure_name: str | None = None
    since: date | None = None

    def matches(self) -> Column:
        """Return the filter condition for dated observations. Its label predicates are pushed down to the scan."""
        condition = col("obs_date") >= self.since if self.since else lit(True)
        for column in ("resource_id", "label1", "measure_name"):
            if (filter_value := getattr(self, column)) is not None:
                condition &= col(column) == filter_value
        return condition


WHOLE_FEED = Extract()

# The feed's codes and labels for the data behind each chart, and the earliest date that the chart needs.
FIRST_TRADE_MONTH = date(2006, 4, 1)
TRAFFIC = Extract("CPTRA5")
CARGO = Extract("OSC1.1")
EXTRACTS = {
    "jobseekers": Extract("CPBEN7"),
    "relief": Extract("CPINC5", "Total number of recipients of CIRP"),
    "exports": Extract(
        "OSC1.1", "Exports", "Free on board value", since=FIRST_TRADE_MONTH
    ),
    "imports": Extract(
        "OSC1.1",
        "Imports",
        "Cost, insurance and freight value",
        since=FIRST_TRADE_MONTH,
    ),
    "light_traffic": Extract("CPTRA5", "Light vehicles"),
    "heavy_traffic": Extract("CPTRA5", "Heavy vehicles"),
    "arrivals": Extract(
        None, "Total", "Border crossings - arrivals", since=date(2019, 1, 1)
    ),
}
ALL_CARGO = "Total All Cargo"


def has_labels_of(*extracts: str) -> Column:
    """Return whether a raw delivery matches any named extract, ignoring dates. Supports predicate pushdown."""
    return any_of(replace(EXTRACTS[name], since=None).matches() for name in extracts)


def read_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all stored deliveries."""
    return read_table(spark, input_dir, "observations")


def with_obs_date(observations: DataFrame) -> DataFrame:
    """Add ``obs_date``, which is null where the period is not a valid date."""
    return observations.withColumn("obs_date", evaluate_once(parse_day("period_text")))


def dated(observations: DataFrame, extract: Extract = WHOLE_FEED) -> DataFrame:
    """Return the deliveries that match an extract and have a valid ``obs_date``."""
    return with_obs_date(observations).filter(
        col("obs_date").isNotNull() & extract.matches()
    )


def tag_extracts(
    df: DataFrame, conditions: Mapping[str, Column], tag_col: str
) -> DataFrame:
    """Keep rows that match one of the mutually exclusive ``conditions``, and store its name in ``tag_col``."""
    matched_name = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return df.filter(any_of(conditions.values())).withColumn(tag_col, matched_name)


def undated(observations: DataFrame) -> DataFrame:
    """Return the deliveries that ``dated`` drops for an invalid date, with ``problem`` set."""
    return observations.filter(parse_day("period_text").isNull()).withColumn(
        "problem", lit(INVALID_DAY)
    )


def delivery_sort_key() -> Column:
    """Return a numeric sort key that orders deliveries by ``fetched_at``, then ``obs_id``.

    A struct of the two would force a sort-based aggregation; a decimal allows hash aggregation.
    The key reserves a range below all 64-bit ids for the ids assigned to pulled records.
    """
    microseconds = expr(
        "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', fetched_at)"
    )
    return microseconds.cast("decimal(18, 0)") * expr(str(2**65)) + col("obs_id")


def latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = SERIES_DAY_KEYS, *also: Column
) -> DataFrame:
    """Return ``obs_value``, ``obs_id`` and ``fetched_at`` from each key's latest delivery, even if its value is null.

    Any aggregates in ``also`` are computed in the same pass.
    """
    return (
        deliveries.withColumn("_order", evaluate_once(delivery_sort_key()))
        .groupBy(*keys)
        .agg(
            max_by("obs_value", "_order").alias("obs_value"),
            max_by("obs_id", "_order").alias("obs_id"),
            F.max("fetched_at").alias("fetched_at"),
            *also,
        )
    )


def deduplicate_by_series(
    deliveries: DataFrame,
    series: Sequence[str] = SERIES_KEYS,
    also_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep the full row of the latest delivery per series, day and ``also_by`` value, plus all undated rows.

    This takes one shuffle by series and one sort by day, both of which downstream windows over the series reuse.
    Each series must fit in one task. As in ``latest_deliveries``, a delivery with a null ``fetched_at`` or ``obs_id``
    contributes no value.
    """
    has_sort_key = col("fetched_at").isNotNull() & col("obs_id").isNotNull()
    window = series_window(
        series, "obs_date", *also_by, "fetched_at", "obs_id", *tie_break
    )
    same_day = lead("obs_date").over(window) == col("obs_date")
    same_extra_keys = (
        lead(name).over(window).eqNullSafe(col(name)) for name in also_by
    )
    return (
        deliveries.withColumns(
            {name: when(has_sort_key, col(name)) for name in DELIVERY_COLUMNS}
        )
        .withColumn("_superseded", all_of([same_day, *same_extra_keys]))
        .filter("_superseded IS NOT TRUE")
        .drop("_superseded")
    )


def current(
    observations: DataFrame,
    extract: Extract = WHOLE_FEED,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the current observation for each series and day. ``series`` lists the series key columns."""
    return latest_deliveries(dated(observations, extract), [*series, "obs_date"])


def get_current_series(
    observations: DataFrame, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the rows of ``current``, partitioned by series and sorted by day, for operations over entire series.

    Only series that are too large for one task are pre-aggregated to one row per day before the shuffle.
    """
    keys = [*series, "obs_date"]
    small_series, large_series = split_large_series(observations, series)
    deliveries = dated(small_series).select(*keys, *DELIVERY_COLUMNS)
    if large_series is not None:
        deliveries = deliveries.unionByName(current(large_series, series=series))
    return deduplicate_by_series(deliveries, series)


def latest_of_batches(batches: DataFrame) -> DataFrame:
    """Return the current observation for each series and day across several batches."""
    return by_series(batches, SERIES_KEYS, latest_deliveries)


def drop_superseded_deliveries(observations: DataFrame, *also_by: str) -> DataFrame:
    """Drop superseded deliveries in a single shuffle, keeping all undated deliveries.

    The result has the feed's columns and ``obs_date``. Columns in ``also_by`` are added to the deduplication key.
    """
    is_undated = col("obs_date").isNull()

    def parse_dates(df: DataFrame) -> DataFrame:
        return with_obs_date(df).withColumn(
            "period_text", when(is_undated, col("period_text"))
        )

    def aggregate_latest(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("undated_id", when(is_undated, col("obs_id")))
        keys = [*SERIES_DAY_KEYS, *also_by, "undated_id", "period_text"]
        return (
            latest_deliveries(keyed_df, keys, count_if(is_undated).alias("copies"))
            .withColumn("copies", explode(sequence(lit(1), greatest("copies", lit(1)))))
            .drop("undated_id", "copies")
        )

    small_series, large_series = split_large_series(observations, SERIES_KEYS)
    deduplicated_df = deduplicate_by_series(
        parse_dates(small_series), SERIES_KEYS, also_by
    )
    if large_series is not None:
        deduplicated_df = deduplicated_df.unionByName(
            aggregate_latest(parse_dates(large_series))
        )
    period_text = coalesce(col("obs_date").cast("string"), "period_text")
    return deduplicated_df.withColumn("period_text", period_text).select(
        *observations.columns, "obs_date"
    )


def get_current_values(
    observations: DataFrame,
    extract: Extract = WHOLE_FEED,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the current observations that have a non-null value."""
    return current(observations, extract, series).filter(col("obs_value").isNotNull())
