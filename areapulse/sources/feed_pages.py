"""Parse raw responses from the paginated JSON feed: select valid pages, check pull completeness and extract records."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from areapulse.functions.columns import evaluate_once
from areapulse.functions.dates import parse_day
from areapulse.functions.numbers import to_number
from areapulse.operators.reshape import latest
from areapulse.operators.skew import broadcast_if_small, join_skew_aware
from areapulse.session import materialize, stage
from areapulse.sources.observations import SERIES_DAY_KEYS
from areapulse.sources.tables import read_table

# Parse a page's records, and then their fields, as strings so that one malformed value does not affect the others.
PAGE_FIELDS = "value: array<string>, `@odata.nextLink`: string"
RECORD_SCHEMA = """
    ResourceID string, Geo string, Label1 string, Label2 string, Measure string, Period string, Value string,
    Status string"""
STATUS_SCHEMA = "Code string, Revision string"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SUMMARY_COLUMNS = (
    "pull_id",
    "request_url",
    "page_id",
    "fetched_at",
    "is_good",
    "page",
)


def parse_page() -> Column:
    """Parse a response into a page, or null unless the request succeeded and the entire body is one JSON object.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array followed by a random
    sentinel that it cannot forge. The sentinel must be the second element. An unquoted ``NaN`` or ``Infinity`` is not
    valid JSON and invalidates the page.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit("["),
        when(col("http_status") == 200, col("body")),
        lit(f',{{"seal":"{sentinel}"}}]'),
    )
    parsed = from_json(
        wrapped, f"array<struct<{PAGE_FIELDS}, seal: string>>", _STRICT_JSON
    )
    return transform(
        array(parsed), lambda pair: when(get(pair, 1)["seal"] == sentinel, get(pair, 0))
    )[0]


def is_first_page() -> Column:
    return ~col("request_url").contains("$skiptoken")


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with the summary fields needed to determine the pull's state."""
    return _validate_responses(responses).select(*_SUMMARY_COLUMNS)


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Add the ``parsed`` body, an ``is_good`` validity flag, and a ``page`` summary.

    ``page`` is set only if the response is valid and is not a continuation page of a ``$top`` query, which
    requests a single page.
    """
    is_top_query = col("request_url").contains("$top")
    is_valid = col("parsed.value").isNotNull()
    page = struct(
        "fetched_at",
        "page_id",
        when(~is_top_query, col("parsed.`@odata.nextLink`")).alias("link"),
        size("parsed.value").alias("record_count"),
    )
    return responses.withColumn("parsed", evaluate_once(parse_page())).withColumns(
        {
            "is_good": is_valid,
            "page": when(is_valid & (is_first_page() | ~is_top_query), page),
        }
    )


def summarize_requests(summaries: DataFrame, *totals: Column) -> DataFrame:
    """Aggregate to one row per pull and request URL. The accepted ``page`` is the latest valid response, if any."""
    return summaries.groupBy("pull_id", "request_url").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("page").alias("page"), *totals
    )


def with_next_page_id(requests: DataFrame) -> DataFrame:
    """Add ``next_page_id``: the accepted page in the same pull that a page's next link points to."""
    targets = requests.select("pull_id", "request_url", "page.page_id").toDF(
        "pull_id", "link", "next_page_id"
    )
    return requests.withColumn("link", col("page.link")).join(
        targets, ["pull_id", "link"], "left"
    )


def pull_states(requests: DataFrame, *totals: Column) -> DataFrame:
    """Classify each pull as ``no_start``, ``truncated``, ``looping`` or ``complete``, whichever applies first."""
    has_page = col("page").isNotNull()
    has_link = col("link").isNotNull()
    state = (
        when(~bool_or(has_page & is_first_page()), "no_start")
        .when(bool_or(has_link & col("next_page_id").isNull()), "truncated")
        .when(~bool_or(has_page & ~has_link), "looping")
        .otherwise("complete")
    )
    return (
        with_next_page_id(requests)
        .groupBy("pull_id")
        .agg(
            *totals,
            count("page").alias("page_count"),
            coalesce(F.sum("page.record_count"), lit(0)).alias("record_count"),
            state.alias("pull_state"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


class ValidatedPulls:
    """The pulls in a table of responses, validated once so that only complete pulls are used.

    Each body is parsed once, in the task that reads it. Only its typed records and its summary are kept.
    """

    def __init__(self, responses: DataFrame):
        self._responses = responses
        self._entries = stage(parse_page_entries(responses))
        summaries = self._entries.filter(col("request_url").isNotNull())
        self._requests = materialize(summarize_requests(summaries))
        self.states = materialize(pull_states(self._requests))

    def incomplete(self) -> DataFrame:
        """Return the states of incomplete pulls, which must not be used."""
        return self.states.filter(col("pull_state") != "complete")

    def unusable_responses(self) -> DataFrame:
        """Return the deduplicated responses of incomplete pulls, each with its pull's state."""
        pulls = self.incomplete().select("pull_id", "pull_state")
        pages = join_skew_aware(
            self._responses.select("pull_id", "page_id").distinct(),
            pulls,
            ["pull_id"],
            "page_id",
        )
        unusable_pages = broadcast_if_small(stage(pages.drop("pull_id")))
        return self._responses.join(unusable_pages, "page_id").dropDuplicates(
            ["page_id"]
        )

    def records(self) -> DataFrame:
        """Return the typed records from the accepted pages of complete pulls, numbered from 1 within each page."""
        complete_pulls = self.states.filter(col("pull_state") == "complete").select(
            "pull_id"
        )
        accepted_pages = self._requests.filter(col("page").isNotNull()).select(
            "pull_id", "page.copy_no"
        )
        usable_pages = join_skew_aware(
            accepted_pages, complete_pulls, ["pull_id"], "copy_no"
        )
        records = self._entries.filter(col("record_no").isNotNull()).drop(
            "request_url", "page"
        )
        return records.join(stage(usable_pages), "copy_no", "left_semi").drop("copy_no")


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Explode each page's ``value`` array into one row per element, as a ``record`` struct of string fields."""
    elements = pages.select(
        "page_id", posexplode(parse_page()["value"]).alias("index", "text")
    )
    return _with_parsed_record(elements).select("page_id", "record_no", "record")


def parse_page_entries(responses: DataFrame) -> DataFrame:
    """Return one typed row per ``value`` element of each response, or one with a null ``record_no`` if it has none.

    A response's first row also has its ``request_url`` and ``page`` summary. ``copy_no`` distinguishes duplicates.
    """
    validated = _validate_responses(responses).withColumn(
        "copy_no", monotonically_increasing_id()
    )
    is_first_row = coalesce("index", lit(0)) == 0
    return _with_parsed_record(
        validated.select("*", posexplode_outer("parsed.value").alias("index", "text"))
    ).select(
        "page_id",
        "record_no",
        "pull_id",
        "economy_id",
        col("record.ResourceID").alias("resource_id"),
        col("record.Geo").alias("geo"),
        col("record.Label1").alias("label1"),
        col("record.Label2").alias("label2"),
        col("record.Measure").alias("measure_name"),
        col("record.Period").alias("period_text"),
        parse_day("record.Period").alias("obs_date"),
        to_number("record.Value").alias("obs_value"),
        col("record.Status.Code").alias("status_code"),
        col("record.Status.Revision").try_cast("int").alias("status_revision"),
        "fetched_at",
        "copy_no",
        when(is_first_row, col("request_url")).alias("request_url"),
        when(is_first_row, col("page").withField("copy_no", col("copy_no"))).alias(
            "page"
        ),
    )


def _with_parsed_record(elements: DataFrame) -> DataFrame:
    return (
        elements.withColumn("fields", evaluate_once(from_json("text", RECORD_SCHEMA)))
        .withColumn("status", evaluate_once(from_json("fields.Status", STATUS_SCHEMA)))
        .withColumns(
            {
                "record_no": col("index") + 1,
                "record": col("fields").withField("Status", col("status")),
            }
        )
    )


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest pulled value for each series and day, with its fetch time, page id and record number."""
    order_cols = ["fetched_at", "page_id", "record_no"]
    dated_records = records.filter(col("obs_date").isNotNull()).select(
        *SERIES_DAY_KEYS, "obs_value", *order_cols
    )
    return latest(dated_records, SERIES_DAY_KEYS, order_cols)


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Return each pull's state, with counts of its responses, failures, accepted pages and records."""
    requests = summarize_requests(
        summarize_responses(responses).distinct(),
        count("*").alias("responses"),
        count_if(~col("is_good")).alias("failed_responses"),
    )
    totals = [F.sum(name).alias(name) for name in ("responses", "failed_responses")]
    return pull_states(materialize(requests), *totals).drop("last_fetched_at")


def feed_pull_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each pull for completeness, so that a partial download is never published."""
    return audit_pulls(read_table(spark, input_dir, "feed_pages"))
