"""Convert tool-use conversations to ordered, validated, canonical JSON events using only Spark SQL functions.

Linking and ordering run on lightweight event metadata. Texts and arguments are joined back only at the end, so they
are shuffled at most once and never materialized in intermediate results.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    inline_outer,
    isnull,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from areapulse.llm.frames import join_annotations, materialize, aggregate_for_skew_join
from areapulse.llm.tool_schemas import (
    get_failed_check_names,
    parse_strict_json,
    find_schema_violations,
)

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOL_ROLE = "tool"

_MAX_TURN = (1 << 63) - 1
_EVENT_KINDS = ["message", "call", "result"]
_MESSAGE, _CALL, _RESULT = range(3)
# Composite key of an input row. Its call events use their array index, and the row's own event sorts before them.
_ROW_KEYS = ("conv_id", "turn", "message")
_ROW_EVENT_INDEX = -1


def link_tool_calls(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Expand ``MESSAGE_SCHEMA`` rows into one row per message, call and result, linking each result to its call.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. A message with role ``tool`` is a result,
    matched by ``tool_call_id`` to a call anywhere in the same conversation. Events are sorted topologically:
    a message, its calls without dependencies, their results, the calls that depend on those, and so on.

    Returns ``conv_id``, the zero-based ``position`` in the conversation, the original ``turn``, ``kind``, ``call_id``,
    the event as compact ``json`` with sorted keys, and a sorted ``problems`` array. Possible problems are schema
    violations, ``invalid_json``, ``unknown_tool``, ``missing_id``, ``repeated_id`` (results link to the first call),
    ``no_result``, ``several_results``, ``cycle``, ``unmet_dependency`` (on a missing or later call),
    and ``no_call`` for an unmatched result, which stays at its original turn.

    Only exact duplicate rows are dropped. Null turns sort last, messages within a turn are ordered by content hash,
    and null conversation ids form one conversation. Null roles and texts become JSON nulls. Other columns are ignored,
    and empty input produces no events. Conversations can be any length, since no task has to hold an entire one.
    """
    hashed_df = _with_message_hash(messages_df)
    metadata_df = materialize(_extract_event_metadata(hashed_df))
    links_df = materialize(_aggregate_call_links(metadata_df)).hint("shuffle_hash")
    annotations_df = materialize(
        _collect_row_annotations(
            _number_events(materialize(_link_events(metadata_df, links_df))),
            _find_blocked_calls(metadata_df, links_df),
        )
    )

    def get_annotation_columns(annotation: Column) -> dict[str, Column]:
        return {"events": annotation["events"], "blocked": annotation["blocked"]}

    has_duplicates = not metadata_df.filter("copies > 1").isEmpty()
    return _serialize_events(
        join_annotations(
            hashed_df,
            annotations_df,
            {name: col(name) for name in _ROW_KEYS},
            get_annotation_columns,
            has_duplicates,
        ),
        tool_schemas,
    )


def _with_message_hash(messages_df: DataFrame) -> DataFrame:
    """Add a content hash as ``message``. Spark's hash skips nulls, so null indicators are hashed as well."""
    content_cols = [
        col("role"),
        col("text"),
        to_json("tool_calls"),
        col("tool_call_id"),
    ]
    content_hash = xxhash64(*content_cols, *map(isnull, content_cols)).alias("message")
    return messages_df.select(
        "conv_id", "turn", content_hash, "role", "text", "tool_calls", "tool_call_id"
    )


def _normalize_dependencies(depends_on: Column) -> Column:
    return sort_array(array_distinct(array_compact(coalesce(depends_on, array()))))


def _call_join_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id")).alias("link")


def _event_sort_key() -> Column:
    """Build the event sort key. The ``own`` field breaks ties between multiple results of the same call."""
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn")
    tiebreaker = when(col("kind") == _RESULT, struct(turn, "message")).alias("own")
    return struct(turn, "message", "depth", "kind", "index", tiebreaker)


def _extract_event_metadata(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate the input and explode it into one row per event, omitting texts and arguments.

    A call's depth is the length of its longest dependency chain within the message. For n calls, n iterations resolve
    all depths below n. Only calls in or downstream of a cycle reach depth n.
    """

    def get_parent_positions(dependencies: Column) -> Column:
        return array_remove(
            transform(
                dependencies, lambda call_id: array_position("ids", call_id).cast("int")
            ),
            0,
        )

    def update_depths(depths: Column, _: Column) -> Column:
        def compute_depth(parents: Column) -> Column:
            return coalesce(
                array_max(
                    transform(parents, lambda parent: element_at(depths, parent) + 1)
                ),
                lit(0),
            )

        return transform("parents", compute_depth)

    deduplicated_df = hashed_df.groupBy(
        *_ROW_KEYS,
        col("role").eqNullSafe(TOOL_ROLE).alias("is_result"),
        "tool_call_id",
        coalesce("tool_calls.id", array()).alias("ids"),
        col("tool_calls.name").alias("names"),
        col("tool_calls.depends_on").alias("needs"),
    ).agg(count("*").alias("copies"))
    events_df = (
        deduplicated_df.withColumn("needs", transform("needs", _normalize_dependencies))
        .withColumn("parents", transform("needs", get_parent_positions))
        .withColumn(
            "depths",
            aggregate("parents", array_repeat(lit(0), size("ids")), update_depths),
        )
        .withColumn("index", explode(sequence(lit(_ROW_EVENT_INDEX), size("ids") - 1)))
    )
    index = col("index")
    is_result = col("is_result")
    is_call = index > _ROW_EVENT_INDEX
    depth = get("depths", index)
    return events_df.select(
        *_ROW_KEYS,
        "copies",
        "index",
        when(is_call, _CALL).when(is_result, _RESULT).otherwise(_MESSAGE).alias("kind"),
        _call_join_key(
            when(is_call, get("ids", index)).when(is_result, col("tool_call_id"))
        ),
        get("names", index).alias("name"),
        coalesce(depth, lit(0)).alias("depth"),
        (depth == size("ids")).alias("cycle"),
        array_except(get("needs", index), "ids").alias("elsewhere"),
    )


def _aggregate_call_links(metadata_df: DataFrame) -> DataFrame:
    """Return the ``first`` call and the result count for each call id in a conversation."""
    first_call = F.min(
        when(col("kind") == _CALL, struct(_event_sort_key().alias("place"), "name"))
    ).alias("first")
    result_count = count_if(col("kind") == _RESULT).alias("n_results")
    return aggregate_for_skew_join(
        metadata_df.filter("link.id IS NOT NULL"), "link", first_call, result_count
    )


def _link_events(metadata_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add each event's sort key (``place``) and linking ``problems``. Results inherit the ``name`` of their call."""
    linked_df = metadata_df.filter("link.id IS NOT NULL").join(links_df, "link")
    events_df = linked_df.unionByName(
        metadata_df.filter("link.id IS NULL"), allowMissingColumns=True
    )
    event_key = _event_sort_key()
    first_call_key = col("first.place")
    is_result = col("kind") == _RESULT
    result_key = first_call_key.withField("kind", lit(_RESULT)).withField(
        "own", when(col("n_results") > 1, event_key["own"])
    )
    checks = {
        "cycle": col("cycle"),
        "repeated_id": ~is_result & (first_call_key < event_key),
        "no_call": is_result & first_call_key.isNull(),
        "no_result": col("n_results") == 0,
        "several_results": col("n_results") > 1,
    }
    return events_df.select(
        *_ROW_KEYS,
        "index",
        "kind",
        coalesce(when(is_result, result_key), event_key).alias("place"),
        when(is_result, col("first.name")).alias("name"),
        get_failed_check_names(checks).alias("problems"),
    )


def _find_blocked_calls(metadata_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the index of each call with a cross-message dependency that is missing or occurs later."""
    dependencies_df = metadata_df.withColumn("id", explode("elsewhere")).withColumn(
        "link", _call_join_key(col("id"))
    )
    unmet_df = dependencies_df.join(links_df, "link", "left").filter(
        isnull("first") | (col("first.place") > _event_sort_key())
    )
    return unmet_df.select(*_ROW_KEYS, col("index").alias("blocked"))


def _number_events(events_df: DataFrame) -> DataFrame:
    """Assign sequential positions within each conversation without a window over all of its events.

    Events are counted per bucket (``cell``), with each turn split into 256 buckets by message hash. Prefix sums of the
    counts are computed within each span of 256 turns, and then across spans.
    """

    def exclusive_prefix_sum(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("count")

    bucket_key = struct(
        "conv_id", "place.turn", shiftright("place.message", 56).alias("share")
    )
    bucketed_df = events_df.withColumn("cell", bucket_key)
    span_key = struct("cell.conv_id", shiftright("cell.turn", 8).alias("number"))
    bucket_counts_df = bucketed_df.groupBy("cell").count().withColumn("span", span_key)
    spans_df = bucket_counts_df.groupBy("span").agg(F.sum("count").alias("count"))
    spans_df = spans_df.select(
        "span", exclusive_prefix_sum(["span.conv_id"], "span.number").alias("earlier")
    )
    bucket_offsets_df = bucket_counts_df.join(spans_df, "span").select(
        "cell", (col("earlier") + exclusive_prefix_sum(["span"], "cell")).alias("start")
    )
    position = (
        col("start")
        + row_number().over(Window.partitionBy("cell").orderBy("place"))
        - 1
    )
    return bucketed_df.join(bucket_offsets_df, "cell").withColumn("position", position)


def _collect_row_annotations(events_df: DataFrame, blocked_df: DataFrame) -> DataFrame:
    """Collect the ``events`` and the ``blocked`` call indices for each input row."""
    event_structs_df = events_df.select(
        *_ROW_KEYS,
        struct("index", "kind", "position", "name", "problems").alias("event"),
    )
    combined_df = event_structs_df.unionByName(blocked_df, allowMissingColumns=True)
    return combined_df.groupBy(*_ROW_KEYS).agg(
        collect_list("event").alias("events"), collect_set("blocked").alias("blocked")
    )


def _serialize_events(
    annotated_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Serialize each row's events to JSON and validate call arguments against the tool schemas."""
    index, kind, call, arguments = map(col, ("index", "kind", "call", "arguments"))
    event_cols = {
        "content": when(kind != _CALL, col("text")),
        "call": get("tool_calls", index),
        "blocked": array_contains("blocked", index),
    }
    events_df = annotated_df.select("*", inline_outer("events")).withColumns(event_cols)
    schema_violations = (
        when(call["name"] == tool_name, find_schema_violations(arguments, schema))
        for tool_name, schema in tool_schemas.items()
    )
    checks = {
        "invalid_json": arguments.isNull(),
        "missing_id": call.id.isNull(),
        "unmet_dependency": col("blocked"),
    }
    call_problems = concat(
        "problems",
        get_failed_check_names(checks),
        coalesce(*schema_violations, array(lit("unknown_tool"))),
    )
    fields_by_kind = {
        _MESSAGE: ["content", "role"],
        _CALL: [
            _canonicalize_arguments(arguments, call["arguments"]).alias("arguments"),
            _normalize_dependencies(call["depends_on"]).alias("depends_on"),
            "call.id",
            "call.name",
        ],
        _RESULT: ["content", "name", "role", "tool_call_id"],
    }
    json_exprs = (
        when(kind == event_kind, _to_json_object(*fields_by_kind[event_kind]))
        for event_kind in fields_by_kind
    )
    return events_df.withColumn(
        "arguments", parse_strict_json(call["arguments"])
    ).select(
        "conv_id",
        "position",
        "turn",
        get(lit(_EVENT_KINDS), kind).alias("kind"),
        when(kind == _RESULT, col("tool_call_id"))
        .otherwise(call["id"])
        .alias("call_id"),
        coalesce(*json_exprs).alias("json"),
        sort_array(
            array_distinct(
                when(kind == _CALL, call_problems).otherwise(col("problems"))
            )
        ).alias("problems"),
    )


def _to_json_object(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _canonicalize_arguments(parsed: Column, raw_text: Column) -> Column:
    """Return the canonical arguments, or the raw text if it is invalid JSON. Reparsing normalizes 1e2 to 100."""
    normalized = when(
        raw_text.rlike("[0-9][eE]"), try_parse_json(to_json(parsed))
    ).otherwise(parsed)
    return coalesce(normalized, raw_text.cast("variant"))
