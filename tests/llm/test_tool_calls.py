"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from areapulse.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls
from areapulse.llm.tool_schemas import parse_strict_json, find_schema_violations
from areapulse.session import create_small_df
from tests.llm.corpus import has_no_python_udfs, with_conflicting_columns

TOOLS = {"get": {"type": "object", "properties": {"n": {"type": "integer"}}}}
SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": ["string", "null"]},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["°C", 1.5, None]},
        "stops": {
            "type": "array",
            "items": {"type": "object", "additionalProperties": {"type": "boolean"}},
        },
    },
}


def make_message(turn, text, *calls, conv=1, role="assistant"):
    return conv, turn, role, text, list(calls) or None, None


def call(call_id, *dependencies, name="get", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def result(turn, call_id, text="ok", conv=1):
    return conv, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    return link_tool_calls(
        with_conflicting_columns(
            create_small_df(spark, rows, MESSAGE_SCHEMA).repartition(3)
        ),
        TOOLS,
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    root_call = call(
        "a", arguments=' {"z": [1.50, {"y": null, "x": "\\u00e9"}],\n "n": 2} '
    )
    rows = [
        make_message(0, 'Say "hi"', role="user"),
        make_message(
            1, None, call("d", "c", "b"), call("b", "a"), call("c", "a"), root_call
        ),
        make_message(2, "again", call("e", "d")),
        *(result(9 - i, call_id) for i, call_id in enumerate("abcde")),
        result(9, "a"),
    ]
    events_df = run_link_tool_calls(spark, rows)
    events = events_df.orderBy("position").collect()
    assert (
        " ".join(f"{row.kind[0]}{row.call_id or ''}" for row in events)
        == "m m ca ra cb cc rb rc cd rd m ce re"
    )
    assert [(row.position, row.problems) for row in events] == [
        (i, []) for i in range(13)
    ]
    assert (
        events[2].json
        == '{"arguments":{"n":2,"z":[1.5,{"x":"é","y":null}]},"depends_on":[],"id":"a","name":"get"}'
    )
    assert (
        events[3].json
        == '{"content":"ok","name":"get","role":"tool","tool_call_id":"a"}'
    )
    for row in events:
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    assert has_no_python_udfs(events_df)


def test_reports_validation_errors_without_dropping_events(spark):
    calls_by_error = {
        "cycle": [
            call("x", "y"),
            call("y", "x"),
            call("behind", "y"),
            call("self", "self"),
        ],
        "unmet_dependency": [call("early", "later", None), call("lost", "absent")],
        "invalid_json": [
            call("cut", arguments='{"n": 1'),
            call("more", arguments="{} {}"),
            call("no", arguments=None),
        ],
        "unknown_tool": [call("other", name="put"), call("nameless", name=None)],
        "type:$.n": [call("typed", arguments='{"n": "1"}')],
    }
    calls = [tool_call for group in calls_by_error.values() for tool_call in group]
    rows = [
        make_message(1, "", *calls),
        *(result(2, tool_call["id"]) for tool_call in calls),
    ]
    rows += [
        make_message(3, "", call("later"), call(None), call("twice")),
        make_message(4, "", call("twice")),
    ]
    rows += [
        result(5, "twice"),
        result(6, "twice"),
        result(7, None),
        result(1, "x", conv=2),
    ]
    events = run_link_tool_calls(spark, rows).collect()
    expected = [
        ("call", tool_call["id"], [error])
        for error, group in calls_by_error.items()
        for tool_call in group
    ] + [
        ("call", "later", ["no_result"]),
        ("call", None, ["missing_id"]),
        ("call", "twice", ["several_results"]),
        ("call", "twice", ["repeated_id", "several_results"]),
        *[("result", "twice", ["several_results"])] * 2,
        ("result", None, ["no_call"]),
        ("result", "x", ["no_call"]),
    ]
    actual = [(row.kind, row.call_id, row.problems) for row in events if row.problems]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(events) == len(rows) + len(calls) + 4


def test_positions_are_contiguous_in_long_and_edge_case_conversations(spark):
    turns = [*range(-300, 1500), *[7] * 600, 2**62, None, None]
    rows = [make_message(turn, f"text {n}") for n, turn in enumerate(turns)]
    rows += [
        make_message(None, None, None, conv=None, role=None),
        make_message(0, "x" * 2_000_000, call("a"), conv=None),
    ]
    events = (
        run_link_tool_calls(spark, [*rows, result(None, "a", conv=None)])
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [row.kind for row in events[:5]] == [
        "message",
        "call",
        "result",
        "message",
        "call",
    ]
    assert [(row.position, row.turn) for row in events[5:]] == list(
        enumerate([*sorted(turns[:-2]), None, None])
    )


def test_removes_only_exact_duplicate_rows(spark):
    similar_rows = [
        make_message(1, "a", role=None),
        make_message(1, None, role="a"),
        make_message(1, "a", call("x", name=None)),
    ]
    similar_rows += [
        make_message(1, "a", call(None, name="x")),
        make_message(1, "a", call(None, name="x", arguments="[]")),
    ]
    events = (
        run_link_tool_calls(spark, similar_rows + similar_rows[:3] * 40)
        .orderBy("position")
        .collect()
    )
    assert sorted(row.kind for row in events) == ["call"] * 3 + ["message"] * 5
    assert [row.position for row in events] == list(range(8))


def test_numbers_are_canonical_and_retried_results_stay_ordered(spark):
    rows = [
        make_message(
            1,
            "",
            call("a", arguments='{"n": 1e2, "m": [100.0, 100]}'),
            call("b", arguments='{"m": 1e999}'),
        )
    ]
    events = (
        run_link_tool_calls(
            spark, rows + [result(turn, "a") for turn in range(9, 1, -1)]
        )
        .orderBy("position")
        .collect()
    )
    assert events[1].json.startswith('{"arguments":{"m":[100,100],"n":100}')
    assert events[1].problems == ["several_results"]
    assert json.loads(events[2].json)["id"] == "b"
    assert [row.turn for row in events[3:]] == list(range(2, 10))


def test_empty_input_produces_no_events(spark):
    assert run_link_tool_calls(spark, []).isEmpty()


def test_schema_violations(spark):
    cases = {
        '{"city": null, "days": 7.0, "unit": "°C", "stops": [{"a": true}, {}]}': [],
        '{"days": 0, "unit": 1.50}': ["required:$.city", "minimum:$.days"],
        '{"city": 5, "days": 7.5, "unit": "K"}': [
            "type:$.city",
            "type:$.days",
            "maximum:$.days",
            "enum:$.unit",
        ],
        '{"city": "", "x": 1}': ["additionalProperties:$"],
        '{"city": "", "stops": [null, {"a": 1}]}': [
            "type:$.stops[]",
            "type:$.stops[].*",
        ],
        '{"city": "", "days": 1e20}': ["maximum:$.days"],
        '{"city": "", "days": true}': ["type:$.days"],
        "[]": ["type:$"],
        "null": ["type:$"],
    }
    texts_df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_schema_violations(parse_strict_json(col("text")), SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="anyOf"):
        find_schema_violations(col("text"), {"anyOf": []})
