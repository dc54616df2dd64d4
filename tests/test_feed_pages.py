"""Tests for feed pull validation and record parsing. The malformed response bodies are synthetic."""

from datetime import date

from areapulse.jobs.loads import feed_pages_load
from areapulse.run import Run
from areapulse.sources.feed_pages import feed_pull_audit
from tests.support.build import fetch_time, page_url, response
from tests.support.compare import assert_same_rows


def test_audit_classifies_all_pull_states(spark, inputs):
    top_url = "https://feed.example/o?$top=5"
    retry_response = response(3, 1, None, [{}, {}], fetched_at=fetch_time(1))
    pulls = [
        [
            response(1, 0, 1, [{}]),
            response(2, 1, 7),
            retry_response,
            retry_response,
            response(4, 1, None, http_status=503, fetched_at=fetch_time(2)),
        ],
        [response(5, 1, None)],
        [response(6, 0, 1), response(7, 1, None, http_status=None, body=None)],
        [response(8, 0, 1), response(9, 1, 0)],
        [
            response(10, 0, 1, [{}], request_url=top_url),
            response(11, 1, 2, [{}], request_url=f"{top_url}&$skiptoken=1"),
        ],
    ]
    pages = [
        page | {"pull_id": pull_id}
        for pull_id, pull in enumerate(pulls)
        for page in pull
    ]
    assert_same_rows(
        feed_pull_audit(spark, inputs(feed_pages=pages)),
        [
            (0, 4, 1, 2, 3, "complete"),
            (1, 1, 0, 1, 0, "no_start"),
            (2, 2, 1, 1, 0, "truncated"),
            (3, 2, 0, 2, 0, "looping"),
            (4, 2, 0, 1, 1, "complete"),
        ],
    )


def test_body_must_be_single_json_object_with_value_array(spark, inputs):
    valid_bodies = [
        ' {"value": []}\n',
        '{"value": [1, null, [2]], "@odata.nextLink": null}',
        '{"x": {"value": 1}, "value": []}',
    ]
    invalid_bodies = [
        '{"value": [{"Geo": "x"}',
        '{"value": []',
        '{"value": []} trailing',
        '{"value": []}{"value": []}',
        '{"value": []}}',
        '{"value":[{}]},"x":1',
        '{"value":[{}]},"end":true} junk',
        '{"value":[{}]}] junk',
        '{"value":[{}]},{"seal":"guessed"}',
        '{"value":[{"Value":+INF}]}',
        '{"value":[{"Value":NaN}]}',
        '{"value": [],}',
        "{'value': []}",
        '[{"value": []}]',
        '{"value": {}}',
        '{"value": "[]"}',
        '{"value": null}',
        '{"Value": []}',
        "null",
        "",
    ]
    pages = [
        response(i, 0, None, pull_id=i, body=body)
        for i, body in enumerate(valid_bodies + invalid_bodies)
    ]
    failures_df = feed_pull_audit(spark, inputs(feed_pages=pages)).select(
        "pull_id", "failed_responses"
    )
    assert_same_rows(
        failures_df, enumerate([0] * len(valid_bodies) + [1] * len(invalid_bodies))
    )


def test_load_nulls_only_malformed_fields_and_quarantines_incomplete_pulls(
    spark, inputs, tmp_path
):
    records = [
        {
            "Geo": 'Sø "x"',
            "Period": "2020/02/03",
            "Value": 1.5e3,
            "Status": {"Code": "P", "Revision": 2},
            "Extra": [1],
        },
        {"Status": "final", "Geo": "b", "Period": "Week 5", "Value": " 7 "},
        {"Status": {"Revision": "x", "Code": "R"}, "Value": {"a": 1}, "Geo": ""},
        {"Value": "..", "Geo": "d"},
        17,
        None,
    ]
    incomplete_pull_page = response(2, 0, 1, [{"Geo": "lost"}], pull_id=2)
    input_dir = inputs(
        feed_pages=[response(1, 0, None, records)] * 2 + [incomplete_pull_page] * 2
    )
    loaded_df = feed_pages_load(spark, input_dir, tmp_path)
    assert_same_rows(
        loaded_df.select(
            "record_no",
            "geo",
            "obs_date",
            "obs_value",
            "status_code",
            "status_revision",
        ),
        [
            (1, 'Sø "x"', date(2020, 2, 3), 1500.0, "P", 2),
            (2, "b", None, 7.0, None, None),
            (3, "", None, None, "R", None),
            (4, "d", None, None, None, None),
            (5, None, None, None, None, None),
            (6, None, None, None, None, None),
        ],
    )
    run = Run(spark, input_dir, tmp_path)
    quarantined_df = run.table("feed_pages", "quarantine").read()
    assert_same_rows(
        quarantined_df.select("request_url", "body", "pull_state"),
        [(page_url(0), incomplete_pull_page["body"], "truncated")],
    )
    assert_same_rows(run.table("feed_records", "reports").read(), [(6, 5)])
