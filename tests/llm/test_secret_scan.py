"""Test secret scanning against a reference implementation using Python's re module. All credentials are fake."""

import hashlib
import re

from pyspark.sql.functions import col

from areapulse.llm.queries import secret_report
from areapulse.llm.secret_scan import BASE_RULES, RULES, BlobLedger, Rule, redact
from areapulse.session import create_small_df
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    has_no_python_udfs,
)

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
TEXTS = [
    f'😀 é token = "{HEX}" and {FAKE_ACCESS_KEY}x{FAKE_ACCESS_KEY[:-1]} {HEX[1:]}',
    "PassWord':  'abcdefgh' api_key=1234567 APIKEY:12345678",
    "token=secret: abcdefghijk, to\u212aen=abcdefghijk, secret\t= abcdefghijk",
    f"{HEX}g{HEX}{HEX}",
    f"\ufeff{HEX}\ufeff secret=X{HEX}Y{FAKE_ACCESS_KEY}z {FAKE_ACCESS_KEY}{HEX}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- ghp_"
    + "x" * 36,
    "https://user:madeup@example.org eyJmadeupxx.eyJmadeupxx.madeupmadeupmadeup",
    f"{HEX} " * 20_000,
]


def brute_force_scan(text, rules=RULES):
    findings = (
        (match.start(rule.group), rule_index, rule.kind, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def reference_mask_secrets(text):
    masked_positions = {
        pos for _, start, end in brute_force_scan(text) for pos in range(start, end)
    }
    return text and "".join(
        "*" if pos in masked_positions else char for pos, char in enumerate(text)
    )


def test_findings_and_redaction_match_reference(spark, tmp_path):
    docs = (
        make_edge_case_docs()
        + list(enumerate(TEXTS))
        + [(None, TEXTS[0]), (1, TEXTS[1]), *((n, HEX) for n in range(50, 99))]
    )
    result_df = BlobLedger(spark, str(tmp_path)).scan(make_docs_df(spark, docs))
    rows = result_df.select(
        "doc_id", "findings", redact(col("text"), col("findings"))
    ).collect()
    assert to_multiset(rows) == to_multiset(
        (doc_id, brute_force_scan(text), reference_mask_secrets(text))
        for doc_id, text in docs
    )
    assert {finding.kind for row in rows for finding in row.findings} == {
        rule.kind for rule in RULES
    }
    assert preserves_conflicting_columns(result_df) and has_no_python_udfs(result_df)


def test_reference_scan_matches_known_findings():
    assert brute_force_scan(TEXTS[0]) == [
        ("assign", 13, 45),
        ("hex", 13, 45),
        ("access", 51, 67),
    ]
    assert brute_force_scan(TEXTS[2]) == []


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan_and_count_entries(history, rules):
        ledger = BlobLedger(spark, str(tmp_path))
        versions_df = create_small_df(
            spark, history, "file string, commit int, text string"
        )
        rows = ledger.scan(versions_df, ["file", "commit"], rules).collect()
        assert to_multiset(
            (row.file, row.commit, row.findings) for row in rows
        ) == to_multiset(
            (file, commit, brute_force_scan(text, rules))
            for file, commit, text in history
        )
        return ledger.entries().count()

    history = [("a", 1, TEXTS[0]), ("a", 2, "cleaned"), ("b", 1, TEXTS[0])]
    assert scan_and_count_entries(history, BASE_RULES) == 2 * 3
    assert scan_and_count_entries([*history, ("c", 3, TEXTS[0])], BASE_RULES) == 2 * 3
    assert scan_and_count_entries([*history, ("c", 4, TEXTS[1])], BASE_RULES) == 3 * 3
    assert (
        scan_and_count_entries(history, [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{20,}")])
        == 3 * 3 + 2
    )


def test_empty_input_produces_no_rows(spark, tmp_path):
    assert BlobLedger(spark, str(tmp_path)).scan(make_docs_df(spark, [])).isEmpty()


def test_report_spans_full_assignment_and_validates_value(spark, tmp_path):
    make_docs_df(spark, list(enumerate(TEXTS[:3]))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = ["assign:4:45,hex:13:45,access:51:67", "assign:0:21,assign:39:54", ""]
    counts = [(1, 1, 1), (2, 0, 0), (0, 0, 0)]
    assert sorted(map(tuple, secret_report(spark, str(tmp_path)).collect())) == [
        (
            doc_id,
            *counts[doc_id],
            hashlib.sha256(doc_spans.encode()).hexdigest(),
            doc_spans,
        )
        for doc_id, doc_spans in enumerate(spans)
    ]
