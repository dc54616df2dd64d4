"""Test benchmark contamination detection against a brute-force sliding-window search."""

import re

import pytest

from areapulse.llm.decontamination import mark_contamination
from areapulse.session import create_small_df
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    make_text,
    has_no_python_udfs,
    with_conflicting_columns,
    words,
)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window=10, mismatches=0):
    tokenized_items = [(item_id, split(text)) for item_id, text in items if split(text)]
    windows = [
        (item_id, item_words[start : start + window])
        for item_id, item_words in tokenized_items
        for start in range(max(len(item_words) - window + 1, 1))
    ]
    for doc_id, text in docs:
        doc_words = split(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_window in windows:
            allowed_mismatches = min(mismatches, max(len(item_window) - 3, 0) // 3)
            for start in range(len(doc_words) - len(item_window) + 1):
                doc_window = doc_words[start : start + len(item_window)]
                if (
                    doc_window == item_window
                    or allowed_mismatches
                    and sum(a != b for a, b in zip(doc_window, item_window))
                    <= allowed_mismatches
                ):
                    hit_positions.update(range(start, start + len(item_window)))
                    matched_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def run_mark_contamination(spark, docs, items, **options):
    benchmark_df = with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )
    return mark_contamination(make_docs_df(spark, docs), benchmark_df, **options)


def collect_results(df):
    return to_multiset(
        df.select(
            "doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated"
        ).collect()
    )


def test_finds_all_benchmark_matches(spark):
    items = [
        (10, make_text("a", 25)),
        (9, make_text("a", 12)),
        (9, make_text("a", 12)),
        (2, "ONE"),
        (3, "É_x"),
        (4, "x y z y"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, make_text("twice", 11)),
        (7, " ".join(words("long", 60_000)[-10:])),
    ]
    docs = make_edge_case_docs() + [
        (n, f"{make_text(n, n)} {', '.join(words('a', 25)[n : 2 * n]).upper()}.")
        for n in range(20)
    ]
    docs += [
        (30, "é x"),
        (31, "É-X"),
        (32, "x y z y z y x y z"),
        (33, " ".join(reversed(words("a", 25)))),
    ]
    result_df = run_mark_contamination(spark, docs, items)
    assert collect_results(result_df) == to_multiset(
        brute_force_contamination(docs, items)
    )
    assert preserves_conflicting_columns(result_df) and has_no_python_udfs(result_df)


@pytest.mark.parametrize("mismatches", [0, 1])
def test_handles_frequent_words_across_multiple_blocks(spark, mismatches):
    items = [(n, make_text(n, 5 + n, 3)) for n in range(9)]
    docs = [(n, make_text(-n, 80, 3)) for n in range(60)]
    result_df = run_mark_contamination(
        spark,
        docs,
        items,
        window=8,
        max_mismatches=mismatches,
        block_bytes=3000 * (3 * mismatches + 1),
    )
    assert collect_results(result_df) == to_multiset(
        brute_force_contamination(docs, items, 8, mismatches)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_results(
        run_mark_contamination(spark, [(1, "two words")], [])
    ) == to_multiset([(1, 2, 0, [], [], False)])
    assert run_mark_contamination(spark, [], [(1, "two words")]).isEmpty()
