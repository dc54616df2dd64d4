"""Test the pipeline and reports on a small synthetic corpus with known cases. The credential in it is fake."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from areapulse.llm import queries
from areapulse.llm.frames import materialize
from areapulse.llm.tokenizer import resolve_tokenizer_path
from areapulse.llm.warc_format import format_sha1_digest
from areapulse.session import create_small_df
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import encode_with_reference

COLUMNS = "doc_id bigint, text string, lang string, kept string"
SECRET = 'a password = "madeupvalue" '
TEXTS = {
    1: make_text(1, 200),
    2: make_text(1, 190),
    3: f"{make_text(3, 60)} {make_text('item', 12)}",
    4: SECRET + make_text(4, 60),
    5: " 12\t\t34 \n",
    6: None,
    7: make_text(7, 30_000),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(doc_id, text, "en", "own") for doc_id, text in TEXTS.items()],
            COLUMNS,
        ),
        "benchmark": (
            [(10, make_text("item", 20)), (9, make_text("item", 10))],
            "item_id bigint, text string",
        ),
        "pages": (
            [(1, "urn:a", "é"), (2, None, "é"), (3, None, None)],
            "page_id bigint, url string, html string",
        ),
    }
    for name, table in tables.items():
        create_small_df(spark, *table).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_cleans_documents_and_preserves_columns(spark, folder):
    edge_case_rows = [(8, make_text(8, 50), None, "own")] * 2 + [
        (None, make_text(9, 50), "en", "own")
    ]
    docs_df = with_conflicting_columns(
        queries.read_corpus_table(spark, folder).union(
            create_small_df(spark, edge_case_rows, COLUMNS)
        )
    )
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == columns
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.filter("kept = 'own'").collect())
        )
    assert ids_by_stage == [
        [0, 1, 2, 3, 4, 7, 8, 8],
        [0, 1, 3, 4, 7, 8],
        [0, 1, 4, 7, 8],
        [0, 1, 4, 7, 8],
    ]
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert (texts[1], texts[4]) == (TEXTS[1], TEXTS[4].replace("madeupvalue", "*" * 11))
    assert preserves_conflicting_columns(docs_df)


def test_full_pipeline_packs_cleaned_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        1,
        4,
        7,
    }


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        stage(spark, create_small_df(spark, [], COLUMNS), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def collect_by_id(report_df):
    return {row[0]: row[1:] for row in report_df.collect()}


def test_text_reports(spark, folder):
    passages = collect_by_id(queries.repeated_passage_report(spark, folder))
    assert [passages[n] for n in (2, 5, 6)] == [
        (190, 190, sha256("")),
        (2, 0, sha256("12 34")),
        (0, 0, sha256("")),
    ]
    assert collect_by_id(queries.contamination_report(spark, folder))[3] == (
        72,
        12,
        2,
        sha256("10,9"),
        True,
    )
    assert collect_by_id(queries.secret_report(spark, folder))[4] == (
        1,
        0,
        0,
        sha256("assign:2:25"),
        "assign:2:25",
    )
    assert collect_by_id(queries.near_duplicate_report(spark, folder))[2] == (
        186,
        1,
        False,
    )


def test_archive_and_token_reports(spark, folder):
    page_digest, empty_digest = (
        format_sha1_digest(html.encode()).removeprefix("sha1:") for html in ("é", "")
    )
    expected = {
        1: (2, page_digest, "revisit", 2),
        2: (2, page_digest, "response", None),
        3: (0, empty_digest, "response", None),
    }
    assert collect_by_id(queries.archive_report(spark, folder)) == expected
    doc1_tokens, doc2_tokens = encode_with_reference(
        resolve_tokenizer_path("byte_bpe_50k.json"), [TEXTS[1], TEXTS[2]], 2
    )
    assert collect_by_id(queries.token_shard_report(spark, folder))[2] == (
        len(doc1_tokens),
        len(doc2_tokens),
        crc32(doc2_tokens),
    )
    [doc3_tokens] = encode_with_reference(
        resolve_tokenizer_path("word_bpe_49k.json"), [TEXTS[3]], 1
    )
    assert collect_by_id(queries.packing_report(spark, folder))[3][:4] == (
        0,
        len(doc3_tokens),
        crc32(doc3_tokens),
        len(doc3_tokens),
    )
