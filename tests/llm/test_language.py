"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import unicodedata
from collections import Counter

import pytest

from areapulse.llm.language import identify_languages, learn_profiles
from areapulse.llm.queries import language_report, read_corpus_table
from areapulse.session import create_small_df
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the dog wakes."),
    ("en", "Where there is a will there is a way"),
    ("de", "Über sieben Brücken musst du gehen; der Weg ist schön und weit."),
    ("el", "Ο ήλιος λάμπει πάνω από τη θάλασσα."),
    ("none", "123"),
    ("none", None),
    (None, "unlabelled"),
]


def top_ngrams(texts, ranks):
    counts = Counter()
    for text in filter(lambda text: any(map(str.isalpha, text or "")), texts):
        letters = "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        )
        padded = f" {' '.join(letters.split())} "
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :ranks
    ]


def predict_nearest_language(text, profiles, ranks, penalty):
    doc_ngrams = top_ngrams([text], ranks)
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(doc_ngrams)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return (
        (language, round(1 - distance / (penalty * len(doc_ngrams)), 9))
        if doc_ngrams
        else ("und", 0.0)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string").repartition(2)
    )


def test_profiles_and_scores_match_reference(spark):
    profiles = learn_profiles(make_labelled_df(spark, LABELLED_TEXTS), ranks=80)
    languages = ("de", "el", "en")
    assert profiles == {
        language: top_ngrams(
            [text for label, text in LABELLED_TEXTS if label == language], 80
        )
        for language in languages
    }
    docs = make_edge_case_docs() + list(
        enumerate(["the dog", "SCHÖN!", "θάλασσα", "12 + 3", "\u0301", "中文", "a"])
    )
    result_df = identify_languages(make_docs_df(spark, docs), profiles, ranks=30)
    rows = result_df.collect()
    expected = (
        (doc_id, *predict_nearest_language(text, profiles, 30, 80))
        for doc_id, text in docs
    )
    assert to_multiset(
        (row.doc_id, row.lang_pred, round(row.score, 9)) for row in rows
    ) == to_multiset(expected)
    assert {row.doc_id for row in rows if row.accepted} & set(range(6)) == {0, 1, 2}
    assert preserves_conflicting_columns(result_df)


def test_empty_profiles_reject_only_texts_without_letters(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    rows = (
        identify_languages(make_docs_df(spark, [(1, "word"), (2, "42")]), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score, row.accepted) for row in rows] == [
        ("und", 0, True),
        ("und", 0, False),
    ]
    assert identify_languages(make_docs_df(spark, []), profiles).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(make_labelled_df(spark, LABELLED_TEXTS), max_languages=2)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = language_report(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
