"""Test weighted fingerprints against the exact generalised Jaccard similarity."""

import random
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col

from areapulse.llm.fingerprints import (
    SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    estimate_similarity,
)
from areapulse.session import create_small_df
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_text,
    has_no_python_udfs,
)


def compute_similarities(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(col("one"), col("other"))
        ).collect()
    ]


def test_fingerprints_estimate_generalised_jaccard_similarity(spark):
    rng = random.Random(2)
    rows = []
    exact_similarities = []
    for pair_id in range(300):
        left_weights = [rng.lognormvariate(0, 1.5) for _ in range(1 + pair_id % 40)]
        right_weights = [
            weight * rng.choice([1, 1, 1, 0.4, 3, 0][: 2 + pair_id % 5])
            for weight in left_weights
        ]
        for side, weights in enumerate([left_weights, right_weights]):
            rows += [
                (2 * pair_id + side, f"{pair_id}-{term}", weight)
                for term, weight in enumerate(weights)
            ]
        exact_similarities.append(
            sum(map(min, left_weights, right_weights))
            / sum(map(max, left_weights, right_weights))
        )
    fingerprints = dict(
        fingerprint_terms(
            create_small_df(spark, rows, "id int, term string, weight double"), ["id"]
        ).collect()
    )
    estimates = compute_similarities(
        spark,
        [
            (fingerprints[2 * pair_id], fingerprints[2 * pair_id + 1])
            for pair_id in range(300)
        ],
    )
    errors = [
        estimate - exact for estimate, exact in zip(estimates, exact_similarities)
    ]
    assert abs(fmean(errors)) < 0.008
    assert fmean(error**2 for error in errors) < 1.3 * fmean(
        exact * (1 - exact) / SAMPLES for exact in exact_similarities
    )


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    base_text = make_text(1, 900, 200)
    texts = [
        "a b a c",
        "c\ta a\nb ",
        "a b c",
        base_text,
        make_text(1, 600, 200),
        " ".join([base_text] * 4),
    ]
    docs = make_edge_case_docs() + list(enumerate(texts))
    result_df = fingerprint_texts(make_docs_df(spark, docs))
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in set(docs)
    )
    fingerprints = dict(rows)
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert (
        fingerprints[9001]
        == fingerprints[9002]
        == fingerprints[9003]
        != fingerprints[9004]
    )
    pairs = [
        (fingerprints[3], fingerprints[other_id]) for other_id in (3, 4, 5, 9001)
    ] + [(fingerprints[3], None), (None, fingerprints[3])]
    self_score, prefix_score, repeated_score, empty_score, *null_scores = (
        compute_similarities(spark, pairs)
    )
    assert (self_score, empty_score, null_scores) == (1, 0, [None, None])
    assert abs(prefix_score - 2 / 3) < 0.18 and abs(repeated_score - 1 / 4) < 0.16
    assert to_multiset(
        fingerprint_texts(make_docs_df(spark, docs, partitions=1)).collect()
    ) == to_multiset(rows)
    assert has_no_python_udfs(result_df)


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_texts(make_docs_df(spark, [])).isEmpty()
