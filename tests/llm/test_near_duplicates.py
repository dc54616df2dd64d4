"""Test near-duplicate grouping against an all-pairs comparison, and its algorithms against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from areapulse.llm.components import EDGE_SCHEMA, connected_components
from areapulse.llm.near_duplicates import group_near_duplicates
from areapulse.llm.open_buckets import find_remaining_edges
from areapulse.llm.superminhash import compute_shingle_sets, compute_signatures
from areapulse.llm.words import GOLDEN_GAMMA, mix64
from areapulse.session import create_small_df
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    make_text,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_connected_components(ids, edges):
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(docs):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    valid_sets = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    labels = reference_connected_components((doc_id for doc_id, _ in docs), edges)
    return [
        (doc_id, len(doc_shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_duplicates(seed, count, length, max_edits):
    rng = random.Random(seed)
    for doc_index in range(count):
        tokens = words(seed, length)
        for edit in range(rng.randint(1, max_edits)):
            tokens[rng.randrange(length)] = f"edit{doc_index % 9}-{edit}"
        yield " ".join(tokens)


def test_groups_match_brute_force(spark):
    texts = [
        text for seed in range(12) for text in make_near_duplicates(seed, 12, 100, 4)
    ]
    texts += [
        " ".join(words("chain", 900)[start : start + 100])
        for start in range(0, 800, 10)
    ]
    texts += [
        f"{make_text('template', 80)} {make_text(n, 5 + n % 15)}" for n in range(100)
    ]
    texts += [
        make_text("edge", 34),
        make_text("edge", 44),
        make_text("under", 33),
        make_text("under", 44),
        "A b",
        "a\nB",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    docs = make_edge_case_docs() + list(
        enumerate(texts + ["one and the same short text"] * 150)
    )
    result_df = group_near_duplicates(make_docs_df(spark, docs), tile_shingles=2000)
    assert to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    ) == to_multiset(brute_force_near_duplicates(docs))
    assert preserves_conflicting_columns(result_df)


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_large_bucket_preserves_connectivity(spark):
    texts = [
        *make_near_duplicates("bucket", 150, 90, 5),
        *(make_text(n, 30) for n in range(30)),
    ]
    shingle_rows = [
        (n, hashes.tobytes())
        for n, hashes in enumerate(compute_shingle_sets(pa.array(texts), 5))
    ]
    shingles_df = create_small_df(spark, shingle_rows, "doc_id bigint, shingles binary")
    edges_df = find_remaining_edges(
        shingles_df.selectExpr("7L AS bucket", "doc_id"),
        create_small_df(spark, [], EDGE_SCHEMA),
        shingles_df,
        75,
        1500,
    )
    expected = {
        doc_id: component
        for doc_id, _, component, _ in brute_force_near_duplicates(
            list(enumerate(texts))
        )
    }
    assert (
        reference_connected_components(range(len(texts)), edges_df.collect())
        == expected
    )


def test_components_span_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(3).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (5000, 5000),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), edges_per_task=80
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in labels.items() if node != root
    )


def signature_without_early_stopping(elements, num_slots):
    signature = [float("inf")] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, random_bits in enumerate(
            mix64(
                element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 40) * (num_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 40) + random_bits % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    hash_sets = [
        mix64(np.arange(size, 2 * size, dtype=np.uint64)) for size in (1, 2, 9, 300)
    ]
    assert compute_signatures(hash_sets, 32).tolist() == [
        signature_without_early_stopping(hashes, 32) for hashes in hash_sets
    ]


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    hashes = mix64(np.arange(600 * 60, dtype=np.uint64)).reshape(600, 60)
    estimates = (
        compute_signatures(list(hashes[:, :45]), 128)
        == compute_signatures(list(hashes[:, 15:]), 128)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.25 / 128
