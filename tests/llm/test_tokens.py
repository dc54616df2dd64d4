"""Test the encoder, wavelet shards and sequence packing against the tokenizers library and list-based references."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from areapulse.llm.packing import (
    MIN_FILL,
    partition_by_differencing,
    fit_windows,
    pack_documents,
    build_padded_sequences,
)
from areapulse.llm.token_shards import write_token_shards
from areapulse.llm.tokenizer import Encoder, resolve_tokenizer_path
from areapulse.llm.wavelet import WaveletShard, encode_shard
from tests.llm.corpus import to_multiset, make_docs_df, make_edge_case_docs, make_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r.,'!$#_-|<>09aZsséÉ×÷İıßΣςǅ\u0301\u00a0\u0085\u2003\x00\x1c中😀",
    "  ",
]
FRAGMENTS += ["'ll", "the", "<|endoftext|>"]


def encode_with_reference(
    path: str, texts: list[str | None], eos_id: int, specials_as_text: bool = False
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cached_word_encoding_matches_full_text_encoding(spark, name, specials_as_text):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(10_000)
    ]
    texts += [
        f"{char} {char}a{char}. a{char} {char}" for char in map(chr, range(0x800))
    ] + [None]
    encoder = Encoder(spark, path, 2, specials_as_text)
    assert encode_texts(encoder, texts) == encode_with_reference(
        path, texts, 2, specials_as_text
    )
    assert encode_texts(encoder, [None, ""]) == [[2], [2]]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    path = str(tmp_path / "prefixed.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = ["one, two. three", "", "four"]
    assert encode_texts(Encoder(spark, path, 7), texts) == encode_with_reference(
        path, texts, 7
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.integers(0, 5) | st.sampled_from([255, 256, 70_000, 2**32 - 1]),
        min_size=1,
        max_size=70,
    )
)
def test_shard_queries_match_list_operations(values):
    ids = np.array(values, "<u4")
    shard = WaveletShard(
        pa.BufferReader(
            encode_shard(ids, pa.array([1]), np.array([len(ids)]), block_bits=16)
        )
    )
    assert (
        shard.decode().tolist() == shard.access(np.arange(len(ids))).tolist() == values
    )
    for token in {*values, 4, -1, 2**40}:
        assert shard.occurrences(token).tolist() == [
            pos for pos, value in enumerate(values) if value == token
        ]
        assert shard.count(token, len(ids) // 3, len(ids) - 1) == values[
            len(ids) // 3 : -1
        ].count(token)


def test_rejects_corrupt_shard():
    content = bytearray(
        encode_shard(np.arange(5000, dtype="<u4"), pa.array([1]), np.array([5000]))
    )
    with pytest.raises(ValueError):
        WaveletShard(pa.BufferReader(content[:-3]))
    content[12] ^= 1
    with pytest.raises(zstandard.ZstdError):
        WaveletShard(pa.BufferReader(content)).decode()


def test_shards_store_all_documents_in_order_and_support_queries(spark, tmp_path):
    docs = make_edge_case_docs() + [
        (n * 7 % 100, make_text(n, n * 5)) for n in range(100)
    ]
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    encoder = Encoder(spark, path, 2)
    output_dir = str(tmp_path / "with space")
    shards = write_token_shards(
        make_docs_df(spark, docs), output_dir, encoder, shard_tokens=9000
    )
    rows = shards.documents().orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in docs),
        encode_with_reference(path, [text for _, text in docs], 2),
    )
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert shards.manifest.count() > 5

    stream = [
        (token, row.doc_id, pos)
        for row in rows
        for pos, token in enumerate(unpack_token_ids(row.ids))
    ]
    counts = Counter(token for token, _, _ in stream)
    positions = [0, 9001, len(stream) - 1]
    assert dict(shards.counts([2, 266, 50_000]).collect()) == {
        token: counts[token] for token in (2, 266, 50_000)
    }
    assert dict(shards.tokens_at([-1, *positions, len(stream)]).collect()) == {
        pos: stream[pos][0] for pos in positions
    }
    assert to_multiset(shards.occurrences(2).collect()) == to_multiset(
        (pos, *rest) for pos, (token, *rest) in enumerate(stream) if token == 2
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_docs_df(spark, docs), output_dir, encoder)


def test_shard_offsets_are_contiguous_across_partitions(spark, settings, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = [(n, make_text(n, 20)) for n in range(60)]
    encoder = Encoder(spark, resolve_tokenizer_path(TOKENIZER_FILES[0]), 2)
    rows = (
        write_token_shards(make_docs_df(spark, docs), str(tmp_path), encoder)
        .documents()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_produces_no_shards_or_chunks(spark, tmp_path):
    empty_df = make_docs_df(spark, [])
    encoder = Encoder(spark, resolve_tokenizer_path(TOKENIZER_FILES[0]), 2)
    assert write_token_shards(empty_df, str(tmp_path), encoder).documents().isEmpty()
    assert pack_documents(empty_df, encoder).isEmpty()


def reference_differencing(sizes: list[int], num_windows: int) -> list[int]:
    partials = [[size] + [0] * (num_windows - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        partials.append(
            [
                a + b
                for a, b in zip(
                    sorted(partials.pop()), sorted(partials.pop(), reverse=True)
                )
            ]
        )
    return sorted(load for load in partials[0] if load)


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 50])
def test_differencing_matches_reference(windows):
    sizes = random.Random(windows).sample(range(1, 10**12), 40)
    assert sorted(
        load for load, _ in partition_by_differencing(sizes, windows)
    ) == reference_differencing(sizes, windows)


def test_adds_windows_until_all_chunks_fit():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert [len(fit_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]
    assert fit_windows([], 10) == []
    assert max(map(len, fit_windows([513] * 20_000, 2048))) == 3


def test_packs_each_token_once_with_little_padding(spark):
    docs = make_edge_case_docs(3000) + [(n, make_text(n, n % 83)) for n in range(900)]
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    packed_df = pack_documents(
        make_docs_df(spark, docs),
        Encoder(spark, path, 1),
        256,
        min_fill=0,
        pool_pieces=200,
    )
    chunks = packed_df.orderBy("offset").collect()
    assert to_multiset(
        (row.doc_id, row.start, row.doc_tokens, unpack_token_ids(row.ids))
        for row in chunks
    ) == to_multiset(
        (doc_id, start, len(ids), ids[start : start + 256])
        for (doc_id, _), ids in zip(
            docs, encode_with_reference(path, [text for _, text in docs], 1)
        )
        for start in range(0, len(ids), 256)
    )
    sequences = defaultdict(list)
    for chunk in chunks:
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(chunk.ids) // 4,
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert max(map(len, sequences.values())) <= 256
    assert sum(map(len, sequences.values())) > 0.97 * 256 * len(sequences)
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_padded_sequences(packed_df, 9, 256).collect()
    } == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [9] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


@pytest.mark.parametrize("words", [44, 70, 100])
def test_splits_equal_length_documents_to_meet_min_fill(spark, words):
    docs = [(n, make_text(n, words, vocabulary=10)) for n in range(150)]
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    chunks = (
        pack_documents(make_docs_df(spark, docs, 1), Encoder(spark, path, 1), 256)
        .orderBy("start")
        .collect()
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == dict(
        enumerate(encode_with_reference(path, [text for _, text in docs], 1))
    )
    assert max(
        sequence_lengths.values()
    ) <= 256 and sequence_lengths.total() > MIN_FILL * 256 * (len(sequence_lengths) - 1)
