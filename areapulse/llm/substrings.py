"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Parsing every document against all others would be quadratic, so a minimizer index selects the candidates. Each window
of words is keyed by its *anchor*: its n-gram of ``seed_words`` words with the smallest hash. Identical windows have
identical anchors. Consecutive windows with the same anchor form a *passage*, and the passages of an anchor form a
*reference block*. Each passage is parsed against the passages in its block that come from earlier documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import compress, count, groupby
from operator import itemgetter, ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from areapulse.llm.batches import (
    rows_to_batches,
    split_batches,
    iter_rows,
    find_run_starts,
    iter_chunk_slices,
)
from areapulse.llm.frames import (
    join_annotations,
    select_keyed_texts,
    row_keys,
    unique_column_name,
    materialize,
    aggregate_for_skew_join,
    text_or_empty,
    with_struct_fields,
)
from areapulse.llm.words import TokenizedTexts

WINDOW_WORDS = 50
BLOCK_PASSAGES = 256

_POSITION_MASK = (1 << 31) - 1
_LONG = pa.int64()
_PASSAGE_SCHEMA = pa.schema(
    {
        "anchor": _LONG,
        "passage": _LONG,
        "doc_id": _LONG,
        "last_id": _LONG,
        "text": pa.string(),
    }
)
_FACTOR_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor", "passage", "from_id", "to_id", "offset", "words", "source_id"], _LONG
    )
)
_SPAN_TYPE = pa.struct({"start": _LONG, "end": _LONG})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_words": _LONG,
        "n_removed": _LONG,
        "spans": pa.list_(_SPAN_TYPE),
        "kept_text": pa.string(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove from ``text`` every run of at least ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``, the
    removed ``spans`` (word positions, end exclusive), and ``kept_text``, the remaining words with spacing preserved.

    Null text has no words and stays null. Rows with a null id are excluded from matching, and rows with the same id
    are not compared, so repetition within a document is retained. Duplicate rows get identical results, and empty
    input gives empty output. Other columns are preserved unless overwritten by a new one.
    """
    factors = find_repeated_factors(docs, window_words, block_passages)
    factors_by_text = factors.groupBy("doc_id", "text_key").agg(
        collect_set(array("start", "words")).alias("factors")
    )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, factor_lists: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        results = (
            map(
                _remove_spans, texts[chunk].to_pylist(), factor_lists[chunk].to_pylist()
            )
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(rows), _REMOVAL_RESULT_TYPE) for rows in results]
        )

    factors_col = unique_column_name(docs, "factors")
    annotated = join_annotations(
        docs,
        materialize(factors_by_text),
        row_keys(),
        lambda annotation: {factors_col: annotation["factors"]},
    )
    result = with_struct_fields(
        annotated, remove_spans_udf(text_or_empty(), factors_col)
    ).drop(factors_col)
    return result.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text"))
    )


def find_repeated_factors(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return each document's long factors: their ``start``, length in ``words``, and a ``source_id`` containing them.

    Factors may overlap. ``block_passages`` limits per-task memory and does not affect which words the factors cover.
    """
    return _compute_factors(
        select_keyed_texts(docs).where("doc_id IS NOT NULL"),
        window_words,
        max(window_words // 3, 1),
        block_passages,
    )


class ReferenceBlock:
    """A sorted suffix index of reference word sequences. Only suffixes long enough to contain a factor are stored."""

    def __init__(self, min_words: int):
        self._min_words = min_words
        self._suffixes: list[tuple[list[bytes], int]] = []

    def add(self, words: list[bytes], source: int) -> None:
        for start in range(len(words) - self._min_words + 1):
            insort(self._suffixes, (words[start:], source))

    def parse(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Greedily find the longest matches, and yield (start, length, source) for each of at least ``min_words``.

        A standard parse resumes at the end of a factor, and would miss a long match that crosses that boundary.
        This one resumes at the first position from which a minimum-length match would extend past it.
        """
        start = 0
        while self._suffixes and start + self._min_words <= len(words):
            length, source = self._longest_match(words[start:])
            if length >= self._min_words:
                yield start, length, source
            start += max(length - self._min_words, 0) + 1

    def _longest_match(self, words: list[bytes]) -> tuple[int, int]:
        index = bisect_left(self._suffixes, (words,))
        return max(
            (
                next(
                    compress(count(), map(ne, words, suffix)),
                    min(len(words), len(suffix)),
                ),
                source,
            )
            for suffix, source in self._suffixes[max(index - 1, 0) : index + 1]
        )


def _compute_factors(
    texts: DataFrame, window_words: int, seed_words: int, block_passages: int
) -> DataFrame:
    """Compute the factors of keyed texts.

    To avoid skew, a block with too many distinct passages (e.g. around a common phrase) is not sent to a single task.
    Its passages are reindexed as texts with whole windows as anchors, which leaves one passage per block.
    """
    occurrences = _locate_shared_passages(texts, window_words, seed_words)
    passages = materialize(_deduplicate_passages(texts, occurrences))
    block_sizes = aggregate_for_skew_join(
        passages, "anchor", F.count("*").alias("size")
    )
    hot_anchors = materialize(block_sizes.where(col("size") > block_passages))
    block_key = when(col("size").isNull(), col("anchor")).otherwise(col("passage"))
    factors = _factorize_passages(
        passages.join(hot_anchors, "anchor", "left"), block_key, window_words
    )
    if seed_words < window_words and not hot_anchors.isEmpty():
        text_key = struct("anchor", "passage").alias("text_key")
        skewed_texts = passages.join(hot_anchors, "anchor", "left_semi").select(
            "doc_id", text_key, "text"
        )
        skewed_factors = _compute_factors(
            skewed_texts, window_words, window_words, block_passages
        )
        factors = factors.union(
            skewed_factors.select(
                "text_key.*", "doc_id", "doc_id", "start", "words", "source_id"
            )
        )
    return (
        occurrences.join(factors, ["anchor", "passage"])
        .where(col("doc_id").between(col("from_id"), col("to_id")))
        .select(
            "doc_id",
            "text_key",
            (col("start") + col("offset")).alias("start"),
            "words",
            "source_id",
        )
    )


def _locate_shared_passages(
    texts: DataFrame, window_words: int, seed_words: int
) -> DataFrame:
    """Locate the passages whose anchor occurs in more than one document, without shuffling any text."""

    def index_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            starts, row_indices = words.leading(
                np.maximum(words.counts - window_words + 1, 0)
            )
            seed_hashes = words.hash(
                np.arange(words.offsets[-1] - seed_words + 1), seed_words
            )
            anchor_positions = _sliding_argmin(
                seed_hashes, window_words - seed_words + 1
            )[starts]
            run_starts = find_run_starts(anchor_positions)
            lengths = (
                np.diff(run_starts, append=len(anchor_positions)) + window_words - 1
            )
            starts, row_indices = starts[run_starts], row_indices[run_starts]
            keys = {
                name: batch[name].take(row_indices) for name in ("doc_id", "text_key")
            }
            hashes = {
                "anchor": seed_hashes[anchor_positions[run_starts]],
                "passage": words.hash(starts, lengths),
            }
            hashes = {name: values.view(np.int64) for name, values in hashes.items()}
            yield pa.record_batch(
                keys
                | {"start": starts - words.offsets[row_indices], "length": lengths}
                | hashes
            )

    key_type = texts.schema["text_key"].dataType.simpleString()
    schema = f"doc_id bigint, text_key {key_type}, start bigint, length bigint, anchor bigint, passage bigint"
    occurrences = materialize(texts.mapInArrow(index_passages, schema))
    anchors = aggregate_for_skew_join(
        occurrences, "anchor", (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return materialize(occurrences.join(anchors.where("shared"), "anchor", "left_semi"))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing high bits. Ties go to the leftmost."""
    minima = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _deduplicate_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its text and the ids of the first and last documents containing it."""

    def extract_passages(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, duplicates in groupby(rows, key=itemgetter(0, 1)):
            doc_id, _, text, spans = next(duplicates)
            words = text.split()
            for start, length, anchor, passage, last_id in spans:
                yield anchor, passage, doc_id, last_id, b" ".join(
                    words[start : start + length]
                )

    first_occurrence = F.min(struct("doc_id", "text_key", "start", "length")).alias(
        "first"
    )
    spans_by_text = (
        occurrences.groupBy("anchor", "passage")
        .agg(first_occurrence, F.max("doc_id").alias("last_id"))
        .groupBy("first.doc_id", "first.text_key")
        .agg(
            collect_list(
                array("first.start", "first.length", "anchor", "passage", "last_id")
            ).alias("wanted")
        )
    )
    source_texts = texts.join(
        materialize(spans_by_text), ["doc_id", "text_key"]
    ).withColumn("text", col("text").cast("binary"))
    return source_texts.mapInArrow(
        lambda batches: rows_to_batches(
            extract_passages(iter_rows(batches)), _PASSAGE_SCHEMA
        ),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )


def _factorize_passages(
    passages: DataFrame, block_key: Column, window_words: int
) -> DataFrame:
    """Parse each block's passages in document order. A factor applies to documents ``from_id`` through ``to_id``."""

    def parse_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, block_rows in groupby(rows, key=itemgetter(0)):
            reference = ReferenceBlock(window_words)
            for doc_id, doc_rows in groupby(block_rows, key=itemgetter(1)):
                doc_passages = [
                    (key, last_id, text.split())
                    for _, _, *key, last_id, text in doc_rows
                ]
                for key, _, words in doc_passages:
                    yield from (
                        (*key, doc_id, doc_id, *factor)
                        for factor in reference.parse(words)
                    )
                for key, last_id, words in doc_passages:
                    reference.add(words, doc_id)
                    if last_id > doc_id:
                        yield from (
                            (*key, doc_id + 1, last_id, *factor)
                            for factor in reference.parse(words)
                        )

    text = col("text").cast("binary")
    blocks = passages.select(
        block_key.alias("block"), "doc_id", "anchor", "passage", "last_id", text
    )
    sorted_blocks = blocks.repartition("block").sortWithinPartitions(
        "block", "doc_id", "passage"
    )
    return sorted_blocks.mapInArrow(
        lambda batches: rows_to_batches(
            parse_blocks(iter_rows(batches)), _FACTOR_SCHEMA
        ),
        from_arrow_schema(_FACTOR_SCHEMA),
    )


def _remove_spans(text: bytes, factors: list[list[int]] | None) -> tuple:
    """Merge factors into spans, and remove the words in those spans along with their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans = []
    for start, n_words in sorted(factors or []):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], start + n_words))
        else:
            spans.append((start, start + n_words))
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    kept_text = b"".join(
        text[byte_start:byte_end]
        for byte_start, byte_end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_starts) - 1,
        sum(end - start for start, end in spans),
        spans,
        kept_text,
    )
