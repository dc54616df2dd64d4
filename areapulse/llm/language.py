"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Text is lowercased, and each run of characters other than letters and combining marks is collapsed to a single space.
A profile lists the most frequent 1-, 2- and 3-grams of the normalised text, with ties broken by code point.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from areapulse.llm.batches import (
    sizes_to_offsets,
    split_batches,
    find_run_starts,
    iter_chunk_slices,
)
from areapulse.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"
LANGUAGE_RANKS = 1000
DOCUMENT_RANKS = 300
MAX_LANGUAGES = 1000
MIN_SCORE = 0.15

# Each n-gram is packed into one integer as three 21-bit code points, zero-padded on the right.
_CODE_POINT_BITS = 21

Profiles = Mapping[str, Sequence[str]]


class _NgramCounts(NamedTuple):
    """Sparse n-gram counts per text. ``grams`` holds indices into the sorted ``codes`` array."""

    texts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    codes: np.ndarray


def learn_profiles(
    labelled_df: DataFrame,
    ranks: int = LANGUAGE_RANKS,
    max_languages: int = MAX_LANGUAGES,
) -> Profiles:
    """Return the ``ranks`` most frequent n-grams for each ``lang``, counted over the full ``text`` of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if there are more than ``max_languages`` labels, which bounds the data collected to the driver.
    """

    def count_by_language(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams = _count_ngrams(batch["text"])
            labels = batch["lang"].dictionary_encode()
            label_ids = labels.indices.to_numpy()[ngrams.texts]
            for label_id, label in enumerate(labels.dictionary):
                totals = np.bincount(
                    ngrams.grams, ngrams.counts * (label_ids == label_id)
                ).astype(np.int64)
                nonzero = np.flatnonzero(totals)
                columns = {
                    "lang": pa.repeat(label, len(nonzero)),
                    "code": ngrams.codes[nonzero],
                    "n": totals[nonzero],
                }
                yield pa.record_batch(columns)

    texts_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    totals_df = (
        texts_df.mapInArrow(count_by_language, "lang string, code bigint, n bigint")
        .groupBy("lang", "code")
        .sum("n")
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("sum(n)"), "code")
    ranked_df = totals_df.withColumn("rank", row_number().over(frequency_window))
    codes_by_rank = sort_array(collect_list(struct("rank", "code")))["code"]
    profiles = (
        ranked_df.filter(col("rank") <= ranks)
        .groupBy("lang")
        .agg(codes_by_rank)
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        lang: [_decode_ngram(code) for code in codes]
        for lang, codes in sorted(profiles)
    }


def identify_languages(
    docs_df: DataFrame,
    profiles: Profiles,
    ranks: int = DOCUMENT_RANKS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to each row, based only on its full ``text``.

    The out-of-place distance to a language sums the rank differences between the text's ``ranks`` most frequent
    n-grams and the language's profile; missing n-grams get the maximum penalty. The nearest language is predicted,
    with ties broken by name. Scores range from 0 (no shared n-grams) to 1 (identical ranking). A text is accepted if
    it scores at least ``min_score``, which rejects scripts that no profile covers.

    Texts that are null or have no letters get ``und``, score 0 and are rejected. With no profiles, all texts get
    ``und`` and score 0, but those with letters are accepted, as there is no basis for rejecting them. Rows are scored
    independently, so duplicates are retained and empty input produces empty output. Existing columns are preserved
    unless an output column has the same name.
    """
    languages = np.array([*sorted(profiles), UNDETERMINED], object)
    penalty = max([ranks, *map(len, profiles.values())])
    encoded_profiles = [
        np.array([_encode_ngram(gram) for gram in profiles[lang]], np.int64)
        for lang in languages[:-1]
    ]

    def classify_chunk(texts: pa.Array) -> pa.StructArray:
        ngrams = _count_ngrams(texts)
        text_ids, gram_ids, text_ranks = _rank_top_ngrams(ngrams, ranks)
        max_distance = np.bincount(text_ids, minlength=len(texts)) * penalty
        nearest = np.full(len(texts), len(encoded_profiles))
        min_distance = max_distance + (max_distance > 0)
        for lang_id, profile in enumerate(encoded_profiles):
            _, shared_ids, shared_ranks = np.intersect1d(
                ngrams.codes, profile, assume_unique=True, return_indices=True
            )
            profile_ranks = np.full(len(ngrams.codes), 2 * penalty)
            profile_ranks[shared_ids] = shared_ranks
            distance = np.bincount(
                text_ids,
                np.minimum(abs(profile_ranks[gram_ids] - text_ranks), penalty),
                len(texts),
            )
            nearest = np.where(distance < min_distance, lang_id, nearest)
            min_distance = np.minimum(distance, min_distance)
        scores = np.maximum(max_distance - min_distance, 0) / np.maximum(
            max_distance, 1
        )
        accepted = (max_distance > 0) & ((scores >= min_score) | (not encoded_profiles))
        return pa.StructArray.from_arrays(
            [languages[nearest], scores, accepted], ["lang_pred", "score", "accepted"]
        )

    @arrow_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [classify_chunk(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a downstream filter.
    return with_struct_fields(docs_df, identify.asNondeterministic()(text_or_empty()))


def _count_ngrams(texts: pa.Array) -> _NgramCounts:
    """Count trigrams with a single sort, then derive bigram and unigram counts from their prefixes."""
    symbols, text_ids, alphabet = _encode_symbols(texts)
    bits = len(alphabet).bit_length()
    key_dtype = np.min_scalar_type((len(texts) << 3 * bits) | (1 << 16))
    symbols = np.append(symbols, [0, 0]).astype(key_dtype)
    third = symbols[2:] * (symbols[1:-1] > 0)
    keys = np.sort(
        ((text_ids.astype(key_dtype) << bits | symbols[:-2]) << bits | symbols[1:-1])
        << bits
        | third
    )
    counts = None
    mask = (1 << bits) - 1
    counts_by_length = []
    for shift in (0, bits, 2 * bits):
        starts = find_run_starts(keys >> shift)
        counts = (
            np.diff(starts, append=len(keys))
            if counts is None
            else np.add.reduceat(counts, starts)
        )
        keys = keys[starts] >> shift << shift
        is_valid = (keys >> shift & mask > (shift == 2 * bits)) & (
            keys >> 2 * bits & mask > 0
        )
        counts_by_length.append((keys[is_valid], counts[is_valid]))
    keys, counts = (
        np.concatenate(parts).astype(np.int64) for parts in zip(*counts_by_length)
    )
    encoded = pa.array(keys & ((1 << 3 * bits) - 1)).dictionary_encode()
    order = np.argsort(encoded.dictionary)
    grams = encoded.dictionary.to_numpy()[order]
    first, second, third = (
        alphabet[grams >> shift & mask] for shift in (2 * bits, bits, 0)
    )
    codes = (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third
    return _NgramCounts(
        keys >> 3 * bits, np.argsort(order)[encoded.indices.to_numpy()], counts, codes
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, normalised texts as alphabet indices, each symbol's text index, and the alphabet.

    Symbol 0 is the text terminator. Symbol 1 is the space, which also pads both ends of each text.
    """
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    padded = [f" {text}  " if any(map(str.isalpha, text)) else " " for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    distinct_chars = map(chr, np.flatnonzero(np.bincount(code_points)))
    lowercase_map = {
        ord(char): ord(char.lower()[0])
        for char in distinct_chars
        if category(char)[0] in "LM"
    }
    alphabet = np.array(sorted({0, ord(" "), *lowercase_map.values()}))
    symbol_lookup = np.ones(code_points.max() + 1, np.min_scalar_type(len(alphabet)))
    symbol_lookup[list(lowercase_map)] = np.searchsorted(
        alphabet, list(lowercase_map.values())
    )
    symbols = symbol_lookup[code_points]
    offsets = sizes_to_offsets(list(map(len, padded)))
    symbols[offsets[1:] - 1] = 0
    repeated_spaces = np.flatnonzero((symbols[1:] == 1) & (symbols[:-1] == 1))
    sizes = np.diff(offsets - np.searchsorted(repeated_spaces, offsets))
    return (
        np.delete(symbols, repeated_spaces),
        np.repeat(np.arange(len(texts), dtype=np.uint32), sizes),
        alphabet,
    )


def _rank_top_ngrams(
    ngrams: _NgramCounts, ranks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram index and rank of each text's ``ranks`` most frequent n-grams."""
    gram_bits = len(ngrams.codes).bit_length()
    max_count = int(ngrams.counts.max(initial=0))
    keys = np.sort(
        (ngrams.texts << max_count.bit_length() | max_count - ngrams.counts)
        << gram_bits
        | ngrams.grams
    )
    text_ids = keys >> gram_bits + max_count.bit_length()
    text_ranks = (
        np.arange(len(keys)) - sizes_to_offsets(np.bincount(text_ids))[text_ids]
    )
    is_top_ranked = text_ranks < ranks
    return (
        text_ids[is_top_ranked],
        keys[is_top_ranked] & ((1 << gram_bits) - 1),
        text_ranks[is_top_ranked],
    )


def _encode_ngram(gram: str) -> int:
    return sum(ord(char) << _CODE_POINT_BITS * (2 - i) for i, char in enumerate(gram))


def _decode_ngram(code: int) -> str:
    return "".join(
        chr(code >> _CODE_POINT_BITS * i & (1 << _CODE_POINT_BITS) - 1)
        for i in (2, 1, 0)
    ).rstrip("\0")
