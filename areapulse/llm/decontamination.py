"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only Spark SQL functions.

Each window of a benchmark item is a set of positional shingles. A document that contains the window must contain its
rarest shingles, so only that prefix of the set is joined with the corpus, and the few candidates are then verified.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from areapulse.llm.frames import (
    join_annotations,
    select_keyed_texts,
    row_keys,
    materialize,
    text_or_empty,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 64 << 20
# Per-word memory overhead in a broadcast window, on top of the word's own bytes.
_WORD_OVERHEAD_BYTES = 24

# A word is a run of ASCII letters, digits and non-ASCII characters. The separators are listed individually because
# Java's regex engine uses a lookup table for single characters but checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mark_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_mismatches: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag documents whose ``text`` contains ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Matching ignores punctuation and ASCII case. A shorter item forms one window, and an item without words forms none.
    Up to ``max_mismatches`` word substitutions are allowed, capped so that at least one shingle always stays intact.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``hit_words`` (their sorted positions),
    ``item_ids`` (the matched ids as sorted strings) and ``contaminated``. The benchmark is broadcast in blocks of
    roughly ``block_bytes``, so corpus words are never shuffled. Each block scans the corpus twice.

    Null text has no words. Items with a null id still match but are omitted from ``item_ids``, and duplicate items
    count once. Matching depends only on the text, so document ids may be null or duplicated. Either input may be empty.
    Existing columns are preserved unless an output column has the same name.
    """
    item_windows_df = materialize(_build_benchmark_windows(benchmark, window))
    windows_df = item_windows_df.select("wanted").distinct()
    texts_df = select_keyed_texts(docs_df)
    window_bytes = (
        octet_length(array_join("wanted", "")) + _WORD_OVERHEAD_BYTES * window
    )
    total_bytes, widths = windows_df.agg(
        F.sum(window_bytes), collect_set(_shingle_width())
    ).first()
    num_blocks = math.ceil(
        (total_bytes or 1) * (max_mismatches * SHINGLE_WORDS + 1) / block_bytes
    )
    block_dfs = (
        windows_df.filter(pmod(xxhash64("wanted"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    match_dfs = (
        materialize(
            _find_window_matches(
                texts_df, df, sorted(widths) or [1], window, max_mismatches
            )
        )
        for df in block_dfs
    )
    all_matches_df = reduce(DataFrame.union, match_dfs)

    key_cols = list(row_keys())
    matched_position = explode(
        sequence("start", col("start") + size("wanted") - 1)
    ).alias("word")
    matched_items_df = (
        all_matches_df.drop("start")
        .distinct()
        .join(item_windows_df, "wanted")
        .drop("wanted")
    )
    hits_df = (
        all_matches_df.select(*key_cols, matched_position)
        .unionByName(matched_items_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_set("word")).alias("words"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )

    def build_contamination_columns(annotation: Column) -> dict[str, Column]:
        hit_words = coalesce(annotation["words"], array())
        return {
            "n_hit": size(hit_words).cast("bigint"),
            "hit_words": hit_words,
            "item_ids": coalesce(annotation["items"], array()),
            "contaminated": annotation.isNotNull(),
        }

    word_counts_df = docs_df.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("bigint")
    )
    return join_annotations(
        word_counts_df, materialize(hits_df), row_keys(), build_contamination_columns
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), _UPPER_CASE, _UPPER_CASE.lower()), lit(_WORD), 0
    )


def _hash_shingle(words_col: str, start: Column, width: Column | int) -> Column:
    """Hash ``width`` consecutive words. A collision only adds a false candidate, which verification filters out."""
    return xxhash64(
        *(when(lit(width) > i, get(words_col, start + i)) for i in range(SHINGLE_WORDS))
    )


def _shingle_width() -> Column:
    return least(size("wanted"), lit(SHINGLE_WORDS))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string"), _tokenize_words().alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window))
    return items_df.select("item_id", explode(windows).alias("wanted")).distinct()


def _build_corpus_shingles(texts_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per corpus shingle with its document's word array, which codegen passes along without copying.

    Uses outer explodes because Spark infers a filter for a regular explode, which would tokenize the text twice.
    """
    tokenized_df = texts_df.select(
        "doc_id", "text_key", _tokenize_words().alias("words")
    )
    positions_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = array(
        *(_hash_shingle("words", col("position"), width) for width in widths)
    )
    return positions_df.select(
        "doc_id",
        "text_key",
        "words",
        "position",
        explode_outer(shingles).alias("shingle"),
    )


def _select_prefix_shingles(
    corpus_df: DataFrame, windows_df: DataFrame, max_mismatches: int
) -> DataFrame:
    """Select each window's rarest shingles, taking one more than its allowed mismatches can invalidate."""
    last_offset = size("wanted") - _shingle_width()
    mismatch_limit = (
        least(lit(max_mismatches), floor(last_offset / SHINGLE_WORDS))
        .cast("int")
        .alias("allowed")
    )
    offsets_df = windows_df.select(
        "wanted", mismatch_limit, explode(sequence(lit(0), last_offset)).alias("offset")
    )
    shingles_df = offsets_df.withColumn(
        "shingle", _hash_shingle("wanted", col("offset"), _shingle_width())
    )
    counts_df = (
        corpus_df.join(broadcast(shingles_df.select("shingle").distinct()), "shingle")
        .groupBy("shingle")
        .count()
    )
    by_rarity = sort_array(
        collect_list(struct(coalesce("count", lit(0)), "shingle", "offset"))
    )
    sorted_df = (
        shingles_df.join(counts_df, "shingle", "left")
        .groupBy("wanted", "allowed")
        .agg(by_rarity.alias("set"))
    )
    prefix = F.slice("set", 1, col("allowed") * SHINGLE_WORDS + 1)
    return sorted_df.select("wanted", "allowed", inline(prefix)).select(
        "wanted", "allowed", "shingle", "offset"
    )


def _find_window_matches(
    texts_df: DataFrame,
    windows_df: DataFrame,
    widths: Sequence[int],
    window: int,
    max_mismatches: int,
) -> DataFrame:
    """Return the start position of every match in the documents for one block of benchmark windows."""
    corpus_df = _build_corpus_shingles(texts_df, widths)
    candidates_df = corpus_df.join(
        broadcast(
            materialize(_select_prefix_shingles(corpus_df, windows_df, max_mismatches))
        ),
        "shingle",
    )
    start = col("position") - col("offset")
    length = size("wanted")
    is_long_enough = size("words") >= length
    is_in_bounds = (start >= 0) & (start + length <= size("words"))
    mismatches = sum(
        when(get("words", start + i) != get("wanted", i), 1).otherwise(0)
        for i in range(window)
    )
    verified_df = candidates_df.filter(
        is_long_enough & is_in_bounds & (mismatches <= col("allowed"))
    )
    return verified_df.select("doc_id", "text_key", "wanted", start.alias("start"))
