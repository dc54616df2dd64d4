"""Near-duplicate document clustering with SuperMinHash signatures, LSH banding, exact verification and union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct

from areapulse.llm.batches import split_batches
from areapulse.llm.components import EDGE_SCHEMA, connected_components
from areapulse.llm.frames import (
    join_annotations,
    select_keyed_texts,
    row_keys,
    materialize,
    aggregate_for_skew_join,
)
from areapulse.llm.open_buckets import TILE_SHINGLES, are_similar, find_remaining_edges
from areapulse.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# The false negative rate for a pair at the threshold is at most (1 - 0.75 ** 4) ** 32, or about 5 in a million.
BANDS = 32
BAND_ROWS = 4


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    num_bands: int = BANDS,
    rows_per_band: int = BAND_ROWS,
    tile_shingles: int = TILE_SHINGLES,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum ``doc_id``) and ``kept`` (true for that document).

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least ``min_percent``, and
    clusters are the connected components. Text is tokenized on ASCII whitespace, with A-Z lowercased.

    Identical sets are deduplicated to one representative. Each representative in an LSH bucket is compared with the
    bucket's pivot, so the cost is linear in the bucket size. Buckets that remain disconnected are resolved exactly by
    ``find_remaining_edges``, so no similar pair that shares a band is missed.

    A text shorter than a shingle forms a single shingle. Null and blank texts never match. Rows with a null id never
    match either: they have no component and are kept. Rows with the same id are versions of one document and share
    the same ``kept`` flag. With ``distinct_rows``, the output is deduplicated on id and text.
    Empty input produces empty output. Existing columns are preserved unless an output column has the same name.
    """
    texts_df = select_keyed_texts(docs_df)
    sketches_df = materialize(
        _compute_sketches(texts_df, shingle_words, num_bands, rows_per_band)
    )
    valid_df = sketches_df.filter("doc_id IS NOT NULL AND size > 0")
    members_df = materialize(_get_bucket_members(valid_df))
    candidate_ids_df = members_df.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    shingles_df = materialize(
        _build_shingle_sets(
            texts_df.join(materialize(candidate_ids_df), "doc_id", "left_semi"),
            shingle_words,
        )
    )
    initial_components_df = connected_components(
        _verify_candidate_pairs(
            members_df.select("doc_id", "pivot").distinct(), shingles_df, min_percent
        )
    )
    remaining_edges_df = find_remaining_edges(
        members_df.drop("pivot"),
        initial_components_df,
        shingles_df,
        min_percent,
        tile_shingles,
    )
    components_df = connected_components(
        initial_components_df.union(remaining_edges_df).union(
            _find_exact_duplicate_edges(valid_df)
        )
    )

    def build_component_columns(annotation: Column) -> dict[str, Column]:
        component_id = coalesce(annotation["root"], col("doc_id").cast("bigint"))
        return {
            "n_shingles": annotation["size"],
            "component_id": component_id,
            "kept": annotation["root"].isNull(),
        }

    sizes_df = sketches_df.groupBy("doc_id", "text_key", "size").count()
    annotations_df = sizes_df.join(
        components_df.toDF("doc_id", "root"), "doc_id", "left"
    )
    return join_annotations(
        docs_df,
        annotations_df,
        row_keys(),
        build_component_columns,
        distinct_rows and not sizes_df.filter("count > 1").isEmpty(),
    )


def _compute_sketches(
    texts_df: DataFrame, shingle_words: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Compute each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket keys."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, num_bands * rows_per_band), num_bands
            )
            high, low = (
                np.frombuffer(
                    b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
                )
                .reshape(-1, 2)
                .T
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * num_bands, band_keys.reshape(-1)
            )
            columns = [
                batch["doc_id"],
                batch["text_key"],
                list(map(len, shingle_sets)),
                high,
                low,
                buckets,
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "text_key", "size", "set_high", "set_low", "buckets"],
            )

    schema = "doc_id bigint, text_key bigint, size bigint, set_high bigint, set_low bigint, buckets array<bigint>"
    return texts_df.mapInArrow(sketch_batches, schema)


def _find_exact_duplicate_edges(sketches_df: DataFrame) -> DataFrame:
    """Return an edge from each duplicate document to the minimum ``doc_id`` with the same shingle set."""
    digests_df = sketches_df.select(
        "doc_id", struct("set_high", "set_low").alias("digest")
    )
    id_ranges_df = aggregate_for_skew_join(
        digests_df,
        "digest",
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
    )
    return (
        digests_df.join(id_ranges_df.filter("first < last"), "digest")
        .filter("doc_id > first")
        .select("doc_id", "first")
    )


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot`` (its minimum ``doc_id``) with every other representative in the bucket."""
    representatives_df = sketches_df.groupBy("set_high", "set_low", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members_df = representatives_df.select(explode("buckets").alias("bucket"), "doc_id")
    id_ranges_df = aggregate_for_skew_join(
        members_df,
        "bucket",
        F.min("doc_id").alias("pivot"),
        F.max("doc_id").alias("last"),
    )
    return (
        members_df.join(id_ranges_df.filter("pivot < last"), "bucket")
        .filter("doc_id > pivot")
        .drop("last")
    )


def _build_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                hashes.tobytes()
                for hashes in compute_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    return (
        texts_df.select("doc_id", "text")
        .distinct()
        .mapInArrow(shingle_batches, "doc_id bigint, shingles binary")
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return an edge for each document-pivot pair whose exact Jaccard similarity is at least ``min_percent``."""

    def is_match(doc_shingles: pa.Scalar, pivot_shingles: pa.Scalar) -> bool:
        combined = np.concatenate(
            [
                np.frombuffer(hashes.as_buffer(), np.uint64)
                for hashes in (doc_shingles, pivot_shingles)
            ]
        )
        combined.sort(kind="stable")
        return are_similar(
            np.count_nonzero(combined[1:] == combined[:-1]), len(combined), min_percent
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = pa.array(
                map(is_match, batch["shingles"], batch["pivot_shingles"]), pa.bool_()
            )
            yield pa.record_batch(
                {"node": batch["doc_id"], "root": batch["pivot"]}
            ).filter(match_mask)

    return (
        pairs_df.join(shingles_df, "doc_id")
        .join(shingles_df.toDF("pivot", "pivot_shingles"), "pivot")
        .mapInArrow(verify_batches, EDGE_SCHEMA)
    )
