"""Exact search for the remaining similarity edges in buckets whose members still span multiple groups.

Most of these members only share boilerplate. Counting how many of a document's shingles appear in any other group
filters them out in linear time. The rest are compared in bounded-size tiles, which emit only edges that merge groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from areapulse.llm.batches import flatten_bytes, find_run_starts, sorted_distinct
from areapulse.llm.components import EDGE_ARROW_SCHEMA, EDGE_SCHEMA
from areapulse.llm.frames import materialize, aggregate_for_skew_join

TILE_SHINGLES = 1 << 19


def are_similar(
    intersection_size: np.ndarray | int, size_sum: np.ndarray | int, min_percent: int
) -> np.ndarray | bool:
    """Return whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * intersection_size >= min_percent * (size_sum - intersection_size)


def find_remaining_edges(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return edges connecting all groups that have a pair of similar documents in the same bucket.

    ``members`` has ``bucket`` and ``doc_id`` pairs, ``components`` has the connected components found so far, and
    ``shingle_sets`` has the sorted ``shingles`` of each ``doc_id``.
    """
    labeled = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    labeled = labeled.select(
        "bucket", "doc_id", coalesce("root", "doc_id").alias("group")
    )
    mixed_buckets = aggregate_for_skew_join(
        labeled, "bucket", (F.min("group") < F.max("group")).alias("mixed")
    ).filter("mixed")
    unresolved = materialize(labeled.join(mixed_buckets, "bucket", "left_semi"))
    candidates = shingle_sets.join(
        unresolved.select("doc_id", "group").distinct(), "doc_id"
    )
    shingle_bytes = candidates.agg(F.sum(length("shingles"))).first()[0]
    if not shingle_bytes:
        return components.limit(0)

    # For threshold t, an edge requires an overlap of at least t of each set and 2t / (1 + t) of the smaller set.
    overlaps = _count_shared_shingles(
        candidates, blocks=shingle_bytes // 8 // tile_shingles + 1
    )
    eligible = overlaps.filter(100 * col("shared") >= min_percent * col("size"))
    is_strong = (100 + min_percent) * col("shared") >= 2 * min_percent * col("size")
    eligible_members = materialize(
        unresolved.join(
            eligible.select("doc_id", "size", is_strong.alias("strong")), "doc_id"
        )
    )
    tiles = (
        _assign_tiles(eligible_members, tile_shingles)
        .join(shingle_sets, "doc_id")
        .groupBy("lineup", "row", "column")
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, min_percent), EDGE_SCHEMA
    )


def _count_shared_shingles(candidates: DataFrame, blocks: int) -> DataFrame:
    """Count each document's shingles (``size``) and how many of them also appear in another group (``shared``).

    Documents are hash-partitioned into blocks, and shingles into the same number of ranges. Each block emits a shingle
    only once, so common shingles do not become hot keys. Each range then returns every block's cross-group shingles.
    """

    def aggregate_block(docs: pa.Table) -> pa.Table:
        shingles, offsets = _unpack_int64(docs["shingles"])
        groups = np.repeat(docs["group"].to_numpy(), np.diff(offsets))
        entries = _reduce_group_bounds(np.column_stack([shingles, groups, groups]))
        range_ids = (entries[:, 0] >> 32) * blocks >> 32
        starts = find_run_starts(range_ids)
        packed = [part.tobytes() for part in np.split(entries, starts[1:])]
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(starts)),
                "range": range_ids[starts],
                "entries": packed,
            }
        )

    def find_shared_shingles(partials: pa.Table) -> pa.Table:
        entries, offsets = _unpack_int64(partials["entries"])
        shingles, min_groups, max_groups = _reduce_group_bounds(
            entries.reshape(-1, 3)
        ).T
        shingles_by_block = np.split(entries[::3], offsets[1:-1] // 3)
        is_shared = min_groups < max_groups
        packed = [
            hashes[is_shared[np.searchsorted(shingles, hashes)]].tobytes()
            for hashes in shingles_by_block
        ]
        return pa.table({"block": partials["block"], "shingles": packed})

    def count_per_document(docs: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles, offsets = _unpack_int64(docs["shingles"])
        n_shared = np.add.reduceat(
            np.isin(shingles, _unpack_int64(shared_shingles["shingles"])[0]),
            offsets[:-1],
            dtype=np.int64,
        )
        return pa.table(
            {"doc_id": docs["doc_id"], "size": np.diff(offsets), "shared": n_shared}
        )

    blocked_docs = candidates.withColumn("block", pmod(xxhash64("doc_id"), lit(blocks)))
    partials = blocked_docs.groupBy("block").applyInArrow(
        aggregate_block, "block bigint, range bigint, entries binary"
    )
    shared_shingles = materialize(
        partials.groupBy("range").applyInArrow(
            find_shared_shingles, "block bigint, shingles binary"
        )
    )
    cogrouped = blocked_docs.groupBy("block").cogroup(shared_shingles.groupBy("block"))
    return cogrouped.applyInArrow(
        count_per_document, "doc_id bigint, size bigint, shared bigint"
    )


def _reduce_group_bounds(entries: np.ndarray) -> np.ndarray:
    """Aggregate (shingle, min group, max group) rows to one row per shingle, sorted by shingle."""
    shingles, min_groups, max_groups = entries[np.argsort(entries[:, 0])].T
    starts = find_run_starts(shingles)
    bounds = np.minimum.reduceat(min_groups, starts), np.maximum.reduceat(
        max_groups, starts
    )
    return np.column_stack([shingles[starts], *bounds])


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each bucket into a grid of tiles so that every (probe, member) pair is compared in one tile.

    Any missing edge has a ``strong`` endpoint (one that meets the smaller set's overlap bound) and an endpoint outside
    the bucket's largest group by shingle count. Whichever category has fewer shingles is used as the probe side.
    Buckets with the same membership hash (``lineup``) share a grid.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("size").alias("weight"),
        F.sum(col("size") * col("strong").cast("int")).alias("strong_weight"),
        bit_xor(xxhash64("doc_id")).alias("lineup"),
    )
    bucket_stats = aggregate_for_skew_join(
        group_stats,
        "bucket",
        F.sum("weight").alias("whole_weight"),
        F.sum("strong_weight").alias("strong_weight"),
        (F.sum("weight") - F.max("weight")).alias("outside_weight"),
        max_by("group", struct("weight", "group")).alias("heaviest"),
        bit_xor("lineup").alias("lineup"),
    ).withColumn("probe_weight", least("strong_weight", "outside_weight"))
    members_with_stats = members.join(bucket_stats.filter("probe_weight > 0"), "bucket")
    # With few probes, columns can be narrower without the replicated probes outnumbering the members.
    column_weight = least(
        greatest("probe_weight", lit(tile_shingles // 16)), lit(tile_shingles)
    )
    n_rows = ceil(col("probe_weight") / tile_shingles)
    n_columns = ceil(col("whole_weight") / column_weight)
    is_probe = expr("IF(strong_weight = probe_weight, strong, `group` <> heaviest)")

    def build_cell(row: Column, column: Column, probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(probe).alias("probe")
        )

    doc_row, doc_column = (
        pmod(xxhash64("doc_id"), axis_size) for axis_size in (n_rows, n_columns)
    )
    member_cells = transform(
        sequence(lit(0), n_rows - 1), lambda row: build_cell(row, doc_column, False)
    )
    probe_cells = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: build_cell(doc_row, column, True),
    )
    cells = when(is_probe, concat(member_cells, probe_cells)).otherwise(member_cells)
    return members_with_stats.select(
        "lineup", "doc_id", "group", inline(cells)
    ).distinct()


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe with all members at once, merging matched groups so there are fewer edges than rows."""
    is_probe = tile["probe"].to_numpy()
    probes = tile.filter(is_probe)
    members = tile.filter(~is_probe)
    edges = []
    if len(members):
        shingles, offsets = _unpack_int64(members["shingles"])
        vocabulary, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        groups = members["group"].to_numpy().copy()
        for group, packed in zip(probes["group"].to_pylist(), probes["shingles"]):
            probe_shingles = np.frombuffer(packed.as_buffer(), np.int64)
            indices = np.searchsorted(vocabulary, probe_shingles) % len(vocabulary)
            in_probe = np.zeros(len(vocabulary), bool)
            in_probe[indices[vocabulary[indices] == probe_shingles]] = True
            n_shared = np.add.reduceat(in_probe[codes], offsets[:-1], dtype=np.int64)
            matched_groups = sorted_distinct(
                groups[
                    are_similar(n_shared, sizes + len(probe_shingles), min_percent)
                    & (groups != group)
                ]
            )
            edges += [
                {"node": max(group, other), "root": min(group, other)}
                for other in matched_groups.tolist()
            ]
            groups[np.isin(groups, matched_groups)] = group
    return pa.Table.from_pylist(edges, EDGE_ARROW_SCHEMA)


def _unpack_int64(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat int64 array and each row's offset into it."""
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(np.int64), offsets // 8
