"""Reconstruct the page order of each feed pull from its pagination links."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline_outer,
    struct,
    when,
)

from areapulse.operators.skew import split_by_group_size
from areapulse.session import materialize, stage
from areapulse.sources.feed_pages import (
    with_next_page_id,
    is_first_page,
    summarize_requests,
    summarize_responses,
)
from areapulse.sources.tables import read_table

MAX_PAGES_PER_TASK = 100_000


def order_pages(responses: DataFrame, max_pages: int = MAX_PAGES_PER_TASK) -> DataFrame:
    """Return each accepted page with its ``hop`` (shortest distance from a first page) and outgoing link state.

    Small pulls are traversed within a single task. Pulls with more than about ``max_pages`` pages are
    ordered with distributed joins to avoid collecting them into one task.
    """
    accepted_pages = materialize(
        summarize_requests(summarize_responses(responses)).filter(
            col("page").isNotNull()
        )
    )
    small_pulls, large_pulls = split_by_group_size(
        accepted_pages, ["pull_id"], max_pages
    )
    pages = _add_hops_by_bfs(_resolve_page_links(small_pulls))
    if large_pulls is not None:
        pages = pages.unionByName(
            _add_hops_by_pointer_doubling(materialize(_resolve_page_links(large_pulls)))
        )
    link_state = (
        when(~col("has_link"), "end")
        .when(col("next_page_id").isNull(), "broken")
        .when(col("next_hop") <= col("hop"), "back")
        .otherwise("next")
    )
    return pages.select("page_id", "pull_id", "hop", link_state.alias("link_state"))


def feed_link_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Follow next links from each pull's first page to reconstruct page order and identify unreachable pages."""
    return order_pages(read_table(spark, input_dir, "feed_pages"))


def _resolve_page_links(accepted_pages: DataFrame) -> DataFrame:
    return with_next_page_id(accepted_pages).select(
        "pull_id",
        "page.page_id",
        "next_page_id",
        is_first_page().alias("is_first"),
        col("link").isNotNull().alias("has_link"),
    )


def _add_hops_by_bfs(pages: DataFrame) -> DataFrame:
    """Add ``hop`` and ``next_hop`` using breadth-first search, vectorized across all pulls in an Arrow batch."""

    @arrow_udf("array<struct<hop: int, next_hop: int>>")
    def traverse_links(pulls: pa.Array) -> pa.Array:
        page_ids, next_ids, is_first, _ = pulls.flatten().flatten()
        next_indices = pc.index_in(next_ids, page_ids)
        hops = _compute_hop_counts(
            np.flatnonzero(is_first), next_indices.fill_null(-1).to_numpy()
        )
        hop_structs = pa.StructArray.from_arrays(
            [hops, hops.take(next_indices)], ["hop", "next_hop"]
        )
        return pa.ListArray.from_arrays(
            pc.subtract(pulls.offsets, pulls.offsets[0]), hop_structs
        )

    return (
        pages.groupBy("pull_id")
        .agg(
            collect_list(
                struct("page_id", "next_page_id", "is_first", "has_link")
            ).alias("page")
        )
        .withColumn("found", traverse_links("page"))
        .select("pull_id", inline_outer(arrays_zip("page", "found")))
        .select("pull_id", "page.*", "found.*")
    )


def _compute_hop_counts(frontier: np.ndarray, next_indices: np.ndarray) -> pa.Array:
    """Return each page's shortest distance from the initial ``frontier``, or null if it is unreachable."""
    hops = np.full(len(next_indices), -1, np.int32)
    hop = 0
    while len(frontier):
        hops[frontier] = hop
        targets = next_indices[frontier]
        frontier = targets[(targets >= 0) & (hops[targets] < 0)]
        hop = hop + 1
    return pa.array(hops, mask=hops < 0)


def _add_hops_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Add ``hop`` and ``next_hop`` by pointer doubling, in O(log n) iterations for a chain of n pages.

    Loop invariant: ``jump`` is the page ``stride`` links ahead and every hop count below ``stride`` is resolved.
    Each iteration propagates resolved hop counts to their jump targets, then doubles each jump with a self-join.
    """
    state = pages.select(
        "page_id",
        col("next_page_id").alias("jump"),
        when(col("is_first"), 0).alias("hop"),
    )
    stride = 1
    while not state.filter(col("hop") == stride - 1).isEmpty():
        candidate_hops = (
            state.dropna()
            .groupBy(col("jump").alias("page_id"))
            .agg((F.min("hop") + stride).alias("offered"))
        )
        next_jumps = state.select(
            col("page_id").alias("jump"), col("jump").alias("further")
        )
        state = stage(
            state.join(candidate_hops, "page_id", "left")
            .join(next_jumps, "jump", "left")
            .select(
                "page_id",
                col("further").alias("jump"),
                coalesce("hop", "offered").alias("hop"),
            )
        )
        stride *= 2
    hops = state.select("page_id", "hop")
    return pages.join(hops, "page_id").join(
        hops.toDF("next_page_id", "next_hop"), "next_page_id", "left"
    )
