"""Distributed connected components, using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from areapulse.llm.batches import rows_to_batches
from areapulse.llm.frames import materialize, aggregate_for_skew_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGE_ARROW_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component. Edges are pairs of non-null ids.

    Each iteration contracts a partition's edges into stars, which never increases the edge count, and then points
    every edge at its root's root. The iteration count is therefore logarithmic in the longest path, and no task has
    to hold a whole component. Partitions are sized up to ``edges_per_task``, since larger ones converge faster.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    num_partitions = edges_df.count() // edges_per_task + 1
    while True:
        partitioned_df = (
            edges_df.hint("rebalance", "node")
            .coalesce(num_partitions)
            .sortWithinPartitions("node")
        )
        forest_df = materialize(
            partitioned_df.mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        if _is_flat(forest_df):
            return forest_df
        parents_df = aggregate_for_skew_join(forest_df, "node", F.min("root")).toDF(
            "root", "above"
        )
        new_root = coalesce("above", "root").alias("root")
        edges_df = (
            forest_df.join(parents_df, "root", "left")
            .select("node", new_root)
            .distinct()
        )


class UnionFind:
    """Disjoint-set structure in which each set's root is its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = node = self.parents.get(parent, parent)
        return node

    def union(self, left: int, right: int) -> None:
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self.parents[high] = low

    def stars(self) -> Iterator[tuple[int, int]]:
        return ((node, self.find(node)) for node in self.parents)


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for node, root in zip(
            batch["node"].to_numpy().tolist(), batch["root"].to_numpy().tolist()
        ):
            union_find.union(node, root)
        if len(union_find.parents) >= EDGES_PER_TASK:
            yield from rows_to_batches(union_find.stars(), EDGE_ARROW_SCHEMA)
            union_find = UnionFind()
    yield from rows_to_batches(union_find.stars(), EDGE_ARROW_SCHEMA)


def _is_flat(forest_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints_df = forest_df.select(
        posexplode(array("root", "node")).alias("is_node", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("edges")
    )
    return degrees_df.filter("is_node = 1 AND edges > 1").isEmpty()
