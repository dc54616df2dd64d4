"""Approximate nearest neighbours with a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree recursively bisects the points along random directions. Only points in the same leaf are compared,
giving O(n log n) complexity. The upper levels are built from a bounded sample and partition the points across tasks;
the lower levels are built within each task. Trees are added until recall on a small set of probes reaches the target.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, row_number, xxhash64

from areapulse.operators.series import series_window
from areapulse.session import get_full_parallelism, materialize, create_small_df

LEAF_SIZE = 1_024
TREES_PER_ROUND = 6
MAX_WAVES = 50
TARGET_RECALL = 0.97
NUM_RECALL_PROBES = 200
MAX_CELLS = 4_096
SAMPLES_PER_CELL = 32

# Fibonacci hashing multiplier (2^64 divided by the golden ratio). Distributes even consecutive ids uniformly.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"
# Point ids and a matrix with one vector per row.
_Points = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A complete binary tree in heap order, with a projection direction and split threshold at each internal node."""

    depth: int
    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, depth: int, seed: int
    ) -> "Tree":
        """Build a tree using median splits along random directions biased towards high variance."""
        rng = np.random.default_rng(seed)
        directions = np.zeros((2**depth, vectors.shape[1]))
        thresholds = np.zeros(2**depth)
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            directions[node] = rng.normal(size=len(rows)) @ (
                vectors[rows] - vectors[rows].mean(axis=0)
            )
            projections = _project_with_jitter(
                ids[rows], vectors[rows], directions[node]
            )
            thresholds[node] = np.median(projections)
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.array_split(
                rows[np.argsort(projections)], 2
            )
        return cls(depth, directions, thresholds)

    def leaves(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(ids), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                _project_with_jitter(ids, vectors, self.directions[nodes])
                > self.thresholds[nodes]
            )
        return nodes


def find_nearest_neighbours(
    points: DataFrame, k: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point (``id``, ``vector``).

    Returns ``id``, ``neighbour_id``, the exact ``distance`` and ``rank``.
    Raises ``ArithmeticError`` if the target recall is not reached within ``MAX_WAVES`` rounds.
    """
    if leaf_size < 2 * (k + 1):
        raise ValueError(
            f"leaves of up to {leaf_size} points cannot be sure to hold {k} neighbours"
        )
    points = materialize(points.select("id", "vector"))
    num_points = points.count()
    if num_points < 2:
        return _select_top_k_pairs(
            create_small_df(points.sparkSession, [], _PAIR_SCHEMA), k
        )

    probes = points.orderBy(xxhash64("id")).limit(NUM_RECALL_PROBES).toArrow()
    kth_distances = _compute_exact_kth_distances(points, probes, k)
    neighbours = None
    for round_index in range(MAX_WAVES):
        pairs = _search_cells(
            _assign_cells(points, num_points, k, leaf_size, round_index), k, leaf_size
        )
        neighbours = materialize(
            _select_top_k_pairs(
                (
                    pairs
                    if neighbours is None
                    else pairs.unionByName(neighbours.drop("rank"))
                ),
                k,
            )
        )
        probe_pairs = neighbours.filter(col("id").isin(list(kth_distances))).collect()
        recall = np.mean(
            [pair.distance <= kth_distances[pair.id] for pair in probe_pairs]
        )
        if recall >= TARGET_RECALL:
            return neighbours
    raise ArithmeticError(
        f"recall is only {recall:.2f} after {MAX_WAVES * TREES_PER_ROUND} trees"
    )


def _assign_cells(
    points: DataFrame, num_points: int, k: int, leaf_size: int, round_index: int
) -> DataFrame:
    """Emit each point once per tree in this round, with the ``cell`` assigned by that tree's upper levels."""
    samples_per_cell = max(SAMPLES_PER_CELL, 2 * (k + 1))
    sample_size = samples_per_cell * min(MAX_CELLS, math.ceil(num_points / leaf_size))
    sample = _to_numpy_points(
        points.sample(min(1.0, sample_size / num_points), seed=round_index).toArrow()
    )
    depth = max(0, math.floor(math.log2(len(sample[0]) / samples_per_cell)))
    seeds = range(round_index * TREES_PER_ROUND, (round_index + 1) * TREES_PER_ROUND)
    trees = {seed: Tree.grow(*sample, depth, seed) for seed in seeds}

    def add_cell_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, tree in trees.items():
                yield batch.append_column(
                    "cell",
                    pa.array((seed << 32) + tree.leaves(*_to_numpy_points(batch))),
                )

    return points.mapInArrow(
        add_cell_ids, "id bigint, vector array<double>, cell bigint"
    )


def _search_cells(assigned_df: DataFrame, k: int, leaf_size: int) -> DataFrame:
    """Build each cell's subtree and find each point's ``k`` nearest neighbours within its leaf."""

    def search_cell(cell: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy_points(cell.sort_by("id"))
        depth = max(0, math.ceil(math.log2(len(ids) / leaf_size)))
        leaves = Tree.grow(ids, vectors, depth, cell["cell"][0].as_py()).leaves(
            ids, vectors
        )
        rows_by_leaf = np.split(
            np.argsort(leaves, kind="stable"),
            np.unique(np.sort(leaves), return_index=True)[1][1:],
        )
        leaf_points = ((ids[rows], vectors[rows]) for rows in rows_by_leaf)
        return pa.Table.from_batches(
            [_brute_force_knn(points, points, k) for points in leaf_points]
        )

    return (
        assigned_df.repartition(get_full_parallelism(assigned_df.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, _PAIR_SCHEMA)
    )


def _compute_exact_kth_distances(
    points: DataFrame, probes: pa.Table, k: int
) -> dict[int, float]:
    """Compute the exact distance from each probe to its kth nearest neighbour in a single scan of the points."""
    queries = _to_numpy_points(probes)
    pairs = points.mapInArrow(
        lambda batches: (
            _brute_force_knn(queries, _to_numpy_points(batch), k) for batch in batches
        ),
        _PAIR_SCHEMA,
    )
    return dict(_select_top_k_pairs(pairs, k).groupBy("id").max("distance").collect())


def _select_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return (
        pairs.repartition("id")
        .dropDuplicates(["id", "neighbour_id"])
        .withColumn(
            "rank", row_number().over(series_window(["id"], "distance", "neighbour_id"))
        )
        .filter(col("rank") <= k)
    )


def _to_numpy_points(batch: pa.Table | pa.RecordBatch) -> _Points:
    return batch["id"].to_numpy(), pc.list_flatten(batch["vector"]).to_numpy().reshape(
        len(batch), -1
    )


def _project_with_jitter(
    ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Project vectors onto ``directions``, adding a small id-based jitter so that identical points can be split."""
    projections = (vectors * directions).sum(axis=1)
    jitter = ids.astype(np.uint64) * _GOLDEN_GAMMA / 2.0**64
    return projections + jitter * 1e-6 * (1 + np.abs(projections))


def _brute_force_knn(
    query_points: _Points, reference_points: _Points, k: int
) -> pa.RecordBatch:
    """Find each query point's ``k`` nearest reference points, excluding itself.

    Candidates are selected with a matrix product, then reranked by exact distance.
    """
    (query_ids, queries), (ids, vectors) = query_points, reference_points
    centroid = vectors.mean(axis=0)
    # Squared distance, omitting the term that is constant for each query.
    scores = ((vectors - centroid) ** 2).sum(axis=1) - 2 * (queries - centroid) @ (
        vectors - centroid
    ).T
    num_candidates = min(2 * (k + 1), len(ids))
    candidates = np.argpartition(scores, num_candidates - 1, axis=1)[:, :num_candidates]
    distances = np.linalg.norm(queries[:, None] - vectors[candidates], axis=2)
    distances[ids[candidates] == query_ids[:, None]] = np.inf
    ranks = np.lexsort((ids[candidates], distances)).argsort(axis=1)
    top_k = np.nonzero((ranks < k) & np.isfinite(distances))
    columns = [query_ids[top_k[0]], ids[candidates][top_k], distances[top_k]]
    return pa.record_batch(columns, names=["id", "neighbour_id", "distance"])
