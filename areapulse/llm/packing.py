"""Packing tokenized documents into training sequences by Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from areapulse.llm.batches import rows_to_batches, split_batches
from areapulse.llm.frames import select_keyed_texts
from areapulse.llm.tokenizer import ID_TYPE, TOKENIZER_CHUNK_BYTES, Encoder

CAPACITY = 2048
POOL_PIECES = 8192
MIN_FILL = 0.96


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, fraction: float) -> list["_Piece"]:
        split_at = math.ceil(self.length * fraction)
        first = self._replace(
            length=split_at, ids=self.ids[: split_at * ID_TYPE.itemsize]
        )
        second = self._replace(
            start=self.start + split_at,
            length=self.length - split_at,
            ids=self.ids[len(first.ids) :],
        )
        return [first, second] if second.length else [self]


_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in ("sequence_id", "offset", *_Piece._fields)
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    min_fill: float = MIN_FILL,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize each document's ``text`` and pack the token ids into sequences of at most ``capacity`` tokens.

    Documents longer than the capacity are split, and each full-length piece becomes its own sequence. The remaining
    pieces are buffered in pools of ``pool_pieces`` and balanced across as few windows as differencing allows.
    Pieces are split further only if their windows are below ``min_fill`` of the capacity and a window could be saved.
    Packing runs within each partition, so there is no shuffle and the grouping depends on the input partitioning.

    Returns one row per piece: ``sequence_id`` (unique, not consecutive), ``offset`` in that sequence, ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces only the EOS token. Every row is packed, including those with null or duplicate ids.
    Pieces of equal length are processed in input order. Other columns are ignored, and empty input gives empty output.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _pack_windows(
            _tokenize_into_pieces(batches, encoder, capacity),
            capacity,
            min_fill,
            pool_pieces,
        )
        return rows_to_batches(
            _assign_offsets(windows, first_id=TaskContext.get().partitionId() << 32),
            _PLACEMENT_SCHEMA,
        )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate pieces into each sequence's ``ids``, padding to ``capacity`` unless ``length`` is a power of 2."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated.alias("ids")
    )
    padded = rpad(
        "ids",
        capacity * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.withColumn(
        "ids", when(bit_count("length") == 1, col("ids")).otherwise(padded)
    )


def fit_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into balanced windows, adding windows until none exceeds the capacity.

    Differencing starts from a lower bound on the window count. Items in overflowing windows are partitioned again
    across more windows. Windows that fit are already nearly full and are left unchanged.
    If very few items are assigned in a pass, the window count grows faster to limit the number of passes.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item of {max(sizes)} cannot fit a capacity of {capacity}")
    packed, pending, headroom = [], list(range(len(sizes))), 0.0
    while pending:
        pending_sizes = [sizes[index] for index in pending]
        n_windows = max(
            math.ceil(sum(pending_sizes) / capacity * (1 + headroom)),
            sum(2 * size > capacity for size in pending_sizes),
        )
        windows = [
            (load, [pending[member] for member in members])
            for load, members in partition_by_differencing(pending_sizes, n_windows)
        ]
        packed += [members for load, members in windows if load <= capacity]
        pending = [
            index for load, members in windows if load > capacity for index in members
        ]
        if len(pending) > 0.9 * len(pending_sizes):
            headroom = 2 * headroom or 0.005
    return packed


def partition_by_differencing(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items by the largest differencing method and return each window's load and item indices.

    Every item starts as a partial partition. The two with the largest spread between their maximum and minimum load
    are merged, pairing high loads with low loads, until one remains. Only non-empty windows are stored, in a heap,
    so the cost of a merge scales with the smaller partition rather than with the number of windows.
    """
    partials = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, index, max_load, target = heapq.heappop(partials)
        _, _, source_max_load, source = heapq.heappop(partials)
        if len(target) < len(source):
            target, source, max_load = source, target, source_max_load
        n_empty = min(n_windows - len(target), len(source))
        least_loaded = [(0, [])] * n_empty + [
            heapq.heappop(target) for _ in range(len(source) - n_empty)
        ]
        for (load, members), (source_load, source_members) in zip(
            least_loaded, sorted(source, reverse=True)
        ):
            heapq.heappush(target, (load + source_load, members + source_members))
            max_load = max(max_load, load + source_load)
        spread = max_load - (target[0][0] if len(target) == n_windows else 0)
        heapq.heappush(partials, (-spread, index, max_load, target))
    return partials[0][3] if partials else []


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[_Piece]:
    for batch in split_batches(batches, TOKENIZER_CHUNK_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            for start in range(doc_start, doc_end, capacity):
                piece_ids = ids[start : min(start + capacity, doc_end)]
                yield _Piece(
                    doc_id,
                    start - doc_start,
                    len(piece_ids),
                    doc_end - doc_start,
                    piece_ids.tobytes(),
                )


def _pack_windows(
    pieces: Iterable[_Piece], capacity: int, min_fill: float, pool_pieces: int
) -> Iterator[list[_Piece]]:
    pool = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) == pool_pieces:
            yield from _balance_pool(pool, capacity, min_fill)
            pool = []
    yield from _balance_pool(pool, capacity, min_fill)


def _balance_pool(
    pool: list[_Piece], capacity: int, min_fill: float
) -> Iterator[list[_Piece]]:
    """Pack a pool into windows, repacking underfilled windows after splitting the longest piece of each in two.

    Each split uses a different fraction, because differencing needs varied lengths to balance well.
    """
    while pool:
        underfilled, free_capacity = [], 0
        for members in fit_windows([piece.length for piece in pool], capacity):
            window = sorted(
                (pool[index] for index in members),
                key=attrgetter("length"),
                reverse=True,
            )
            load = sum(piece.length for piece in window)
            if load >= min_fill * capacity:
                yield window
            else:
                underfilled.append(window)
                free_capacity += capacity - load
        if free_capacity < capacity:
            yield from underfilled
            return
        fractions = (index / (len(underfilled) + 1) for index in count(1))
        pool = [
            piece
            for (longest, *others), fraction in zip(underfilled, fractions)
            for piece in (*longest.cut(fraction), *others)
        ]


def _assign_offsets(windows: Iterable[list[_Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in zip(count(first_id), windows):
        offset = 0
        for piece in window:
            yield sequence_id, offset, *piece
            offset += piece.length
