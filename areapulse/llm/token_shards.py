"""Store a tokenized corpus as wavelet-matrix shards that can be read in full or queried without decoding."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit

from areapulse.files import ClusterPath, TaskFolder
from areapulse.llm.batches import CHUNK_ROWS, split_batches
from areapulse.llm.frames import select_keyed_texts, materialize, write_table
from areapulse.llm.tokenizer import TOKENIZER_CHUNK_BYTES, Encoder
from areapulse.llm.wavelet import WaveletShard, encode_shard
from areapulse.session import get_full_parallelism

SHARD_TOKENS = 8 << 20


def write_token_shards(
    docs_df: DataFrame, folder: str, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
) -> "TokenShards":
    """Tokenize each document's ``text`` and write the token ids to a new folder in ascending ``doc_id`` order.

    Documents never span shards, and a shard is flushed once it reaches ``shard_tokens``. The manifest is written last
    and lists the committed files, so orphaned files from failed tasks are ignored.

    A null or empty text produces only the end token. Rows are not deduplicated. Null ids sort first, and rows with the
    same id are ordered by text hash. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs_df.sparkSession
    if ClusterPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token shards")
    shard_folder = TaskFolder(spark, f"{folder}/shards")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, (token_ids, doc_ids, doc_lengths) in enumerate(
            _iter_shard_contents(batches, encoder, shard_tokens)
        ):
            content = encode_shard(token_ids, doc_ids, doc_lengths)
            file_name = f"{partition_id:06d}-{shard_index:04d}-{xxhash.xxh3_64_hexdigest(content)}.wavelet"
            shard_folder.write(file_name, content)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "part": [partition_id],
                    "start": [start],
                    "n_tokens": [len(token_ids)],
                }
            )
            start += len(token_ids)

    sorted_df = (
        select_keyed_texts(docs_df)
        .repartitionByRange("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
    )
    shards_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, part bigint, start bigint, n_tokens bigint"
        )
    )
    partition_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offsets_df = partition_sizes_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("earlier"),
    )
    manifest_df = shards_df.join(partition_offsets_df, "part").withColumn(
        "start", col("earlier") + col("start")
    )
    write_table(manifest_df.select("file", "start", "n_tokens"), f"{folder}/manifest")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = TaskFolder(spark, f"{folder}/shards")
        self.manifest = spark.read.schema(
            "file string, start bigint, n_tokens bigint"
        ).parquet(f"{folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position, ``n_tokens``, and ``ids`` packed as little-endian uint32."""

        def decode_documents(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
            token_ids = shard.decode()
            for chunk_start in range(0, len(shard.doc_ids), CHUNK_ROWS):
                offsets = shard.doc_offsets[chunk_start : chunk_start + CHUNK_ROWS + 1]
                yield {
                    "doc_id": shard.doc_ids[chunk_start : chunk_start + CHUNK_ROWS],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        token_ids[start:end].tobytes()
                        for start, end in zip(offsets, offsets[1:])
                    ],
                }

        return self._each(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each in-range ``position``, opening only the shards that contain one."""
        requested_positions = np.array(positions, np.int64)

        def lookup_tokens(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
            matched_positions = requested_positions[
                (requested_positions >= shard_start)
                & (requested_positions < shard_start + shard.n_tokens)
            ]
            yield {
                "position": matched_positions,
                "token": shard.access(matched_positions - shard_start),
            }

        last_position = col("start") + col("n_tokens") - 1
        matching_shards_df = self.manifest.filter(
            exists(
                lit(requested_positions),
                lambda position: position.between(col("start"), last_position),
            )
        )
        return self._each(
            lookup_tokens, "position bigint, token bigint", matching_shards_df
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token``."""

        def count_tokens(shard: WaveletShard, _: int) -> Iterator[dict]:
            return (
                {"token": [token], "count": [shard.count(token)]}
                for token in set(tokens)
            )

        return (
            self._each(count_tokens, "token bigint, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: WaveletShard, shard_start: int) -> Iterator[dict]:
            local_positions = shard.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, local_positions, "right") - 1
            )
            offsets = local_positions - shard.doc_offsets[doc_indices]
            yield {
                "position": shard_start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._each(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _each(
        self,
        query_fn: Callable[[WaveletShard, int], Iterable[dict]],
        schema: str,
        shards_df: DataFrame | None = None,
    ) -> DataFrame:
        shard_folder = self._files
        shards_df = self.manifest if shards_df is None else shards_df

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with shard_folder.open(shard["file"]) as file:
                    yield from map(
                        pa.record_batch, query_fn(WaveletShard(file), shard["start"])
                    )

        return shards_df.repartition(
            get_full_parallelism(shards_df.sparkSession)
        ).mapInArrow(read_partition, schema)


def _iter_shard_contents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield the token ids, document ids and document lengths for each shard in a partition."""
    buffer, buffered_tokens = [], 0

    def flush_buffer() -> tuple[np.ndarray, pa.Array, np.ndarray]:
        token_ids, doc_ids, doc_lengths = zip(*buffer)
        buffer.clear()
        return (
            np.concatenate(token_ids),
            pa.concat_arrays(doc_ids),
            np.concatenate(doc_lengths),
        )

    for batch in split_batches(batches, min(TOKENIZER_CHUNK_BYTES, shard_tokens)):
        token_ids, offsets = encoder.encode(batch["text"])
        buffer.append(
            (token_ids, pa.concat_arrays([batch["doc_id"]]), np.diff(offsets))
        )
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield flush_buffer()
            buffered_tokens = 0
    if buffer:
        yield flush_buffer()
