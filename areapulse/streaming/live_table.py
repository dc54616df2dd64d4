"""Base class for streaming tables: reads source files in place, with checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from areapulse.files import ClusterPath, list_files
from areapulse.run import Run
from areapulse.session import tune_task_parallelism
from areapulse.sinks.tables import (
    MergedTable,
    IdempotentStep,
    StoredTable,
    Transform,
    UpsertedTable,
)
from areapulse.sinks.workbooks import Sheet
from areapulse.sources.tables import SCHEMAS, nullify_non_finite, table_path

BATCH_BYTES_PER_CORE = 256 << 20
# By default Spark ignores files over a week older than the newest one, which could skip moved or restored files.
MAX_FILE_AGE = "36500d"


class StreamingTable(ABC):
    """A table updated incrementally from new Parquet files in the run's ``source`` table, or in ``source_dir``.

    Spark replays interrupted batches. Every stored table records its last committed batch,
    so a replay completes the remaining writes without creating duplicates.

    The file source only detects new files. If a file was rewritten or deleted since this table was last opened,
    a new generation is built from scratch so that the result matches the full source again.
    The table is also rebuilt if ``state_layout`` differs from the one its checkpoint was written with.
    """

    name: str
    source: str
    state_layout = ""

    def __init__(
        self, run: Run, source_dir: str | None = None, batch_bytes: int | None = None
    ):
        self.run = run
        self._source_path = str(
            source_dir or table_path(run.input_dir, self.source)
        ).rstrip("/")
        self._batch_bytes = (
            batch_bytes
            or BATCH_BYTES_PER_CORE * run.spark.sparkContext.defaultParallelism
        )
        self._generation = (
            f"{self.name}/generation-{self._count_generations()}{self.state_layout}"
        )
        self.open_state()

    def relevant(self, df: DataFrame) -> DataFrame:
        """Filter the source to the rows that can affect this table. The filter is applied at the scan."""
        return df

    @abstractmethod
    def open_state(self) -> None:
        """Declare this stream's state tables."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        """Apply one micro-batch of relevant rows to the stored tables. Rows may be late, duplicated or out of order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        source = ClusterPath(self.run.spark, self._source_path)
        tune_task_parallelism(self.run.spark, source.size())
        # Spark can only stream a single-file table if its path is a glob pattern.
        glob_pattern = f"{self._source_path[:-1]}[{self._source_path[-1]}]"
        stream_df = (
            self.run.spark.readStream.schema(SCHEMAS[self.source])
            .option("maxBytesPerTrigger", self._batch_bytes)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(self._source_path if source.is_folder() else glob_pattern)
        )
        return (
            self.relevant(nullify_non_finite(stream_df))
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, IdempotentStep(self._generation, batch_id)
                )
            )
            .trigger(**trigger)
            .start(checkpointLocation=self.stored_table("progress").path)
        )

    def catch_up(self) -> DataFrame:
        """Process all available input in as many micro-batches as needed, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def publish(
        self,
        sheet: Sheet,
        step: IdempotentStep,
        get_changed_rows: Callable[[], DataFrame],
        get_all_rows: Callable[[], DataFrame],
    ) -> None:
        """Publish a batch to a workbook slot by upserting only the rows from ``get_changed_rows``.

        A slot missing the previous batch (first run, or replaced by a batch job) is overwritten from ``get_all_rows``.
        """
        slot = UpsertedTable(self.run.slot(sheet), [*sheet.keys, sheet.order])
        if slot.table.has(step):
            return
        if step.number and slot.table.has(IdempotentStep(step.name, step.number - 1)):
            slot.upsert(sheet.lay_out(get_changed_rows()), step)
        else:
            slot.replace(sheet.lay_out(get_all_rows()), step)

    def merged_table(
        self, name: str, combine: Transform, sort_by: Sequence[str] = ()
    ) -> MergedTable:
        """Return a state table whose batches are reduced to one row per key by ``combine``."""
        return MergedTable(self.stored_table(name), combine, sort_by)

    def upserted_table(self, name: str, keys: Sequence[str]) -> UpsertedTable:
        """Return a state table whose batches are upserted on ``keys``."""
        return UpsertedTable(self.stored_table(name), keys)

    def stored_table(self, name: str) -> StoredTable:
        return self.run.table(f"{self._generation}/{name}", "live")

    def _count_generations(self) -> int:
        manifest, generations = (
            self.run.table(f"{self.name}/{name}", "live")
            for name in ("files", "generations")
        )
        file_hashes_df = list_files(self.run.spark, self._source_path).select(
            xxhash64("*").alias("file")
        )
        if (
            manifest.exists()
            and not manifest.read().join(file_hashes_df, "file", "left_anti").isEmpty()
        ):
            generations.replace_files(lambda folder: None)
        manifest.replace(file_hashes_df.hint("rebalance"))
        return generations.version()
