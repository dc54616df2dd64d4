"""Versioned Parquet tables that stay readable during rewrites and track committed steps for idempotency.

Each write goes to a new directory and is committed by a numbered manifest. A failed write therefore has no effect,
and a job can read the table it is overwriting. Files are never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from areapulse.files import ClusterPath
from areapulse.operators.reshape import latest

Transform = Callable[[DataFrame], DataFrame]

# Identifies the batch that wrote an upserted row. The column's metadata lists the table's keys.
_BATCH_COLUMN = "written_after"


class IdempotentStep(NamedTuple):
    """Identifies a write that must be applied only once. Numbers increase per name, like streaming batch IDs."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table with atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, step: IdempotentStep | None) -> bool:
        """Return whether this step has already been committed."""
        return (
            step is not None and self._current().steps.get(step.name, -1) >= step.number
        )

    def folders(self) -> list[str]:
        """Return the current version's data directories, oldest first. Any other data directories are obsolete."""
        return [f"{self.path}/{name}" for name in self._current().folders]

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the table or one partition (``column=value``), excluding rows superseded by an upsert."""
        df = self.stored_rows(partition)
        if _BATCH_COLUMN not in df.columns:
            return df
        return latest(
            df, df.schema[_BATCH_COLUMN].metadata["keys"], [_BATCH_COLUMN]
        ).to(df.drop(_BATCH_COLUMN).schema)

    def stored_rows(self, partition: str | None = None, skip: int = 0) -> DataFrame:
        """Read the stored rows without deduplicating, excluding the first ``skip`` data directories."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [f"{self.path}/{name}" for name in version.folders[skip:]]
        if partition:
            partition_paths = (
                ClusterPath(self.spark, f"{path}/{partition}") for path in paths
            )
            paths = [path.text for path in partition_paths if path.exists()]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def replace(
        self, df: DataFrame, step: IdempotentStep | None = None
    ) -> "StoredTable":
        """Overwrite the table with ``df``. This also clears the history of earlier steps."""
        return self.replace_files(df.write.parquet, df.schema, step)

    def replace_files(
        self,
        write: Callable[[str], object],
        schema: StructType | None = None,
        step: IdempotentStep | None = None,
    ) -> "StoredTable":
        """Overwrite the table with the files ``write`` creates in a new directory. Supports non-Parquet formats."""
        if not self.has(step):
            self._write(
                self._current(), write, schema, [], dict([step] if step else [])
            )
        return self

    def append(
        self,
        df: DataFrame,
        step: IdempotentStep | None = None,
        partition_by: str | None = None,
    ) -> "StoredTable":
        """Append rows. A table written with ``partition_by`` must be read one partition at a time."""
        partition_columns = [partition_by] if partition_by else []
        return self.append_files(
            df.write.partitionBy(partition_columns).parquet,
            df.drop(*partition_columns).schema,
            step,
        )

    def append_files(
        self,
        write: Callable[[str], object],
        schema: StructType,
        step: IdempotentStep | None = None,
    ) -> "StoredTable":
        """Append the files ``write`` creates in a new directory."""
        if not self.has(step):
            base = self._current()
            self._write(
                base,
                write,
                schema,
                base.folders,
                base.steps | dict([step] if step else []),
            )
        return self

    def rewrite(self, transform: Transform, skip: int = 0) -> None:
        """Transform and rewrite all but the first ``skip`` data directories into one, preserving the step history."""
        base = self._current()
        stored_df = self.stored_rows(skip=skip)
        self._write(
            base,
            transform(stored_df).write.parquet,
            stored_df.schema,
            base.folders[:skip],
            base.steps,
        )

    def _current(self) -> _TableVersion:
        latest_manifest = ClusterPath(
            self.spark, f"{self.path}/versions/*.json"
        ).last_match()
        if latest_manifest is None:
            return _TableVersion()
        return _TableVersion(
            **json.loads(
                ClusterPath(
                    self.spark, f"{self.path}/versions/{latest_manifest}"
                ).read_text()
            )
        )

    def _write(
        self,
        base: _TableVersion,
        write: Callable[[str], object],
        schema: StructType | None,
        retained_dirs: list[str],
        steps: dict[str, int],
    ) -> None:
        version_number = base.number + 1
        data_dir = f"data-{version_number}-{uuid.uuid4().hex[:12]}"
        write(f"{self.path}/{data_dir}")
        version = _TableVersion(
            version_number,
            schema.jsonValue() if schema else None,
            [*retained_dirs, data_dir],
            steps,
        )
        ClusterPath(
            self.spark, f"{self.path}/versions/{version_number:012d}.json"
        ).create_text(json.dumps(asdict(version)))


class MergedTable:
    """A merge-on-read table with one row per key. Merge cost scales with batch size rather than table size.

    ``combine`` must reduce rows to one per key, preserve the columns, and give the same result for any batching.
    Batches are appended and combined at read time. Once there are ``max_folders`` data directories, the newest
    are compacted. An older directory is included only once the newer ones together reach its size, so a row is
    rewritten about once each time the table doubles.

    Files are sorted by ``sort_by``, so scans with literal range filters on those columns can skip most of them.
    Data skipping works for dates and numbers, but not for timestamps without a time zone.
    """

    def __init__(
        self,
        table: StoredTable,
        combine: Transform,
        sort_by: Sequence[str] = (),
        max_folders: int = 16,
    ):
        self.table = table
        self._combine = combine
        self._sort_by = sort_by
        self._max_folders = max_folders

    def merge(self, df: DataFrame, step: IdempotentStep | None = None) -> None:
        """Insert new keys and update existing ones. ``df`` must have at most one row per key."""
        if self.table.has(step):
            return
        data_dirs = self.table.folders()
        if len(data_dirs) >= self._max_folders:
            sizes = [
                ClusterPath(self.table.spark, data_dir).size() for data_dir in data_dirs
            ]
            compaction_candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self.compact(skip=next(compaction_candidates, len(data_dirs) - 2))
        self.table.append(self._sorted(df), step)

    def last_batch(self) -> DataFrame:
        """Read the most recently merged batch from storage to avoid recomputing it."""
        return self.table.stored_rows(skip=len(self.table.folders()) - 1)

    def compact(self, skip: int = 0) -> None:
        """Compact all but the first ``skip`` directories. Full compaction leaves plain Parquet for external readers."""
        self.table.rewrite(lambda df: self._sorted(self._combine(df)), skip)

    def read(self, at_least: Transform | None = None) -> DataFrame:
        """Return one merged row per key.

        ``at_least`` prefilters the stored rows so that only the required keys are combined. It must retain every row
        for those keys.
        """
        df = (
            at_least(self.table.stored_rows()) if at_least else self.table.stored_rows()
        )
        return self._combine(df) if len(self.table.folders()) > 1 else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sort_by) if self._sort_by else df


class UpsertedTable:
    """A merge-on-read table with last-write-wins semantics: later batches replace earlier rows with the same key."""

    def __init__(
        self, table: StoredTable, keys: Sequence[str], sort_by: Sequence[str] = ()
    ):
        self.table = table
        self._keys = list(keys)
        self._merged = MergedTable(
            table, partial(latest, keys=keys, order=[_BATCH_COLUMN]), sort_by
        )

    def upsert(self, df: DataFrame, step: IdempotentStep | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self._merged.merge(self._stamped(df), step)

    def replace(self, df: DataFrame, step: IdempotentStep | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.table.replace(self._stamped(df), step)

    def last_batch(self) -> DataFrame:
        """Return the rows from the most recent upsert."""
        return self._merged.last_batch().drop(_BATCH_COLUMN)

    def read(self, at_least: Transform | None = None) -> DataFrame:
        """Return the latest row per key. See ``MergedTable.read`` for ``at_least``."""
        return self._merged.read(at_least).drop(_BATCH_COLUMN)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            lit(self.table.version())
            .cast("bigint")
            .alias(_BATCH_COLUMN, metadata={"keys": self._keys}),
        )
