"""Tables for incremental ingestion, loading each downloaded file only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from areapulse.sinks.tables import StoredTable


class LoadTable:
    """A table of valid and rejected rows, written in one pass and committed atomically.

    A decoder returns both in one DataFrame, marking rejects with a non-null ``problem``. They are stored in
    separate partitions, so downloads are decoded once and reads of valid rows never scan the rejects.
    ``evidence`` names the raw columns that are retained for rejects only.
    """

    def __init__(self, table: StoredTable, evidence: Sequence[str] = ()):
        self.table = table
        self._evidence = evidence

    def add(self, decoded_df: DataFrame) -> None:
        """Append decoded rows, partitioned by rejection status."""
        is_rejected = col("problem").isNotNull()
        decoded_df = decoded_df.withColumns(
            {name: when(is_rejected, col(name)) for name in self._evidence}
        )
        self.table.append(
            decoded_df.withColumn("rejected", is_rejected), partition_by="rejected"
        )

    def load(
        self, files: DataFrame, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Decode and append files whose ``file_id`` has not been processed yet, and return all valid rows."""
        if self.table.exists():
            processed_ids_df = (
                self.rows()
                .select("file_id")
                .union(self.rejects().select("file_id"))
                .distinct()
            )
            files = files.join(processed_ids_df, "file_id", "left_anti")
        self.add(decode(files))
        return self.rows()

    def rows(self) -> DataFrame:
        """Return all valid rows."""
        return self.table.read("rejected=false").drop("problem", *self._evidence)

    def rejects(self) -> DataFrame:
        """Return unreadable downloads and quarantined records, with the rejection reason in ``problem``."""
        return self.table.read("rejected=true")
