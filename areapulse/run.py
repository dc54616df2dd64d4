"""Job run context: source access and output directory layout."""

import threading
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from areapulse.session import new_scratch_path, materialize, run_concurrently
from areapulse.sinks.tables import IdempotentStep, StoredTable, Transform
from areapulse.sinks.workbooks import Sheet, Workbook
from areapulse.sources.tables import read_table


class Run:
    """A job's input and output directories. Output defaults to a new path under the shared directory.

    If ``step`` is given, publishing is idempotent: sheets that have already committed that step are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        step: IdempotentStep | None = None,
    ):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark))
        self.step = step
        self._prepared: dict[str, Callable[[], DataFrame]] = {}

    def source(self, name: str) -> DataFrame:
        """Read a source table, applying any transforms registered with ``prepare``."""
        return self._reader(name)()

    def prepare(self, name: str, transform: Transform) -> None:
        """Register ``transform`` for subsequent reads of a source. It runs once, on first access from any thread."""
        upstream_reader = self._reader(name)
        lock = threading.Lock()
        cached_reader = cache(lambda: transform(upstream_reader()))

        def read() -> DataFrame:
            with lock:
                return cached_reader()

        self._prepared[name] = read

    def table(self, name: str, kind: str = "tables") -> StoredTable:
        """Return an output table under ``tables``, ``reports``, ``quarantine``, ``exports`` or ``models``."""
        return StoredTable(self.spark, f"{self.output_dir}/{kind}/{name}")

    def workbook(self, name: str) -> Workbook:
        return Workbook(self.spark, f"{self.output_dir}/workbooks/{name}")

    def slot(self, sheet: Sheet) -> StoredTable:
        return self.workbook(sheet.workbook).slot(sheet.slot)

    def publish(self, df: DataFrame, sheet: Sheet) -> DataFrame:
        """Publish one sheet and read it back from storage."""
        return self.slot(sheet).replace(sheet.lay_out(df), self.step).read()

    def publish_all(self, df: DataFrame, *sheets: Sheet) -> DataFrame:
        """Materialize a DataFrame, publish the sheets from it concurrently, and return it."""
        df = materialize(df)
        run_concurrently(
            self.spark, *(partial(self.publish, df, sheet) for sheet in sheets)
        )
        return df

    def report(self, name: str, findings: DataFrame) -> None:
        """Write this run's findings to a report table for manual review."""
        self.table(name, "reports").replace(findings.hint("rebalance"), self.step)

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write this run's rejected rows. They are sparse across partitions, so rebalance to avoid small files."""
        self.table(name, "quarantine").replace(rejected_df.hint("rebalance"), self.step)

    def _reader(self, name: str) -> Callable[[], DataFrame]:
        return self._prepared.get(name) or partial(
            read_table, self.spark, self.input_dir, name
        )
