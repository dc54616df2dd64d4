"""Published workbooks: numbered slots that each hold one table for all areas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from areapulse.functions.columns import named
from areapulse.session import run_concurrently
from areapulse.sinks.formats import format_columns, with_metadata
from areapulse.sinks.tables import IdempotentStep, StoredTable


@dataclass(frozen=True)
class Sheet:
    """The destination and layout of a published table.

    Attributes:
        keys: Key columns that identify a row but are not displayed.
        headings: The heading of each visible column, in display order.
        formats: Format patterns by range of visible columns or cells, such as ``B:D`` or ``B2:C5``.
        order: The column used to sort rows within each location.
        rows: A SQL predicate that selects this sheet's rows from the input DataFrame.
        fresh_rows: A SQL predicate that selects the latest run's rows, excluding history it only carried forward.
    """

    name: str
    workbook: str
    slot: int
    keys: Sequence[str]
    headings: Mapping[str, str]
    formats: Mapping[str, str]
    order: str = "quarter_label"
    rows: str = "true"
    fresh_rows: str = "true"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.headings]

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Select this sheet's rows and columns from ``df`` and attach heading and format metadata."""
        sheet_df = df.filter(self.rows).select(*map(named, self.columns))
        with_headings_df = with_metadata(
            sheet_df,
            {name: {"heading": heading} for name, heading in self.headings.items()},
        )
        return format_columns(with_headings_df, self.formats, self.keys, self.order)


class Workbook:
    """A directory of numbered slots, each an independently written table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def slot(self, number: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/slot-{number}")

    def read(self, slot: int = 0) -> DataFrame:
        """Read a slot's most recently published table, including its display formats."""
        return self.slot(slot).read()

    def publish(
        self,
        tables: Sequence[DataFrame],
        slots: Sequence[int] = (0,),
        step: IdempotentStep | None = None,
    ) -> None:
        """Overwrite each slot with the corresponding DataFrame in ``tables``."""
        if len(tables) != len(slots):
            raise ValueError(f"{len(tables)} tables cannot fill {len(slots)} slots")
        if len(set(slots)) != len(slots):
            raise ValueError(f"slots repeat: {list(slots)}")
        run_concurrently(
            self.spark,
            *(
                partial(self.slot(slot).replace, table, step)
                for table, slot in zip(tables, slots)
            ),
        )

    def clear(self, slots: Sequence[int] = (0,)) -> None:
        """Truncate the slots. They remain readable and keep their schemas and formats."""
        self.publish([self.read(slot).filter("false") for slot in slots], slots)
