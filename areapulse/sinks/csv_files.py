"""CSV exports with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from areapulse.sinks.tables import StoredTable

# Escape quotes by doubling them and preserve whitespace, as spreadsheets and other CSV readers expect.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, target: StoredTable, partition_by: Sequence[str] = ()
) -> str:
    """Overwrite an export with one CSV file per partition, preserving row order, and return the new directory."""
    return target.replace_files(
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).csv
    ).folders()[0]
