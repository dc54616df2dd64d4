"""Public transport workbooks: daily boardings, one sheet per financial year, with sheets and rows newest first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from areapulse.functions.columns import evaluate_once
from areapulse.operators.series import reverse_rows
from areapulse.sources.workbooks import cell_date, read_sheet_rows, union_sheets

# The header row in the transport operator's sheets, and the two columns to read.
HEADER_ROW = 5
HEADERS = {"day": "Business Date", "total": "Total"}


def parse_boardings(workbooks: DataFrame) -> DataFrame:
    """Parse the dated rows of all patronage workbook sheets. An unreadable workbook gives one row with ``problem`` set.

    The result is partitioned by file, so the header lookup and any downstream row numbering share one shuffle.
    """
    files = workbooks.filter(col("book_kind") == "patronage").select(
        "file_id", "area_id", "fetched_at", "file_bytes"
    )
    return (
        union_sheets(read_sheet_rows(files).repartition("file_id"), HEADER_ROW, HEADERS)
        .withColumn("business_date", evaluate_once(cell_date("day")))
        .withColumn("boardings", col("total.number_value"))
        .filter(col("business_date").isNotNull() | col("problem").isNotNull())
        .drop(*HEADERS)
    )


def get_daily_boardings(workbooks: DataFrame) -> DataFrame:
    """Return the rows of all sheets with ``row_pos`` in reverse file order (oldest first), ignoring their dates."""
    return reverse_rows(parse_boardings(workbooks), ["file_id"], ["sheet_no", "row_no"])
