"""Read CSV files with headers from a directory. Spark splits the files, so they can be any size."""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from areapulse.files import ClusterPath, list_files
from areapulse.functions.columns import named
from areapulse.operators.reshape import union_by_name


def read_csv_strings(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    missing: Sequence[str] = (),
    line_breaks: bool = False,
) -> DataFrame:
    """Read every column as a string, so that a period like ``2020.10`` is not inferred as the number 2020.1.

    Empty fields and the ``missing`` markers become null, and a trailing comma is ignored. Set ``line_breaks`` if quoted
    fields may span lines; each file is then read by one task. Column order may differ between files, and missing
    columns are filled with null.
    """
    files_by_header = defaultdict(list)
    for file in map(unquote, list_files(spark, str(path)).inputFiles()):
        files_by_header[ClusterPath(spark, file).first_line()].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
        )
    files_by_header.pop(b"", None)
    if not files_by_header:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    options = {
        "header": True,
        "encoding": encoding,
        "escape": '"',
        "multiLine": line_breaks,
    }
    raw_df = union_by_name(
        [spark.read.csv(files, **options) for files in files_by_header.values()]
    )
    return raw_df.select(
        [
            when(~named(name).isin(*missing), named(name)).alias(name)
            for name in raw_df.columns
        ]
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    parsers: Mapping[str, Callable[[Column], Column]],
    **options,
) -> DataFrame:
    """Read CSV files and apply a parser, such as ``to_number``, to each named column. Other columns stay strings."""
    raw_df = read_csv_strings(spark, path, **options)
    return raw_df.withColumns(
        {name: parse(field_text(raw_df, name)) for name, parse in parsers.items()}
    )


def field_text(records: DataFrame, header: str) -> Column:
    """Return the column named ``header``, or a null string column if no file has it."""
    return named(header) if header in records.columns else lit(None).cast("string")
