"""Parse CSV files stored as rows with a ``file_id`` and a string ``body``, using Spark expressions.

Each file has its own header, so columns are resolved by name regardless of order. Quoted fields may contain commas,
line breaks and doubled quotes. Blank lines are skipped, and records are numbered from 1 after the header.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from areapulse.functions.columns import evaluate_once
from areapulse.session import get_full_parallelism

RECORDS_PER_BUNDLE = 1_000

# Possessive quantifiers never backtrack, so matching is linear and safe on fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_BYTE_ORDER_MARK = "\ufeff"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote_field(field: Column) -> Column:
        text = replace(
            regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), text).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(record, ",")
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its ``header`` fields and an array of unparsed ``records``."""
    lines = regexp_extract_all(ltrim("body", lit(_BYTE_ORDER_MARK)), lit(RECORD), 0)
    return (
        files.withColumn("_lines", evaluate_once(coalesce(lines, array())))
        .withColumn("header", split_fields(get("_lines", 0)))
        .withColumn("records", F.slice("_lines", 2, size("_lines")))
        .drop("body", "_lines")
    )


def explode_records(files: DataFrame) -> DataFrame:
    """Explode the output of ``split_files`` into one row per record, with ``record_no`` and ``fields``.

    Records are repartitioned in bundles, so that a very large file is not parsed by a single task.
    A file without records keeps one row with both columns null, so that it can still be reported.
    """
    passthrough_cols = [name for name in files.columns if name != "records"]
    bundle_starts = sequence(
        lit(1), greatest(size("records"), lit(1)), lit(RECORDS_PER_BUNDLE)
    )
    bundles = transform(
        bundle_starts, lambda start: F.slice("records", start, RECORDS_PER_BUNDLE)
    )
    return (
        files.select(
            *passthrough_cols, posexplode_outer(bundles).alias("_bundle_no", "_bundle")
        )
        .repartition(
            get_full_parallelism(files.sparkSession),
            "file_id",
            "_bundle_no",
            get("_bundle", 0),
        )
        .select(
            *passthrough_cols,
            "_bundle_no",
            posexplode_outer("_bundle").alias("_index", "_record"),
        )
        .select(
            *passthrough_cols,
            (col("_bundle_no") * RECORDS_PER_BUNDLE + col("_index") + 1).alias(
                "record_no"
            ),
            evaluate_once(split_fields(col("_record"))).alias("fields"),
        )
    )


def select_csv_columns(
    files: DataFrame, columns: Mapping[str, str | re.Pattern]
) -> DataFrame:
    """Return one row per record, as in ``explode_records``, with the selected columns as strings.

    ``columns`` maps each output name to an exact header or a regex to search headers for; the leftmost match is used.
    Empty and missing fields become null, and extra fields are ignored.
    """

    def find_position(header: str | re.Pattern) -> Column:
        if isinstance(header, str):
            return array_position("header", header)
        return array_position(
            transform("header", lambda name: name.rlike(header.pattern)), True
        )

    indexes = array(
        *((find_position(header) - 1).cast("int") for header in columns.values())
    )
    records = explode_records(
        split_files(files).withColumn("_indexes", indexes).drop("header")
    )
    projections = {
        name: nullif(get("fields", col("_indexes")[i]), lit(""))
        for i, name in enumerate(columns)
    }
    return records.withColumns(projections).drop("fields", "_indexes")
