"""Load downloaded files as rows, select their latest versions, and decode binary formats on executors."""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from areapulse.operators.reshape import latest

UNREADABLE = "unreadable file"
FILE_VERSION_ORDER = ("fetched_at", "file_id")

# Exceptions the standard library raises on truncated, encrypted or otherwise malformed ZIP, XML and text content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Decoder = Callable[[bytes], Iterable[Sequence[tuple]]]


def read_landed_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read the files in a folder as downloads, with ``file_id``, ``url``, ``fetched_at`` and ``file_bytes``."""
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select(
            xxhash64("path", "modificationTime").alias("file_id"),
            col("path").alias("url"),
            col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            col("content").alias("file_bytes"),
        )
    )


def get_latest_files(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched ``file_id`` for each key, breaking ties by the highest id."""
    return latest(
        candidates.select(*keys, *FILE_VERSION_ORDER), keys, FILE_VERSION_ORDER
    ).drop("fetched_at")


def decode_files(files: DataFrame, decoder: Decoder, schema_ddl: str) -> DataFrame:
    """Replace ``file_bytes`` with the rows decoded from it, keeping the file's other columns.

    The decoder yields lists of tuples with the columns in ``schema_ddl`` followed by a ``problem``, normally None.
    It must detect any corruption before it yields. A null or corrupt file produces one row marked as unreadable.
    """
    metadata_fields = [field for field in files.schema if field.name != "file_bytes"]
    metadata_cols = [field.name for field in metadata_fields]
    decoded_schema = StructType.fromDDL(f"{schema_ddl}, problem string")
    row_type = to_arrow_type(decoded_schema)

    def decode_chunks(content: bytes | None) -> Iterator[pa.StructArray]:
        try:
            for rows in decoder(content or b""):
                yield pa.array(rows, row_type)
        except _CORRUPT_FILE_ERRORS:
            yield pa.array([{"problem": UNREADABLE}], row_type)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.select(metadata_cols)
            for index, content in enumerate(batch["file_bytes"]):
                for chunk in decode_chunks(content.as_py()):
                    repeated = [
                        column.take(np.full(len(chunk), index))
                        for column in metadata.columns
                    ]
                    yield pa.record_batch(
                        [*repeated, *chunk.flatten()],
                        names=[*metadata_cols, *decoded_schema.names],
                    )

    return files.mapInArrow(
        decode_batches, StructType([*metadata_fields, *decoded_schema])
    )
