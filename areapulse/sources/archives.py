"""Read CSV members of ZIP archives. Python only decompresses the member; Spark expressions parse it."""

import codecs
import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from functools import partial
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from areapulse.sources.csv_text import RECORD, select_csv_columns
from areapulse.sources.downloads import decode_files

MISSING_MEMBER = "missing member"
BLOCK_SIZE = 4 << 20


def read_zip_member(
    archives_df: DataFrame,
    name_part: str,
    columns: Mapping[str, str | re.Pattern],
    encoding: str = "utf-8-sig",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Read CSV records as string columns from each archive's first member whose name contains ``name_part``.

    ``record_no`` starts at 1. An archive that is corrupt or lacks the member yields a single row with ``problem``
    set. Members are streamed in blocks, so the decompressed data does not have to fit in memory.
    """
    decoder = partial(
        _decompress_member,
        name_part=name_part,
        encoding=codecs.lookup(encoding).name,
        block_size=block_size,
    )
    blocks_df = decode_files(archives_df, decoder, "records_before int, body string")
    return (
        select_csv_columns(blocks_df, columns)
        .filter(col("record_no").isNotNull() | col("problem").isNotNull())
        .withColumn("record_no", col("records_before") + col("record_no"))
        .drop("records_before")
    )


def _decompress_member(
    content: bytes, name_part: str, encoding: str, block_size: int
) -> Iterator[list[tuple]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = next(
            (entry for entry in archive.infolist() if name_part in entry.filename), None
        )
        if member is None:
            yield [(None, None, MISSING_MEMBER)]
        elif member.file_size <= block_size:
            yield [(0, archive.read(member).decode(encoding), None)]
        else:
            with io.TextIOWrapper(archive.open(member), encoding, newline="") as stream:
                # The checksum is only verified at EOF, so read the whole member once before yielding any blocks.
                while stream.read(block_size):
                    pass
                stream.seek(0)
                for record_offset, body in _blocks(stream, block_size):
                    yield [(record_offset, body, None)]


def _blocks(stream: TextIO, block_size: int) -> Iterator[tuple[int, str]]:
    """Split a CSV stream into blocks at record boundaries, repeating the header in each block."""
    header, remainder, record_offset = None, "", 0
    while (chunk := stream.read(block_size)) or remainder:
        buffer = remainder + chunk
        matches = list(re.finditer(RECORD, buffer))
        remainder = buffer[matches.pop().start() :] if chunk and matches else ""
        records = [match[0] for match in matches]
        if header is None and records:
            header = records.pop(0)
        if records:
            yield record_offset, "\n".join([header, *records])
            record_offset += len(records)
