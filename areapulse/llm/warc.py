"""Write web pages to WARC archives and read archives, including corrupt ones, into DataFrames."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, instr, length, sha2, struct, substr, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from areapulse.files import ClusterPath, TaskFolder
from areapulse.llm.batches import CHUNK_BYTES, to_record_batch, iter_rows, chunk_by_size
from areapulse.llm.frames import materialize, text_or_empty, write_table
from areapulse.llm.warc_format import (
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    build_record,
    scan_archive,
    format_sha1_digest,
)
from areapulse.session import get_full_parallelism

ARCHIVE_BYTES = 64 << 20

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)


class WarcReadResult(NamedTuple):
    """Result of reading a folder of archives. Both DataFrames locate each row by ``file``, ``offset`` and ``length``.

    ``records`` contains each record's ``fields`` (keyed by lowercase name), ``http_head`` and ``payload``.
    ``gaps`` is the quarantine log: each byte range with no valid record, along with its ``problem``.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one gzipped record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response record and the rest as revisit records that refer to it. Ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields. The manifest is written last and lists the committed archives, so orphaned files from
    failed tasks are ignored.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Spaces and control characters in urls
    are percent-encoded. Null ids sort lowest. Every row produces a record, and rows tied for the highest id are all
    written as responses. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    if ClusterPath(spark, f"{folder}/{_MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds archives")
    archive_folder = TaskFolder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_page_record(warc_date, *row) for row in iter_rows(batches))
        for archive_index, chunk in enumerate(
            chunk_by_size(records, len, archive_bytes)
        ):
            content = b"".join(chunk)
            file_name = f"{TaskContext.get().partitionId():06d}-{archive_index:04d}-{xxhash.xxh3_64_hexdigest(content)}.warc.gz"
            archive_folder.write(file_name, content)
            yield pa.record_batch({"file": [file_name], "records": [len(chunk)]})

    html = text_or_empty("html")
    hashed_df = pages_df.select(
        unhex(sha2(html, 256)).alias("content"),
        struct(
            col("page_id").cast("bigint").alias("id"),
            col("url").cast("string").alias("url"),
        ).alias("page"),
        html.cast("binary").alias("text"),
    )
    eligible_df = hashed_df.where(length("text") >= min_revisit_bytes)
    originals_df = eligible_df.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    linked_df = hashed_df.join(
        materialize(originals_df.where("copies > 1").drop("copies")), "content", "left"
    )
    write_table(
        linked_df.drop("content").mapInArrow(
            write_partition, "file string, records bigint"
        ),
        f"{folder}/{_MANIFEST}",
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> WarcReadResult:
    """Read the archives in a folder's manifest, or all ``.warc`` and ``.warc.gz`` files under it if there is none.

    Each file is streamed by one task. Every record's framing, gzip checksum and digests are validated. Invalid data
    is logged as a gap, and subsequent records are recovered. The result is materialized in the shared folder so that
    records and gaps come from a single scan.
    """
    archive_folder = TaskFolder(spark, folder)

    def to_row(file_name: str, entry: Record | CorruptRange) -> tuple:
        return (
            (file_name, *entry, None)
            if isinstance(entry, Record)
            else (file_name, *entry[:2], None, b"", b"", entry.problem)
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with archive_folder.open(file_name) as file:
                entries = scan_archive(file, max_record_bytes)
                for chunk in chunk_by_size(
                    entries,
                    lambda entry: entry.length + len(entry[-1]),
                    4 * CHUNK_BYTES,
                ):
                    yield to_record_batch(
                        [to_row(file_name, entry) for entry in chunk], _ENTRY_SCHEMA
                    )

    files_df = _list_archive_files(spark, folder).repartition(
        get_full_parallelism(spark)
    )
    entries_df = materialize(
        files_df.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))
    )
    gaps_df = entries_df.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    return WarcReadResult(entries_df.where("problem IS NULL").drop("problem"), gaps_df)


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    if ClusterPath(spark, f"{folder}/{_MANIFEST}").exists():
        return spark.read.schema("file string").parquet(f"{folder}/{_MANIFEST}")
    files_df = spark.read.load(
        str(folder),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    root = unquote(urlsplit(ClusterPath(spark, folder).uri()).path).rstrip("/")
    return files_df.select(
        substr("path", instr("path", f"{root}/") + len(root) + 1).alias("file")
    )


def _build_page_record(
    warc_date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = format_sha1_digest(payload)

    def build_record_id(page_ref: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_ref['id'], page_ref['url'], warc_date, digest))).urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page_ref["url"] or "about:blank",
        )

    is_revisit = original is not None and original["id"] != page["id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if not is_revisit:
        return build_record(fields, _HTTP_HEAD % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["id"],
    }
    return build_record(fields | revisit_fields, _HTTP_HEAD % len(payload))
