"""Serialize and parse WARC records (ISO 28500), recovering from corrupt byte ranges when reading."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 256 << 20
_MAX_HEADER_BYTES = 16 << 20
_MAX_BUFFERED_MEMBER_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 4 << 10
_GZIP_WBITS = 31

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_OR_MEMBER_START = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_MEMBER_START = re.compile(_GZIP_MAGIC)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A validated WARC record. If it is gzipped, the offset and length refer to the enclosing gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range that failed to parse, with the first validation error encountered in it."""

    offset: int
    length: int
    problem: str


class _CorruptDataError(Exception):
    """A validation failure. ``rescued`` holds any records recovered from the ``length`` bytes read before it."""

    def __init__(self, problem: str, rescued: Iterable[Record] = (), length: int = 0):
        super().__init__(problem)
        self.rescued, self.length = rescued, length


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its content length and block digest, gzipped by default. None fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def scan_archive(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped archive. Together they cover every byte.

    After a validation failure, scanning resumes at the next gzip member or version line that yields a valid record.
    A record larger than ``max_record_bytes`` is reported as a corrupt range.

    A member can be any size and contain multiple records, e.g. when the whole archive was gzipped as one stream.
    If such a member is corrupt, it is reported as a corrupt range, but records with verified block digests are kept.
    """
    return _scan_entries(
        _BufferedSource(file), _RECORD_OR_MEMBER_START, max_record_bytes
    )


class _BufferedSource:
    """Buffered random-access reader over a file, optionally limited to its first ``size`` bytes."""

    def __init__(self, file: pa.NativeFile, size: int | None = None):
        self.file, self.size = file, size or file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset >= stop:
            return b""
        if offset < self._start or stop > self._start + len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self.file.read_at(read_size, offset)
        return self._buffer[offset - self._start : stop - self._start]

    def leave(self, offset: int) -> None:
        """Signal that bytes before ``offset`` will not be read again and can be released."""

    def find(self, start_pattern: re.Pattern, offset: int) -> int:
        """Return the offset of the next candidate record start, or the source size if there is none."""
        while offset < self.size:
            self.leave(offset)
            if match := start_pattern.search(
                self.read(offset, _READ_CHUNK_BYTES + _VERSION_BYTES)
            ):
                return offset + match.start()
            offset += _READ_CHUNK_BYTES
        return self.size


class _DecompressedSource(_BufferedSource):
    """Lazy reader over a gzip member's decompressed ``chunks``, which are buffered until released by ``leave``."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._chunks, self.size = chunks, size
        self._start, self._buffer = 0, bytearray()

    def read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        while self._start + len(self._buffer) < stop:
            self._buffer += next(self._chunks)
        return bytes(self._buffer[offset - self._start : stop - self._start])

    def leave(self, offset: int) -> None:
        del self._buffer[: offset - self._start]
        self._start = offset


def _scan_entries(
    source: _BufferedSource, start_pattern: re.Pattern, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range, recovered_end = 0, None, 0
    while offset < source.size:
        source.leave(offset)
        try:
            if (
                start_pattern is _RECORD_OR_MEMBER_START
                and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                length, entries = _read_gzip_member(source, offset, max_record_bytes)
            elif offset < recovered_end:
                raise _CorruptDataError(
                    "record was stored uncompressed in a member that has been read"
                )
            else:
                record = _read_record(source, offset, max_record_bytes)
                length, entries = record.length, [record]
        except _CorruptDataError as error:
            yield from error.rescued
            corrupt_range, recovered_end = corrupt_range or CorruptRange(
                offset, 0, str(error)
            ), max(recovered_end, offset + error.length)
            offset = source.find(start_pattern, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset, corrupt_range = offset + length, None
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


def _inflate(source: _BufferedSource, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the file offset reached so far."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = source.read(offset, _READ_CHUNK_BYTES)
        if not compressed:
            raise _CorruptDataError("gzip member is cut short")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptDataError("gzip member is corrupt") from error
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _read_gzip_member(
    source: _BufferedSource, offset: int, max_record_bytes: int
) -> tuple[int, Iterator[Record | CorruptRange]]:
    """Validate a gzip member and return its length and entries. Members too large to buffer are decompressed twice."""
    buffered_chunks, size, end, problem = [], 0, offset, None
    try:
        for chunk, end in _inflate(source, offset):
            size += len(chunk)
            if size <= _MAX_BUFFERED_MEMBER_BYTES:
                buffered_chunks.append(chunk)
    except _CorruptDataError as error:
        problem = str(error)
    if problem and (
        next_member_offset := _find_first_valid_member(source, offset + 1, end)
    ):
        return _read_gzip_member(
            _BufferedSource(source.file, next_member_offset), offset, max_record_bytes
        )
    chunks = (
        iter(buffered_chunks)
        if size <= _MAX_BUFFERED_MEMBER_BYTES
        else (chunk for chunk, _ in _inflate(source, offset))
    )
    member_entries = _scan_entries(
        _DecompressedSource(chunks, size), _VERSION_LINE, max_record_bytes
    )
    entries = (
        entry._replace(offset=offset, length=end - offset) for entry in member_entries
    )
    if problem:
        entries = filter(_has_verified_block_digest, entries)
    first_entries = list(islice(entries, 2))
    if problem:
        # Discard a single record even if its block is intact: the corruption may be in its header, which has no digest.
        raise (
            _CorruptDataError(problem, chain(first_entries, entries), end - offset)
            if len(first_entries) > 1
            else _CorruptDataError(problem)
        )
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise _CorruptDataError(
            first_entries[0].problem if first_entries else "gzip member is empty"
        )
    return end - offset, chain(first_entries, entries)


def _find_first_valid_member(
    source: _BufferedSource, offset: int, stop: int
) -> int | None:
    """Return the offset of the first valid gzip member starting in ``[offset, stop)``, or None.

    This is needed because decompressing a truncated member can overrun into the members that follow it.
    """
    bounded_source = _BufferedSource(source.file, stop)
    while (
        offset < stop and (offset := bounded_source.find(_MEMBER_START, offset)) < stop
    ):
        try:
            deque(_inflate(source, offset), maxlen=0)
            return offset
        except _CorruptDataError:
            offset += 1
    return None


def _has_verified_block_digest(entry: Record | CorruptRange) -> bool:
    return (
        isinstance(entry, Record)
        and entry.fields.get("warc-block-digest", "").lower().partition(":")[0]
        in _DIGEST_ALGORITHMS
    )


def _read_record(source: _BufferedSource, offset: int, max_record_bytes: int) -> Record:
    fields, block_start = _read_header(source, offset)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("content length is not a number")
    length = int(fields["content-length"])
    if length > max_record_bytes:
        raise _CorruptDataError("record is too large")
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("record does not end where its length says")
    block = source.read(block_start, length)
    _verify_digest(fields.get("warc-block-digest", ""), block, "block")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = (
        [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
        if is_http
        else (b"", block)
    )
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields.get("warc-payload-digest", ""), payload, "payload")
    return Record(
        offset,
        block_start + length + len(_BLANK_LINE) - offset,
        fields,
        http_head,
        payload,
    )


def _read_header(source: _BufferedSource, offset: int) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields, keyed by lowercase name, and the content block's offset."""
    header = source.read(offset, _READ_CHUNK_BYTES)
    if not _VERSION_LINE.match(header):
        raise _CorruptDataError("no version line")
    while (end := header.find(_BLANK_LINE)) < 0:
        if len(header) >= min(
            _MAX_HEADER_BYTES, source.size - offset
        ) or _VERSION_LINE.search(header, 1):
            raise _CorruptDataError("header is cut short")
        header = source.read(offset, 4 * len(header))
    fields = {}
    for line in re.sub(
        r"\r\n[ \t]+", " ", header[_VERSION_BYTES:end].decode(errors="replace")
    ).split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon or name.lower() in fields.keys() & _REQUIRED_FIELDS:
            raise _CorruptDataError("header is malformed")
        fields[name.lower()] = value.strip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptDataError("header lacks a required field")
    return fields, offset + end + len(_BLANK_LINE)


def _verify_digest(labelled_digest: str, content: bytes, part_name: str) -> None:
    algorithm, _, expected_digest = labelled_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptDataError(f"{part_name} digest does not match")
