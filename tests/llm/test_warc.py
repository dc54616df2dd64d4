"""Test WARC round trips and recovery from simulated corruption."""

import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest

from areapulse.llm.warc import read_archives, write_archives
from areapulse.llm.warc_format import (
    CorruptRange,
    Record,
    build_record,
    scan_archive,
    format_sha1_digest,
)
from areapulse.session import create_small_df
from tests.llm.corpus import to_multiset, make_text, with_conflicting_columns

PAGES = [
    (1, "http://example.org/a", "<p>é</p>"),
    (7, "http://example.org/b c\r\nWARC-Type: forged", "<p>é</p>"),
    (7, "http://example.org/tie", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "http://example.org/null", None),
    (3, "http://example.org/empty", ""),
    (4, "http://example.org/" + "long" * 5000, make_text("page", 400_000)),
    (5, "http://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(2)
    )


def record(record_id, compress):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return build_record(fields, make_text(record_id, 900).encode(), compress)


def read(content, **options):
    return list(scan_archive(pa.BufferReader(bytes(content)), **options))


def get_record_ids(entries):
    return [
        int(entry.fields["warc-record-id"][10:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]


def test_round_trip_preserves_pages(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), archive_bytes=600)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(record(0, True))
    records_df, corrupt_ranges_df = read_archives(spark, str(tmp_path))
    rows = records_df.collect()
    original_ids = {1: "7", None: "7", 2: "3"}
    field_names = ["page-id", "refers-to-page-id", "warc-payload-digest"]
    actual = ((*map(row.fields.get, field_names), row.payload) for row in rows)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert to_multiset(actual) == to_multiset(
        (
            page_id and str(page_id),
            original_ids.get(page_id),
            format_sha1_digest(html),
            b"" if page_id in original_ids else html,
        )
        for page_id, html in payloads
    )
    response_ids = {
        row.fields["warc-record-id"]
        for row in rows
        if row.fields["warc-type"] == "response"
    }
    assert (
        sum(
            row.fields["warc-refers-to"] in response_ids
            for row in rows
            if row.fields["warc-type"] == "revisit"
        )
        == 3
    )
    assert corrupt_ranges_df.isEmpty()
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES[4:6]), str(tmp_path), min_revisit_bytes=1)
    records = read_archives(spark, str(tmp_path)).records.collect()
    assert [row.fields["warc-type"] for row in records] == ["response"] * 2


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).records.isEmpty()


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("damage", ["flip", "cut", "behead", "overwrite"])
def test_skips_only_the_corrupt_record(compress, damage):
    rng = random.Random(damage)
    for corrupt_index in [0, 1, 2, 3] * 10:
        parts = [bytearray(record(record_id, compress)) for record_id in range(4)]
        offset = rng.randrange(
            200 if damage == "flip" else 1, len(parts[corrupt_index]) - 10
        )
        if damage == "flip":
            parts[corrupt_index][offset] ^= 0x55
        else:
            corrupt_variants = {
                "cut": parts[corrupt_index][:offset],
                "behead": parts[corrupt_index][offset:],
                "overwrite": b"\x1f\x8b\x08junk" * 9,
            }
            parts[corrupt_index] = corrupt_variants[damage]
        entries = read(b"".join(parts))
        assert get_record_ids(entries) == [
            record_id for record_id in range(4) if record_id != corrupt_index
        ]
        assert [entry.length for entry in entries] == list(map(len, parts))
        assert isinstance(entries[corrupt_index], CorruptRange) and entries[
            corrupt_index
        ].offset == sum(map(len, parts[:corrupt_index]))


def test_recovers_valid_records_within_multi_record_gzip_member():
    content = gzip.compress(
        record(0, False) + record(1, False)[:500] + record(2, False)
    )
    assert get_record_ids(read(content)) == [0, 2]
    assert read(content, max_record_bytes=100) == [
        CorruptRange(0, len(content), "record is too large")
    ]
    assert read(b"") == []


def test_reads_single_member_archive_with_bounded_memory():
    content = gzip.compress(
        (record(0, False) + record(1, False)) * 4000
        + b"junk" * 5_000_000
        + record(2, False),
        1,
    )
    tracemalloc.start()
    try:
        entry_types = [
            type(entry)
            for entry in scan_archive(pa.BufferReader(content), max_record_bytes=10_000)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entry_types == [Record] * 8000 + [CorruptRange, Record]
    assert peak_bytes < 20 << 20


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_complete_records_from_truncated_member_exactly_once(level):
    member = gzip.compress(
        b"".join(record(record_id, False) for record_id in range(40)), level
    )
    truncated = member[: len(member) // 2]
    entries = read(truncated + record(99, True))
    *recovered_ids, trailing_id = get_record_ids(entries)
    assert (
        recovered_ids == list(range(len(recovered_ids)))
        and 17 <= len(recovered_ids) <= 20
        and trailing_id == 99
    )
    assert [entry[:2] for entry in entries if isinstance(entry, CorruptRange)] == [
        (0, len(truncated))
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_random_corruption_never_duplicates_records_or_affects_other_members(level):
    rng = random.Random(level)
    records = [record(record_id, False) for record_id in range(16)]
    trailing_members = b"".join(
        gzip.compress(record_bytes, level) for record_bytes in records[12:]
    )
    for trial in range(200):
        member = bytearray(gzip.compress(b"".join(records[:12]), level))
        offset = rng.randrange(10, len(member))
        member[offset:] = (
            b"" if trial % 2 else bytes([member[offset] ^ 0x55]) + member[offset + 1 :]
        )
        payloads = [
            entry.payload
            for entry in read(member + trailing_members)
            if isinstance(entry, Record)
        ]
        assert len(payloads) == len(set(payloads))
        assert all(
            payload in record_bytes
            for payload, record_bytes in zip(payloads[-4:], records[12:], strict=True)
        )


def test_records_without_digest_are_not_recovered():
    records_without_digest = b"".join(
        record(record_id, False).replace(b"WARC-Block-Digest", b"Note")
        for record_id in range(40)
    )
    member = gzip.compress(records_without_digest)
    assert get_record_ids(read(member)) == list(range(40))
    assert read(member[:-100]) == [
        CorruptRange(0, len(member) - 100, "gzip member is cut short")
    ]


def test_discovers_external_archives_and_reports_corrupt_ranges(spark, tmp_path):
    crawl_dir = tmp_path / "my crawl"
    (crawl_dir / "day 1").mkdir(parents=True)
    (crawl_dir / "day 1" / "a.warc").write_bytes(b"junk" + record(0, False))
    (crawl_dir / "b.warc.gz").write_bytes(record(1, True) + record(2, True)[:50])
    records_df, corrupt_ranges_df = read_archives(spark, str(crawl_dir))
    assert records_df.count() == 2
    assert sorted(corrupt_ranges_df.collect()) == [
        ("b.warc.gz", len(record(1, True)), 50, "gzip member is cut short"),
        ("day 1/a.warc", 0, 4, "no version line"),
    ]
