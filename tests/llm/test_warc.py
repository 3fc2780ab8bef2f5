"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import gzip
import io
from hashlib import sha1
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from forecourt.llm.warc import read_archives, write_archives
from forecourt.llm.warc_records import (
    Gap,
    Record,
    find_first_record_offset,
    gzip_record,
    scan_records,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, add_colliding_columns

SCHEMA = "page_id bigint, url string, html string"
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def make_gzip_member(page_id: int, block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "-",
    }
    return gzip_record(headers, block, level=6)


def recover_records(content: bytes, limit: int = 1 << 20) -> list:
    entries = list(scan_records(io.BytesIO(content), len(content), limit))
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(content),
    ]
    assert not any(
        isinstance(a, Gap) and isinstance(b, Gap) for a, b in pairwise(entries)
    )
    return entries


BLOCKS = [
    b"",
    b"WARC/1.1\r\ndecoy\r\n\r\n",
    b"\x1f\x8b\x08" * 9,
    Random(1).randbytes(5000),
    b"z",
]
GZIP_MEMBERS = [
    make_gzip_member(page_id, block) for page_id, block in enumerate(BLOCKS)
]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.booleans(), min_size=len(BLOCKS), max_size=len(BLOCKS)),
    st.integers(0, len(BLOCKS) - 1),
    st.integers(0, 300),
    st.integers(0, 300),
    st.sampled_from([b"", b"\xff", b"\x1f\x8b\x08", b"WARC/1.0\r\n", bytes(70_000)]),
)
def test_recovers_all_intact_records_without_altering_blocks(
    gzip_flags, record_index, skip_bytes, deleted_bytes, noise
):
    parts = [
        part if is_gzipped else gzip.decompress(part)
        for part, is_gzipped in zip(GZIP_MEMBERS, gzip_flags)
    ]
    offsets = list(accumulate(map(len, parts), initial=0))
    content = b"".join(parts)
    corrupt_offset = offsets[record_index] + skip_bytes
    entries = recover_records(
        content[:corrupt_offset] + noise + content[corrupt_offset + deleted_bytes :]
    )
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    spans = zip(BLOCKS, pairwise(offsets))
    intact = [
        block
        for block, (start, end) in spans
        if end <= corrupt_offset or start >= corrupt_offset + deleted_bytes
    ]
    assert set(intact) <= set(blocks) <= set(BLOCKS) and len(set(blocks)) == len(blocks)


NESTED_ARCHIVE = make_gzip_member(
    9, b"".join(GZIP_MEMBERS) + gzip.decompress(GZIP_MEMBERS[-1])
)
INTACT_PARTS = [*GZIP_MEMBERS, NESTED_ARCHIVE]
INTACT_PARTS += [gzip.decompress(part) for part in INTACT_PARTS]
PARTS = [
    *INTACT_PARTS,
    *(part[: len(part) * 3 // 4] for part in INTACT_PARTS),
    bytes(30_000),
]
MAX_RECORD_BYTES = 8000


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.sampled_from(PARTS), min_size=1, max_size=20), st.integers(500, 20_000)
)
def test_split_scan_matches_full_scan_with_nested_archives(parts, split_size):
    content = b"".join(parts)
    file, size = io.BytesIO(content), len(content)
    offsets = range(split_size, size, split_size)
    boundaries = [
        find_first_record_offset(
            file, range(pos, pos + split_size), size, MAX_RECORD_BYTES
        )
        for pos in offsets
    ]
    splits = pairwise([0, *filter(None, boundaries), size])
    actual = [
        entry
        for start, end in splits
        for entry in scan_records(file, end, MAX_RECORD_BYTES, start)
    ]
    expected = recover_records(content, MAX_RECORD_BYTES)
    assert [(type(entry), entry.end) for entry in actual] == [
        (type(entry), entry.end) for entry in expected
    ]
    assert [entry.start for entry in actual] == [entry.start for entry in expected]


def test_large_corrupt_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(b"".join(Random(2).choices(PARTS, k=200)))
    (tmp_path / "small.warc.gz").write_bytes(GZIP_MEMBERS[0])
    unsplit_df = read_archives(spark, str(tmp_path), MAX_RECORD_BYTES)
    split_df = read_archives(spark, str(tmp_path), MAX_RECORD_BYTES, piece_bytes=25_000)
    assert collect_sorted_rows(split_df.drop("problem")) == collect_sorted_rows(
        unsplit_df.drop("problem")
    )
    partition_counts = split_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < unsplit_df.count() / 4


def test_oversized_record_is_quarantined_without_decompression():
    gap, record = recover_records(
        make_gzip_member(1, bytes(9_000_000)) + GZIP_MEMBERS[-1], limit=1000
    )
    assert (gap.problem, record.block) == ("the record is too long", b"z")


@pytest.mark.usefixtures("either_join")
def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 300_000
    base_rows = [
        (100 + n, None, html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, small_html, small_html, huge_html])
    ]
    duplicate_rows = [
        (n, "http://a.example/a b\r\nX: y", large_html)
        for n in (*range(-5, 40), 7, 39, None)
    ]
    pages_df = make_df(spark, SCHEMA, base_rows + duplicate_rows)
    archive_dir = tmp_path / "an archive 100%"
    manifest_df = write_archives(
        add_colliding_columns(pages_df, "payload", "content"), str(archive_dir)
    )
    assert sum(row.records for row in manifest_df.collect()) == len(
        base_rows + duplicate_rows
    )

    def build_expected_row(
        page_id: int | None, url: str | None, html: str | None
    ) -> tuple:
        payload = (html or "").encode()
        target_uri = url and "http://a.example/a%20b%0D%0AX:%20y" or "about:blank"
        is_revisit = html == large_html and page_id != 39
        record_fields = (
            ("revisit", 39, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            target_uri,
            len(payload),
            sha1(payload).hexdigest(),
            *record_fields,
        )

    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    actual = collect_sorted_rows(read_archives(spark, str(archive_dir)), *columns)
    assert actual == sort_rows(
        build_expected_row(*page) for page in base_rows + duplicate_rows
    )
    for file in archive_dir.glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_gaps_report_byte_range_and_error(spark, tmp_path):
    first, _, _, corrupt, last = GZIP_MEMBERS
    corrupt = corrupt[:-9] + b"?" + corrupt[-8:]
    (tmp_path / "a.warc.gz").write_bytes(first + corrupt + last + first[:30])
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not an archive")
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "offset", "length", "page_id", "problem"
    )
    lengths = [len(first), len(corrupt), len(last), 30]
    assert [row[1:3] for row in actual] == list(zip(lengths, [0, None, 4, None]))
    assert "incorrect data check" in actual[1][3] and "cut off" in actual[3][3]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).collect() == []
