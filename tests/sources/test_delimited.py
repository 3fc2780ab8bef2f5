"""Tests that splitting a CSV file into byte ranges neither drops nor duplicates records."""

import csv
import io
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.sources.decoders import delimited

WIDTH = 32
FIELD_STRATEGY = st.text(alphabet='a,"\n\r\\ é😀\x00', max_size=6)
RECORD_STRATEGY = st.lists(FIELD_STRATEGY, min_size=1, max_size=3)
QUOTING_STRATEGY = st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def serialize_csv(records: list[list[str]], quoting: int) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    return buffer.getvalue().encode()


def pad_records(records, width: int = WIDTH) -> list[list[str]]:
    return sorted(fields + [""] * (width - len(fields)) for fields in records if fields)


def read_in_ranges(
    content: bytes, range_bytes: int, width: int = WIDTH
) -> list[list[str]]:
    file = io.BytesIO(content)
    records = []
    in_quotes = False
    for start in range(0, len(content), range_bytes):
        for table in delimited.records(
            file, width, start, start + range_bytes, in_quotes
        ):
            records += [list(record.values()) for record in table.to_pylist()]
        in_quotes = delimited.scan_quote_states(file, start, start + range_bytes)[
            in_quotes
        ]
    return sorted(records)


@DETERMINISTIC_SETTINGS
@given(st.lists(RECORD_STRATEGY, max_size=8), QUOTING_STRATEGY, st.integers(1, 40))
def test_records_round_trip_for_any_range_size(records, quoting, range_bytes):
    assert read_in_ranges(
        serialize_csv(records, quoting), range_bytes, width=3
    ) == pad_records(records, width=3)


@DETERMINISTIC_SETTINGS
@given(RECORD_STRATEGY, QUOTING_STRATEGY)
def test_header_round_trips(column_names, quoting):
    file = io.BytesIO(serialize_csv([column_names, ["next"]], quoting))
    assert delimited.header(file) == column_names
    assert file.read() == serialize_csv([["next"]], quoting)


@DETERMINISTIC_SETTINGS
@given(st.text(alphabet='a,""\n\r', max_size=30), st.integers(1, 9))
def test_malformed_quoting_parses_consistently_across_range_sizes(text, range_bytes):
    def try_parse(size: int):
        try:
            return read_in_ranges(text.encode(), size)
        except ValueError as error:
            return str(error)

    assert try_parse(range_bytes) == try_parse(1000)
    if "\r" not in text and try_parse(1000) != "a quoted field is never closed":
        assert try_parse(1000) == pad_records(csv.reader(io.StringIO(text)))


def test_preserves_mid_file_bom_and_bare_carriage_return():
    content = "\N{BOM}a\n\N{BOM}b\nc\rd\n".encode()
    assert read_in_ranges(content, 1, width=1) == [["a"], ["c\rd"], ["\N{BOM}b"]]


def test_preserves_long_fields_with_control_characters_in_large_file():
    # Synthetic, deliberately corrupted text. Arrow uses a different code path to scan long fields.
    rng = Random(1)
    alphabet = "abcdefgh" * 9 + '\x00\r\n,"'
    records = [
        ["".join(rng.choices(alphabet, k=80)) for _ in range(rng.choice([1, 3, 3, 3]))]
        for _ in range(25_000)
    ]
    content = serialize_csv(records, csv.QUOTE_MINIMAL)
    assert read_in_ranges(content, len(content), width=3) == pad_records(
        records, width=3
    )


def test_read_inside_unclosed_quote_stops_at_range_end():
    file = io.BytesIO(b'a,b\n"open\n' + b"1,2\n" * 10_000)
    assert not list(delimited.records(file, 2, 1000, 2000, starts_quoted=True))
    assert file.tell() <= 2004
