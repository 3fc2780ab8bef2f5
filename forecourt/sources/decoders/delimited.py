"""Read the header and records of a CSV file or of one split (byte range), parsing with Arrow.

A split owns the lines that start in it, and the records that start on those lines. Quoted fields
can contain newlines, so the caller must specify whether a split's first line begins inside one.
Any malformed input raises ``ValueError``.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import compute
from pyarrow.csv import ConvertOptions, InvalidRow, ParseOptions, ReadOptions, read_csv

UNCLOSED_QUOTE = "a quoted field is never closed"

_BLOCK_BYTES = 4 * 1024 * 1024

# Matches one field: its quoted part, if any, and the remainder up to the next comma.
_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]++|"")*+)")?([^,]*+),')

# Matches text with no unclosed quoted field. A quote opens one only at the start of a field.
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')

# Arrow ends a record at a bare CR and can miss a comma after a NUL. During parsing, both are
# replaced with unique placeholders that do not occur in any file.
_CONTROL_CHAR_PLACEHOLDERS = {"\r": f"<{uuid4()}>", "\0": f"<{uuid4()}>"}
_BARE_CARRIAGE_RETURN = re.compile(r"\r(?!\n)")


def header(file: BinaryIO) -> list[str]:
    """Return the fields of the first record, leaving the file positioned at the next line."""
    file.seek(0)
    line = _read_lines(file, 1)
    while line in (b"\n", b"\r\n"):
        line = file.readline()
    record = (
        _read_to_record_end(file, line).decode().removesuffix("\n").removesuffix("\r")
    )
    fields = _FIELD_PATTERN.findall(f"{record},")
    if any("\r" in unquoted for _, unquoted in fields):
        raise ValueError("the lines end in neither LF nor CRLF")
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields]


def scan_quote_states(file: BinaryIO, start: int, end: int) -> tuple[bool, bool]:
    """Return whether a split ends inside a quoted field, for each start state: (unquoted, quoted)."""
    _seek_line(file, start)
    chunk = _read_lines(file, end - file.tell())
    return not _BALANCED_QUOTES.fullmatch(chunk), not _BALANCED_QUOTES.fullmatch(
        b'"' + chunk
    )


def records(
    file: BinaryIO, num_columns: int, start: int, end: int, starts_quoted: bool
) -> Iterator[pa.Table]:
    """Yield a split's records, in no particular order, as tables of ``num_columns`` string columns.

    Empty lines are skipped, and short records are padded with empty fields.
    """
    _seek_line(file, start)
    while starts_quoted and file.tell() < end and (line := file.readline()):
        starts_quoted = not _BALANCED_QUOTES.fullmatch(b'"' + line)
    while chunk := _read_lines(file, min(end - file.tell(), _BLOCK_BYTES)):
        yield _parse(_read_to_record_end(file, chunk), num_columns)


def _parse(chunk: bytes, num_columns: int) -> pa.Table:
    invalid_rows = []

    def collect_invalid_row(row: InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    column_names = [str(i) for i in range(num_columns)]
    csv_bytes = _prepare_for_arrow(chunk)
    table = read_csv(
        pa.BufferReader(csv_bytes),
        ReadOptions(
            column_names=column_names, block_size=len(csv_bytes), use_threads=False
        ),
        ParseOptions(newlines_in_values=True, invalid_row_handler=collect_invalid_row),
        ConvertOptions(column_types=dict.fromkeys(column_names, pa.string())),
    )
    if any(row.actual_columns > num_columns for row in invalid_rows):
        raise ValueError("a record is longer than the header")
    if invalid_rows:
        padded_rows = (
            row.text + "," * (num_columns - row.actual_columns) for row in invalid_rows
        )
        table = pa.concat_tables(
            [table, _parse("\n".join(padded_rows).encode(), num_columns)]
        )
    for char, placeholder in _CONTROL_CHAR_PLACEHOLDERS.items():
        if placeholder.encode() in csv_bytes:
            columns = [
                compute.replace_substring(col, placeholder, char)
                for col in table.columns
            ]
            table = pa.table(columns, column_names)
    return table


def _prepare_for_arrow(chunk: bytes) -> bytes:
    """Validate UTF-8 and replace bare CRs and NULs with placeholders.

    The prepended newline keeps Arrow from dropping a leading U+FEFF.
    """
    escaped = _BARE_CARRIAGE_RETURN.sub(
        _CONTROL_CHAR_PLACEHOLDERS["\r"], chunk.decode()
    ).replace("\0", _CONTROL_CHAR_PLACEHOLDERS["\0"])
    return f"\n{escaped}\n".encode()


def _seek_line(file: BinaryIO, offset: int) -> None:
    """Seek to the first line that starts at or after ``offset``."""
    file.seek(max(offset - 1, 0))
    if offset:
        file.readline()


def _read_lines(file: BinaryIO, size: int) -> bytes:
    """Read the lines that start within the next ``size`` bytes, stripping the file's BOM."""
    if size <= 0:
        return b""
    bom = b"" if file.tell() else BOM_UTF8
    return (file.read(size - 1) + file.readline()).removeprefix(bom)


def _read_to_record_end(file: BinaryIO, chunk: bytes) -> bytes:
    """Extend the chunk just read to the end of its last record. It must start on a record boundary."""
    lines = [chunk]
    is_closed = _BALANCED_QUOTES.fullmatch(chunk)
    while not is_closed:
        if not (line := file.readline()):
            raise ValueError(UNCLOSED_QUOTE)
        lines.append(line)
        is_closed = _BALANCED_QUOTES.fullmatch(b'"' + line)
    return b"".join(lines)
