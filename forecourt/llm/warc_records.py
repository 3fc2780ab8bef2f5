"""Low-level WARC handling: serialise records and recover them from corrupt files."""

import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 12
_SEARCH_BYTES = 1 << 16


class Record(NamedTuple):
    """A validated record and its byte range in the file. Field names are lower-cased."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    start: int
    end: int
    problem: str


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as its own gzip member, adding the length and block digest headers."""
    computed_fields = {
        "WARC-Block-Digest": format_sha1_digest(sha1(block).hexdigest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in {**fields, **computed_fields}.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def format_sha1_digest(hex_digest: str) -> str:
    """Convert a hex SHA-1 digest to the ``sha1:<base32>`` form usual in WARC headers."""
    return "sha1:" + b32encode(bytes.fromhex(hex_digest)).decode()


def unlabelled(digest: str) -> str | None:
    """Convert a header's SHA-1 digest to hex, or return None for any other kind of digest."""
    if match := re.fullmatch(
        r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower()
    ):
        return match[1] or b32decode(match[2].upper()).hex()
    return None


def scan_records(
    file: BinaryIO, size: int, max_record_bytes: int, start: int = 0
) -> Iterator[Record | Gap]:
    """Yield records and gaps that cover every byte from ``start`` to ``size`` exactly once.

    Records may be gzipped or plain. After a validation error, reading resumes at the next gzip
    member or version line that starts a valid record. Memory is bounded by ``max_record_bytes``;
    longer records are reported as gaps.
    """
    offset, gap = start, None
    while offset < size:
        try:
            record = _read_record_at(file, offset, size, max_record_bytes)
        except (ValueError, zlib.error) as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_start(file, offset + 1, size)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield record
        offset, gap = record.end, None
    if gap:
        yield gap


def find_first_record_offset(
    file: BinaryIO, offsets: range, size: int, max_record_bytes: int
) -> int | None:
    """Return the first record start in ``offsets``, which is a safe split point, or None.

    A payload may be a nested archive whose records look like top-level ones. The scan starts
    ``max_record_bytes`` early so that it is past any such payload when it reaches ``offsets``.
    """
    end = min(offsets.stop + max_record_bytes, size)
    for record in scan_records(
        file, end, max_record_bytes, max(offsets.start - max_record_bytes, 0)
    ):
        if isinstance(record, Record) and record.start >= offsets.start:
            return record.start if record.start in offsets else None
    return None


def _find_next_start(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _SEARCH_BYTES):
        file.seek(start)
        match = _RECORD_START.search(file.read(_SEARCH_BYTES + _START_BYTES))
        if match and match.start() < _SEARCH_BYTES:
            return start + match.start()
    return size


def _read_record_at(
    file: BinaryIO, start: int, size: int, max_record_bytes: int
) -> Record:
    file.seek(start)
    data = file.read(_READ_BYTES)
    if data.startswith(_GZIP_MAGIC):
        data, end = _inflate(file, data, max_record_bytes)
        _check_record_bounds(start, end, size, max_record_bytes)
        fields, block_start, length = _parse_header(data)
    else:
        while _BLANK_LINE not in data and len(data) < min(
            _MAX_HEADER_BYTES, size - start
        ):
            data += file.read(len(data))
        fields, block_start, length = _parse_header(data)
        end = start + length
        _check_record_bounds(start, end, size, max_record_bytes)
        data = data[:length] + file.read(max(length - len(data), 0))
    if len(data) != length or not data.endswith(_BLANK_LINE):
        raise ValueError("the record does not end where its length says")
    block = data[block_start : -len(_BLANK_LINE)]
    if unlabelled(fields.get("warc-block-digest", "")) not in (
        None,
        sha1(block).hexdigest(),
    ):
        raise ValueError("the block does not match its digest")
    return Record(start, end, fields, block)


def _check_record_bounds(
    start: int, end: int, size: int, max_record_bytes: int
) -> None:
    if end > size or end - start > max_record_bytes:
        raise ValueError("the record is cut off or too long")


def _inflate(file: BinaryIO, data: bytes, max_record_bytes: int) -> tuple[bytes, int]:
    """Decompress and CRC-check the gzip member starting in ``data``; return content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while data:
        content += decompressor.decompress(data, max_record_bytes + 1 - len(content))
        if len(content) > max_record_bytes:
            raise ValueError("the record is too long")
        if decompressor.eof:
            return bytes(content), file.tell() - len(decompressor.unused_data)
        data = file.read(min(2 * len(data), _SEARCH_BYTES))
    raise ValueError("the gzip member is cut off")


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields, the block's start offset and the total record length."""
    header_end = data.find(_BLANK_LINE)
    if not _VERSION_LINE.match(data) or header_end < 0:
        raise ValueError("there is no WARC header")
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", data[_START_BYTES:header_end].decode(errors="replace")
    )
    fields = {}
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which produces duplicate fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise ValueError("a header line is malformed or repeated")
        fields[name] = value.strip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise ValueError("a required header field is missing")
    if not fields["content-length"].isdecimal():
        raise ValueError("the length is not a number")
    block_start = header_end + len(_BLANK_LINE)
    return (
        fields,
        block_start,
        block_start + int(fields["content-length"]) + len(_BLANK_LINE),
    )
