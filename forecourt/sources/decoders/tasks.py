"""``mapInArrow`` functions for the landing folder. Each holds a bounded batch in memory."""

import io
import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import compute, fs

from forecourt.sources.decoders import delimited, workbook
from forecourt.sources.decoders.storage import new_file, resolve_filesystem

Batches = Iterator[pa.RecordBatch]

CSV_EXTENSIONS = ("csv", "txt")
WORKBOOK_EXTENSIONS = ("xlsx",)

# Field values that publishers use to represent missing data.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None")

_BATCH_ROWS = 8192

# File names that Spark would ignore, allow path traversal, contain glob characters or are too long.
_UNSAFE_NAME = re.compile(r"^(?:[._]|~~|.{241}|\Z)|[/\\:*?\[\]{}]|[^ -~]")

# An unsafe name is replaced by its hash, and the original is saved in a hidden sidecar file.
_HASHED_NAME = re.compile(r"~~[0-9a-f]{64}")

# Sidecar and temporary files created during landing. Every other file is treated as input.
_INTERNAL_FILE_NAME = re.compile(rf"\.(?:{_HASHED_NAME.pattern}|draft-[0-9a-f]{{32}})")


def _to_stored_name(name: str) -> str:
    return (
        f"~~{sha256(name.encode()).hexdigest()}" if _UNSAFE_NAME.search(name) else name
    )


def _get_file_metadata(
    filesystem: fs.FileSystem, root: str, stored_name: str, byte_count: int
) -> dict:
    name = stored_name
    sidecar_path = f"{root}/.{stored_name}"
    if (
        _HASHED_NAME.fullmatch(stored_name)
        and filesystem.get_file_info(sidecar_path).is_file
    ):
        with filesystem.open_input_file(sidecar_path) as file:
            name = file.read().decode()
    return {
        "file_name": name,
        "stored_name": stored_name,
        "extension": name.rpartition(".")[2].lower() if "." in name else "",
        "byte_count": byte_count,
    }


def write_files(batches: Batches, folder: str) -> Batches:
    """Atomically write each row's ``file_bytes`` to a file named after its ``file_name``."""
    filesystem, root = resolve_filesystem(folder)

    def write_file(stored_name: str, content: bytes | pa.Buffer) -> None:
        with new_file(filesystem, f"{root}/{stored_name}") as file:
            file.write(content)

    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["file_bytes"]):
            stored_name = _to_stored_name(name)
            if stored_name != name:
                write_file(f".{stored_name}", name.encode())
            write_file(stored_name, content.as_buffer())
        yield batch.select(["file_name"])


def list_files(_: Batches, folder: str) -> Batches:
    """Yield the names, extension and size of each landed file, including empty and hidden files."""
    filesystem, root = resolve_filesystem(folder)
    files = (
        _get_file_metadata(filesystem, root, entry.base_name, entry.size)
        for entry in filesystem.get_file_info(fs.FileSelector(root))
        if entry.is_file and not _INTERNAL_FILE_NAME.fullmatch(entry.base_name)
    )
    while chunk := list(islice(files, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)


def describe_files(batches: Batches, folder: str) -> Batches:
    """Yield the same metadata as ``list_files``, given ``stored_name`` and ``byte_count``."""
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_get_file_metadata(filesystem, root, **f) for f in batch.to_pylist()]
        )


def scan_quotes(batches: Batches, folder: str) -> Batches:
    """Flag whether each CSV split ends inside quotes, for both possible initial quote states."""
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        states = []
        for split in batch.to_pylist():
            with _open_split(filesystem, root, split) as file:
                states.append(
                    delimited.scan_quote_states(file, split["start"], split["end"])
                )
        for name, values in zip(("from_outside", "from_inside"), zip(*states)):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def decode_pieces(
    batches: Batches,
    folder: str,
    columns: Sequence[str],
    by_position: bool,
    out: pa.Schema,
) -> Batches:
    """Decode each file split into one row per record, followed by one outcome row."""
    filesystem, root = resolve_filesystem(folder)
    outcome_type = out.field("outcome").type
    buffer, buffered_rows = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_split(filesystem, root, split) as file:
            for table in _decode_split(file, split, columns, by_position, outcome_type):
                buffer.append(table)
                buffered_rows += table.num_rows
                if buffered_rows >= _BATCH_ROWS:
                    yield from _to_output_batches(buffer, columns, out)
                    buffer, buffered_rows = [], 0
    yield from _to_output_batches(buffer, columns, out)


def _to_output_batches(
    tables: Sequence[pa.Table], columns: Sequence[str], out: pa.Schema
) -> Batches:
    """Concatenate tables into the output schema, using null for missing columns and null tokens."""
    combined = pa.concat_tables([out.empty_table(), *tables], promote_options="default")
    values = dict(zip(out.names, combined.combine_chunks().columns, strict=True))
    for name in columns:
        is_null_token = compute.is_in(values[name], pa.array(NULL_TOKENS))
        values[name] = compute.if_else(is_null_token, None, values[name])
    yield from pa.table(values, out).to_batches()


def _decode_split(
    file: BinaryIO, split: dict, columns: Sequence[str], by_position: bool, outcome_type
) -> Iterator[pa.Table]:
    file_name = split["file_name"]
    outcome = {
        "file_name": file_name,
        "byte_count": split["byte_count"],
        "record_count": 0,
    }
    try:
        header, tables = _read_header_and_records(file, split)
        header_names = [header_name.lower() for header_name in header]
        names = columns[: len(header_names)] if by_position else header_names
        positions = {name: names.index(name) for name in columns if name in names}
        if not positions:
            raise ValueError("the header has no known heading")
        outcome["missing_columns"] = ",".join(
            name for name in columns if name not in positions
        )
        outcome["extra_headings"] = sum(map(bool, header_names)) - len(positions)
        for records in tables:
            values = {
                name: records.column(position) for name, position in positions.items()
            }
            if "row_no" in records.column_names:
                values["row_no"] = records["row_no"]
            yield pa.table(
                {"file_name": pa.repeat(file_name, records.num_rows), **values}
            )
            outcome["record_count"] += records.num_rows
    except ValueError as error:
        # Storage errors propagate and fail the task so that Spark retries it.
        outcome["reason"] = str(error)
    yield pa.table({"outcome": pa.array([outcome], outcome_type)})


def _read_header_and_records(
    file: BinaryIO, split: dict
) -> tuple[list[str], Iterator[pa.Table]]:
    """Return the header and tables of its string columns. Workbook tables end with ``row_no``."""
    if not split["byte_count"]:
        raise ValueError("the file is empty")
    if split["extension"] in WORKBOOK_EXTENSIONS:
        rows = workbook.read_sheet_rows(file)
        row_no, cells = next(rows, (0, []))
        return cells if row_no == 1 else [], _batch_sheet_rows(rows, len(cells))
    if split["extension"] in CSV_EXTENSIONS:
        if split["unclosed"]:
            raise ValueError(delimited.UNCLOSED_QUOTE)
        header = delimited.header(file)
        starts_quoted = split["starts_quoted"] and split["start"] > file.tell()
        start = max(split["start"], file.tell())
        return header, delimited.records(
            file, len(header), start, split["end"], starts_quoted
        )
    raise ValueError("only CSV files and .xlsx workbooks can be read")


def _batch_sheet_rows(
    rows: Iterator[tuple[int, list[str]]], width: int
) -> Iterator[pa.Table]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        columns = zip(*[(cells + [""] * width)[:width] for _, cells in chunk])
        values = {str(position): column for position, column in enumerate(columns)}
        yield pa.table(
            {**values, "row_no": pa.array([row_no for row_no, _ in chunk], pa.int32())}
        )


def _open_split(filesystem: fs.FileSystem, root: str, split: dict) -> io.BufferedReader:
    buffer_size = min(max(split["byte_count"], 1), 1 << 20)
    return io.BufferedReader(
        filesystem.open_input_file(f"{root}/{split['stored_name']}"), buffer_size
    )
