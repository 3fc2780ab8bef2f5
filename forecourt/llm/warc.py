"""Write pages as WARC archives, and read archives that may be corrupt.

Tasks stream the files through Arrow's file systems (local, HDFS, S3 and GCS), one record at a time.
"""

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.batches import apply_batch_udf
from forecourt.llm.columns import text_or_empty
from forecourt.llm.warc_records import (
    Gap,
    Record,
    find_first_record_offset,
    gzip_record,
    format_sha1_digest,
    scan_records,
    unlabelled,
)
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import collect_metrics
from forecourt.session import get_shuffle_partitions
from forecourt.sources.decoders.storage import new_file, resolve_filesystem
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import materialize

GAP = "gap"

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "problem": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?[0-9]{1,19})>")
_HTTP_LENGTH = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})(?:\r\n|$)", re.IGNORECASE
)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_ENTRY_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return the record count per ``file``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least
    ``revisit_from_bytes`` are deduplicated: the largest page id is written as the ``response``, and
    the others as ``revisit`` records that refer to it and have no payload. Files are limited to
    about ``file_bytes`` before compression. The folder must not already contain archives, and a
    ``_SUCCESS`` marker is written on completion.

    Duplicate rows produce duplicate records. A page with a null id is never referenced, a null URL
    becomes ``about:blank``, whitespace in URLs is percent-encoded, and other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder).create()
    if target.matching("*.warc.gz"):
        raise FileExistsError(f"{target.uri} already holds archives")
    payload = col("payload")
    content_key = struct(
        F.sha1(payload).alias("digest"),
        length(payload).cast("long").alias("size"),
        xxhash64(payload).alias("check"),
    )
    records_df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", content_key)
    content_stats_df = materialize(
        records_df.groupBy("content").agg(
            F.max("page_id").alias("last"), count("*").alias("copies")
        )
    )
    is_large = col("content.size") >= revisit_from_bytes
    stored_size = when(is_large, 1).otherwise(col("copies")) * col("content.size")
    total_bytes = collect_metrics(
        content_stats_df, size=F.sum(stored_size + col("copies") * _ENTRY_BYTES)
    )["size"]
    num_files = max(
        total_bytes // file_bytes + 1, get_shuffle_partitions(pages.sparkSession)
    )

    duplicates_df = content_stats_df.where(is_large & (col("copies") > 1))
    is_revisit = isnotnull("last") & ~col("page_id").eqNullSafe(col("last"))
    output_df = (
        Lookup(duplicates_df, ["content"], frequency="copies")
        .join_to(records_df)
        .select(
            pmod(xxhash64("page_id", "url", "content.check"), lit(num_files)).alias(
                "file"
            ),
            "page_id",
            "url",
            "content.digest",
            "content.size",
            when(is_revisit, col("last")).alias("refers_to"),
            when(~is_revisit, payload).alias("payload"),
        )
    )

    target_uri = target.uri

    def write_file(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_uri = f"{target_uri}/pages-{key[0].as_py():06d}.warc.gz"
        record_count = 0
        with new_file(*resolve_filesystem(file_uri)) as file:
            for batch in batches:
                file.writelines(
                    _build_page_record(page, date, level) for page in _rows(batch)
                )
                record_count += batch.num_rows
        yield pa.record_batch({"file": [file_uri], "records": [record_count]})

    by_file = output_df.groupBy("file")
    manifest_df = materialize(
        by_file.applyInArrow(write_file, "file string, records long")
    )
    target.write_new_text("_SUCCESS", "")
    return manifest_df


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 256 << 20,
    piece_bytes: int = 2 << 30,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per record or gap.

    A record must pass its gzip checksum, header, length and block digest checks. Invalid bytes are
    quarantined as a row with ``record_type`` ``gap`` and the error in ``problem``, and reading
    resumes at the next valid record. The ``offset`` and ``length`` of a file's rows cover it exactly.

    ``payload`` is the HTTP body, or the whole block for non-HTTP records. For a revisit it is null,
    while ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the referenced payload.
    ``page_id`` and ``refers_to`` are null in archives from other writers. An empty folder or file
    produces no rows.

    Each task holds one record at a time. Files larger than ``piece_bytes`` are divided at record
    boundaries into splits of about that size and read in parallel; finding each boundary rereads
    ``max_record_bytes``.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = (
        reader.option("recursiveFileLookup", True).load(folder).select("path", "length")
    )
    is_large = col("length") > piece_bytes
    splits_df = files_df.where(~is_large).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    large_files_df = files_df.where(is_large)
    if num_tasks := collect_metrics(
        large_files_df, pieces=F.sum(ceil(col("length") / piece_bytes))
    )["pieces"]:
        splits_df = splits_df.union(
            _plan_splits(large_files_df, piece_bytes, max_record_bytes, num_tasks)
        )
    read_partition = partial(_read_splits, max_record_bytes=max_record_bytes)
    return splits_df.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _plan_splits(
    files_df: DataFrame, piece_bytes: int, max_record_bytes: int, num_tasks: int
) -> DataFrame:
    """Return the ``path``, ``start`` and ``end`` of splits that keep every record and gap intact."""

    def find_split_start(path: str, size: int, offset: int) -> int | None:
        if not offset:
            return 0
        with _open_file(path) as file:
            return find_first_record_offset(
                file, range(offset, offset + piece_bytes), size, max_record_bytes
            )

    def find_split_starts(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(find_split_start, *(column.to_pylist() for column in columns)),
            pa.int64(),
        )

    offsets = sequence(lit(0), col("length") - 1, lit(piece_bytes))
    start = apply_batch_udf(
        find_split_starts, "long", col("path"), col("length"), col("mark")
    )
    offsets_df = files_df.withColumn("mark", explode(offsets)).repartition(num_tasks)
    starts_df = materialize(offsets_df.withColumn("start", start)).where(
        isnotnull("start")
    )
    end = coalesce(
        lead("start").over(Window.partitionBy("path").orderBy("start")), "length"
    )
    return starts_df.select("path", "start", end.alias("end")).repartition(num_tasks)


def _open_file(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, 256):
        yield from batch.slice(start, 256).to_pylist()


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    record_key = (
        f"unnumbered:{page['digest']}" if page["page_id"] is None else page["page_id"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{record_key}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(lambda m: quote(m[0]), page["url"])
        or "about:blank",
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    return gzip_record(
        fields, _HTTP_HEADER % page["size"] + (page["payload"] or b""), level
    )


def _read_splits(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_file(split["path"]) as file:
            for record in scan_records(
                file, split["end"], max_record_bytes, split["start"]
            ):
                byte_range = {
                    "offset": record.start,
                    "length": record.end - record.start,
                }
                buffer.append(
                    {"file": split["path"], **byte_range, **_to_entry(record)}
                )
                buffered_bytes += _ENTRY_BYTES + len(buffer[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


def _to_entry(record: Record | Gap) -> dict:
    if isinstance(record, Gap):
        return {"record_type": GAP, "problem": record.problem}
    fields = record.fields
    entry = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
    }
    http_headers, payload = b"", record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = record.block.partition(b"\r\n\r\n")
    if entry["record_type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        digest = unlabelled(fields.get("warc-payload-digest", ""))
        return {
            **entry,
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": digest,
        }
    digest = sha1(payload).hexdigest()
    return {
        **entry,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None
