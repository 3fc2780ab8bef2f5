"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Two identical windows therefore contain
the same *anchor* wherever they start: the ``window - period + 1`` words from a covered position.
Only anchors are matched across the whole corpus. Repeated anchors are extended to their enclosing
windows, and only those windows are compared to find the first document that contains each one.

Documents are hash-partitioned into blocks of a few megabytes, which is the only time the text is
shuffled. A block emits each distinct hash once, packed into one row per bucket, and the buckets
return matches in the same format. A passage that occurs in every document therefore adds only one
entry per block to a bucket.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.batches import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    positions_in_runs,
    reduce_runs,
    run_start_mask,
    to_struct_array,
)
from forecourt.llm.columns import (
    pack_row,
    text_or_empty,
    unpack_row,
    with_packed_text_emptied,
)
from forecourt.llm.words import RollingHasher, TokenizedBatch
from forecourt.operators.rows import collect_metrics
from forecourt.session import get_shuffle_partitions

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_ROW_BYTES = 64
_ANCHOR_SCHEMA = "block int, bucket int, hashes array<int>"
_WINDOW_SCHEMA = "block int, bucket int, hashes array<long>, first_ids array<long>"
_RESULT_SCHEMA = (
    "is_null boolean, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Whitespace following a removed word is removed
    too; the rest of the text is unchanged. Adds ``n_words``, ``n_removed`` and ``removed_spans``,
    the zero-based, half-open ranges of removed word positions.

    A null text stays null and has no words. Duplicates within a document, or across rows with the
    same id, are kept. Rows with a null id are excluded from matching. Each task holds about
    ``block_bytes`` of text, or a single text if that is larger. Windows are compared by 64-bit hash
    within a bucket, so the false positive rate per window is about 1e-13 at any corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = text_or_empty(text_column)
    total_bytes = collect_metrics(docs, total=F.sum(octet_length(text) + _ROW_BYTES))[
        "total"
    ]
    block_count = max(
        total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    period = max(period for period in DIFFERENCE_COVERS if 2 * period - 1 <= window)
    config = _SearchConfig(window, period, buckets=block_count)

    rows = pack_row(
        docs,
        block=pmod(xxhash64(id_column, text), lit(block_count)).cast("int"),
        id=col(id_column).cast("long"),
        text=text,
        is_null=isnull(text_column),
    ).transform(with_packed_text_emptied, text_column)
    blocks = rows.groupBy("block")
    shared_anchors = (
        blocks.applyInArrow(
            lambda block: _emit_anchor_hashes(config, block), _ANCHOR_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_anchors, "asker int, anchors array<int>")
    )
    duplicate_windows = (
        blocks.cogroup(shared_anchors.groupBy("asker"))
        .applyInArrow(
            lambda block, matches: _emit_window_hashes(config, block, matches),
            _WINDOW_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_duplicate_windows, "asker int, windows array<long>")
    )
    all_matches = shared_anchors.unionByName(
        duplicate_windows, allowMissingColumns=True
    )
    result_schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(result_schema)
    deduplicated = blocks.cogroup(all_matches.groupBy("asker")).applyInArrow(
        lambda block, matches: _remove_block_passages(config, block, matches).cast(
            arrow_schema
        ),
        result_schema,
    )
    return unpack_row(
        deduplicated,
        **{text_column: when(~col("is_null"), col("text"))},
        **{name: col(name) for name in ("n_words", "n_removed", "removed_spans")},
    )


class _SearchConfig(NamedTuple):
    window: int
    period: int
    buckets: int


class _DocumentBlock:
    """Tokenized text and anchor hashes for one block of documents."""

    def __init__(self, docs: pa.Table, config: _SearchConfig):
        self.window, self.period = window, period = config.window, config.period
        self.words = TokenizedBatch(docs["text"].combine_chunks())
        self.sequences = RollingHasher(self.words.hashes())
        self.ids = docs["id"].fill_null(0).to_numpy()
        counts = self.words.counts
        is_eligible = docs["id"].is_valid().to_numpy() & (counts >= window)
        positions = positions_in_runs(counts)
        self.words_left = np.repeat(counts * is_eligible, counts) - positions
        is_covered = np.isin(
            np.arange(counts.max() + 1) % period, DIFFERENCE_COVERS[period]
        )
        anchor_length = window - period + 1
        self.anchor_starts = np.flatnonzero(
            is_covered[positions] & (self.words_left >= anchor_length)
        )
        self.anchors = self.sequences.hashes(self.anchor_starts, anchor_length)

    def extend(self, matches: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend repeated anchors to windows. Return starts, hashes and document ids in hash order."""
        sorted_anchors = np.sort(self.anchors)
        local_duplicates = sorted_anchors[~run_start_mask(sorted_anchors)].astype(
            np.int32
        )
        duplicates = np.concatenate(
            [local_duplicates, _flatten_to_numpy(matches["anchors"])]
        )
        duplicate_starts = self.anchor_starts[
            _is_in(self.anchors.astype(np.int32), duplicates)
        ]
        is_candidate = np.zeros(len(self.words_left), bool)
        for shift in range(self.period):
            is_candidate[np.maximum(duplicate_starts - shift, 0)] = True
        starts = np.flatnonzero(is_candidate & (self.words_left >= self.window))
        ids = np.repeat(self.ids, np.diff(np.searchsorted(starts, self.words.firsts)))
        hashes = self.sequences.hashes(starts, self.window).view(np.int64)
        order = np.argsort(hashes)
        return starts[order], hashes[order], ids[order]


def _emit_anchor_hashes(config: _SearchConfig, docs: pa.Table) -> pa.Table:
    """Emit a block's distinct anchor hashes, bucketed by their upper 32 bits.

    A hash collision only adds candidate windows to check.
    """
    anchors = np.sort(_DocumentBlock(docs, config).anchors)
    anchors = anchors[run_start_mask(anchors)]
    return _group_by_bucket(config, docs, anchors, hashes=anchors.astype(np.int32))


def _emit_window_hashes(
    config: _SearchConfig, docs: pa.Table, matches: pa.Table
) -> pa.Table:
    """Emit each distinct candidate window hash with its smallest document id.

    A separate hash selects the bucket, so more buckets make false matches less likely.
    """
    block = _DocumentBlock(docs, config)
    starts, hashes, ids = block.extend(matches)
    run_starts = np.flatnonzero(run_start_mask(hashes))
    routing_hashes = block.sequences.hashes(
        starts[run_starts], max(config.window - 1, 1)
    )
    first_ids = np.minimum.reduceat(ids, run_starts)
    return _group_by_bucket(
        config, docs, routing_hashes, hashes=hashes[run_starts], first_ids=first_ids
    )


def _remove_block_passages(
    config: _SearchConfig, docs: pa.Table, matches: pa.Table
) -> pa.Table:
    block = _DocumentBlock(docs, config)
    starts, hashes, ids = block.extend(matches)
    is_duplicate = (ids > _min_per_run(hashes, ids)) | _is_in(
        hashes, _flatten_to_numpy(matches["windows"])
    )
    result_columns = _remove_spans(
        block.words, np.sort(starts[is_duplicate]), config.window
    )
    return pa.table({"row": docs["row"], "is_null": docs["is_null"], **result_columns})


def _group_by_bucket(
    config: _SearchConfig, docs: pa.Table, routing_hashes: np.ndarray, **columns
) -> pa.Table:
    buckets = ((routing_hashes >> 32) * config.buckets >> 32).astype(np.int32)
    order = np.argsort(buckets)
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    list_columns = {
        name: to_list_array(values[order], counts) for name, values in columns.items()
    }
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            **list_columns,
        }
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    hashes = _flatten_to_numpy(bucket["hashes"])
    sorted_hashes = np.sort(hashes)
    return _route_hashes_to_blocks(
        bucket, "anchors", _is_in(hashes, sorted_hashes[~run_start_mask(sorted_hashes)])
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    hashes = _flatten_to_numpy(bucket["hashes"])
    ids = _flatten_to_numpy(bucket["first_ids"])
    order = np.argsort(hashes)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids[order] > _min_per_run(hashes[order], ids[order])
    return _route_hashes_to_blocks(bucket, "windows", is_duplicate)


def _route_hashes_to_blocks(
    bucket: pa.Table, output_column: str, mask: np.ndarray
) -> pa.Table:
    """Route the hashes selected by ``mask`` back to their source blocks."""
    offsets = counts_to_offsets(pc.list_value_length(bucket["hashes"]).to_numpy())
    counts = reduce_runs(np.add, mask, offsets)
    hashes = to_list_array(_flatten_to_numpy(bucket["hashes"])[mask], counts)
    return pa.table({"asker": bucket["block"], output_column: hashes}).filter(
        counts > 0
    )


def _remove_spans(
    words: TokenizedBatch, window_starts: np.ndarray, window_size: int
) -> dict[str, pa.Array]:
    """Merge the windows at the sorted ``window_starts`` into spans and remove them from the text."""
    doc_indices = np.searchsorted(words.firsts, window_starts, side="right") - 1
    is_span_start = run_start_mask(doc_indices)
    is_span_start[1:] |= np.diff(window_starts) > window_size
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + window_size
    doc_indices = doc_indices[is_span_start]
    span_counts = np.bincount(doc_indices, minlength=len(words.counts))
    span_offsets = counts_to_offsets(span_counts)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[doc_indices + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offsets = words.offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets]
    doc_starts = words.firsts[doc_indices]
    return {
        "text": to_binary_array(words.data[keep_mask], offsets).view(pa.string()),
        "n_words": words.counts,
        "n_removed": reduce_runs(np.add, ends - starts, span_offsets),
        "removed_spans": to_list_array(
            to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            span_counts,
        ),
    }


def _min_per_run(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_keys)
    return np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
