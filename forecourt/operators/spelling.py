"""Fuzzy string matching by exact edit distance, within blocks of any size.

Small blocks are compared pairwise. Large blocks are indexed using the pigeonhole principle from
Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): if a string is split into ``k + 1`` segments, any
string within ``k`` edits contains one of them unchanged, near its original position. The threshold
increases from one edit to the limit, so short, unselective segments are used only for queries
with no closer match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import union_by_name
from forecourt.sources.scratch import materialize

# A block with more entries than this is indexed.
SMALL_BLOCK_THRESHOLD = 128

_QUERY_COLUMNS = ["block", "text"]


def find_fuzzy_matches(
    queries_df: DataFrame,
    entries_df: DataFrame,
    max_edits: int,
    small_block: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Match each distinct query to the closest entry in its block within ``max_edits``.

    ``queries_df`` has ``block`` and ``text``; ``entries_df`` has ``block``, ``spelling`` and a
    sortable ``entry``. Ties go to the smallest ``entry``. Both inputs are read several times. The
    result has ``block``, ``text``, ``edit_distance`` and ``entry``, and omits unmatched queries.
    """
    queries_df = queries_df.select(*_QUERY_COLUMNS).distinct()
    block_sizes_df = (
        entries_df.groupBy("block").count().filter(col("count") > small_block)
    )
    large_blocks = Lookup(materialize(block_sizes_df.select("block")), ["block"])
    small_block_entries = Lookup(large_blocks.join_to(entries_df, "anti"), ["block"])
    match_dfs = [
        _select_best_matches(
            small_block_entries.join_to(queries_df, "inner"), max_edits
        )
    ]
    if not large_blocks.is_empty:
        unmatched_df = large_blocks.join_to(queries_df, "semi")
        entries_df = large_blocks.join_to(entries_df, "semi")
        for edits in range(min(1, max_edits), max_edits + 1):
            unmatched_df = materialize(unmatched_df)
            segment_index = Lookup(
                _explode_entry_segments(entries_df, edits), ["block", "piece"]
            )
            candidates_df = segment_index.join_to(
                _explode_candidate_segments(unmatched_df, edits), "inner"
            )
            match_dfs.append(materialize(_select_best_matches(candidates_df, edits)))
            unmatched_df = unmatched_df.join(match_dfs[-1], _QUERY_COLUMNS, "anti")
    return union_by_name(match_dfs)


def _select_best_matches(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    return (
        candidates_df.withColumn(
            "edit_distance", levenshtein("text", "spelling", max_edits)
        )
        .filter(col("edit_distance") >= 0)
        .groupBy(*_QUERY_COLUMNS)
        .agg(F.min(struct("edit_distance", "entry")).alias("best"))
        .select(*_QUERY_COLUMNS, "best.*")
    )


def _explode_entry_segments(entries_df: DataFrame, edits: int) -> DataFrame:
    numbered_df = entries_df.withColumn("number", explode(sequence(lit(0), lit(edits))))
    segment_hash = _hash_segment(col("spelling"), length("spelling"), lit(0), edits)
    return numbered_df.select(*entries_df.columns, segment_hash.alias("piece"))


def _explode_candidate_segments(queries_df: DataFrame, edits: int) -> DataFrame:
    """Emit a hash for each query substring that could be an unchanged segment of a matching entry.

    At least one unchanged segment has no more edits on each side than it has segments on that
    side, which bounds how far it can have shifted.
    """
    alignments = ", ".join(
        f"named_struct('growth', {length_diff}, 'number', {segment_number}, 'shift', {shift})"
        for segment_number in range(edits + 1)
        for shift in range(-segment_number, segment_number + 1)
        for length_diff in range(
            shift - (edits - segment_number), shift + (edits - segment_number) + 1
        )
    )
    aligned_df = queries_df.select("*", inline(expr(f"array({alignments})")))
    entry_length = length("text") - col("growth")
    segment_hash = _hash_segment(col("text"), entry_length, col("shift"), edits)
    return aligned_df.filter(entry_length >= 0).select(
        *_QUERY_COLUMNS, segment_hash.alias("piece")
    )


def _hash_segment(
    text: Column, entry_length: Column, shift: Column, edits: int
) -> Column:
    """Hash segment ``number`` for the given entry length, read from ``text`` offset by ``shift``."""
    segment_number = col("number")
    start, end = (
        floor(n * entry_length / (edits + 1)).cast("int")
        for n in (segment_number, segment_number + 1)
    )
    return xxhash64(
        entry_length, segment_number, substring(text, start + shift + 1, end - start)
    )
