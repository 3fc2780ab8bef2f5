"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is quantised into equal-frequency cells. The curve preserves locality, so cells that
are adjacent on it are close in every dimension. Shards are equal-sized ranges of the curve order.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit

from forecourt.llm.batches import apply_batch_udf
from forecourt.llm.columns import bucket_index, pack_row, unpack_row
from forecourt.operators.ranking import add_surrogate_key
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, short_lived_scratch

# Strings are quantised on a prefix of this length to limit the size of the cell bounds.
_BOUND_CHARS = 256


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's consecutive position in its shard.

    Shard row counts differ by at most one, regardless of cell skew. ``dimensions`` may be columns
    of any sortable type; each has ``2 ** bits`` cells, bounded by exact quantiles over all rows.
    Nulls go in the first cell. Ties on the curve are broken by id, nulls first, and remaining ties
    get distinct slots in arbitrary order. If there are fewer rows than shards, some shards are
    empty.
    """
    if shards < 1 or not 0 < bits <= 12 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "give at least one shard, up to 12 bits a dimension and up to 63 in all"
        )
    string_columns = {name for name, dtype in docs.dtypes if dtype == "string"}
    axes = {
        f"axis{i}": (
            left(name, lit(_BOUND_CHARS)) if name in string_columns else col(name)
        )
        for i, name in enumerate(dimensions)
    }
    packed_df = pack_row(docs, id=col(id_column), **axes)
    with short_lived_scratch(docs.sparkSession):
        axes_df = materialize(packed_df.select("id", *axes))
        row_count = axes_df.count()
        bound_jobs = [
            partial(_compute_cell_bounds, axes_df, axis, row_count, 1 << bits)
            for axis in axes
        ]
        bounds = run_concurrently(docs.sparkSession, *bound_jobs)
    cells = [
        bucket_index(col(axis), axis_bounds)
        for axis, axis_bounds in zip(axes, bounds, strict=True)
    ]

    indexed_df = packed_df.select(
        "row", "id", _curve_index(cells, bits).alias("curve_index")
    )
    ranked_df = add_surrogate_key(indexed_df, "place", 0, ["curve_index", "id"])
    shard_sql = f"(place * {shards}L DIV {max(row_count, 1)}L)"
    shard_start = expr(f"({shard_sql} * {row_count}L + {shards - 1}) DIV {shards}")
    return unpack_row(
        ranked_df,
        curve_index=col("curve_index"),
        shard=expr(shard_sql).cast("int"),
        slot=col("place") - shard_start,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    Rows stay in curve order, so the min/max statistics in the file footers are narrow in every
    dimension and Spark can skip data that a filter cannot match.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``), plus ``min_d`` and ``max_d`` per dimension ``d``."""
    min_columns = [F.min(name).alias(f"min_{name}") for name in dimensions]
    max_columns = [F.max(name).alias(f"max_{name}") for name in dimensions]
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"), *min_columns, *max_columns
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells`` (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_reflect = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - should_reflect)
            axes[0] ^= swap_mask | low_mask * should_reflect
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code; each decoded bit is the running parity.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _curve_index(cells: Sequence[Column], bits: int) -> Column:
    def encode_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack(columns), bits))

    return apply_batch_udf(encode_batch, "long", *cells)


def _compute_cell_bounds(values: DataFrame, axis: str, count: int, cells: int) -> list:
    """Return the upper bound of every cell except the last.

    The sort key includes the id to avoid skew on frequent values.
    """
    end_ranks = [max(count * cell // cells - 1, 0) for cell in range(1, cells)]
    ranked_df = add_surrogate_key(values.select(axis, "id"), "place", 0, [axis, "id"])
    value_by_rank = dict(
        ranked_df.filter(col("place").isin(end_ranks)).select("place", axis).collect()
    )
    return [
        value_by_rank[rank] for rank in end_ranks if value_by_rank.get(rank) is not None
    ]
