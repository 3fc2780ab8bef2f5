"""Skew-resistant lag, lead and running-maximum operators.

A window partitioned by key sends all of that key's rows to one task, and also partitioning by time
fails when a sender's clock is stuck. These operators sort the table by key and order, split it
into equal-sized slices and run the window within each. Only one row crosses each slice boundary.

``order`` must be unique within a key. The sort is materialized eagerly when an operator is called.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lag,
    max_by,
    sequence,
    struct,
)

from forecourt.operators.ranking import number_stored_rows
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialize

# Slices are hash-partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 16

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add struct ``previous`` with ``columns`` from the key's previous row, or null if none."""
    return _with_neighbour(df, keys, order, columns, "previous", rows_back=1)


def with_next(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add struct ``next`` with ``columns`` from the key's next row, or null if none."""
    return _with_neighbour(df, keys, order, columns, "next", rows_back=-1)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_column: str,
    rows_back: int,
) -> DataFrame:
    """Add the adjacent row's ``columns``, replicating boundary rows into the adjacent slice."""
    numbered_df, slice_size = _assign_slices(df, [*keys, *order])
    source_slice = expr(f"_place DIV {slice_size}")
    target_slice = expr(f"(_place + {rows_back}) DIV {slice_size}")
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    return (
        numbered_df.withColumn("_slice", explode(sequence(source_slice, target_slice)))
        .withColumn(output_column, lag(struct(*columns), rows_back).over(slice_window))
        .filter(col("_slice") == source_slice)
        .select(*df.columns, output_column)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the maximum non-null ``value`` over the key's preceding rows.

    If ``value`` is a struct whose first field is the time, this is an as-of lookup. When a key
    spans a slice boundary, a carry-over row supplies the maximum of its earlier slices.
    """
    numbered_df, slice_size = _assign_slices(df, [*keys, *order])
    numbered_df = numbered_df.withColumns(
        {"_slice": expr(f"_place DIV {slice_size}"), "_value": value}
    )
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_place")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    carry_over_df = (
        numbered_df.groupBy("_slice", *keys)
        .agg(F.max("_value").alias("_value"))
        .withColumn("_value", F.max("_value").over(preceding_slices))
        .filter(isnotnull("_value"))
    )
    # Carry-over rows have a null ``_place``, so they sort first.
    return (
        numbered_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumn(output_column, F.max("_value").over(preceding_rows))
        .filter(isnotnull("_place"))
        .select(*df.columns, output_column)
    )


def _assign_slices(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows numbered by ``order`` in ``_place``, and the number of rows per slice."""
    sorted_df = materialize(df.orderBy(*order))
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return number_stored_rows(sorted_df, "_place"), sorted_df.count() // num_slices + 1


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, "_row.*")
