"""Top-k, deterministic sampling and row numbering. Rows are unordered unless an order is given."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, regexp_extract, xxhash64

from forecourt.operators.lookup import Lookup
from forecourt.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Oversampling factor: the pre-filter keeps about this many times the requested sample size.
_SAMPLE_MARGIN = 200


def top_k(
    df: DataFrame, order: SortOrder, k: int, rank_column: str, start: int = 1
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, ranked from ``start`` in a leading ``rank_column``.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are numbered.
    """
    row_number = F.row_number().over(Window.orderBy(*order)) + (start - 1)
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_column), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For ``k`` below a thousand Spark also applies the limit before the shuffle, so a large group
    shuffles at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def random_order(id_columns: Sequence[str], seed: int) -> SortOrder:
    """Return a pseudorandom sort order determined only by the seed and the unique key columns."""
    return [xxhash64(lit(seed), *id_columns), *id_columns]


def sample_n(
    df: DataFrame,
    n: int,
    seed: int,
    id_columns: Sequence[str],
    rank_column: str,
    estimated_rows: int = 0,
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer.

    The sample is independent of input order and partitioning. ``estimated_rows`` is only a
    performance hint: it enables a pre-filter on the hash, which Spark pushes below any expensive
    step of ``df``. The remaining rows are read only if the filter returns fewer than ``n``.
    """
    order = random_order(id_columns, seed)
    if estimated_rows > _SAMPLE_MARGIN * n:
        hash_threshold = 2**64 * _SAMPLE_MARGIN * n // estimated_rows - 2**63
        sample_df = materialize(
            top_k(df.filter(order[0] < hash_threshold), order, n, rank_column)
        )
        if sample_df.count() == n:
            return sample_df
    return top_k(df, order, n, rank_column)


def add_surrogate_key(
    df: DataFrame, key_column: str, start: int = 1, order: SortOrder = ()
) -> DataFrame:
    """Number all rows from ``start`` without gaps, in ``order`` if one is given."""
    return number_stored_rows(
        materialize(df.orderBy(*order) if order else df), key_column, start
    )


def with_file_positions(parquet_df: DataFrame) -> DataFrame:
    """Add each row's file name (``_file``) and index in that file (``_row``) to a Parquet scan."""
    return parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )


def number_stored_rows(
    parquet_df: DataFrame,
    output_column: str,
    start: int = 1,
    file_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of a single Parquet write from ``start``, without gaps or a shuffle.

    A row's number is its index in its file plus the row count of all earlier files, so it is
    stable across scans and task retries. If already known, pass the row ``count`` per ``_file``
    as ``file_counts_df`` to save a scan.
    """
    indexed_df = with_file_positions(parquet_df)
    if file_counts_df is None:
        file_counts_df = indexed_df.groupBy("_file").count()
    task_number = regexp_extract("_file", r"^part-(\d+)", 1).cast("int")
    # This unpartitioned window processes only one row per file.
    file_window = Window.orderBy(task_number, length("_file"), "_file")
    offset = F.sum("count").over(file_window) - col("count")
    offsets_df = materialize(file_counts_df.select("_file", offset.alias("_offset")))
    row_number = col("_offset") + col("_row") + start
    return (
        Lookup(offsets_df, ["_file"])
        .join_to(indexed_df)
        .select(row_number.alias(output_column), *parquet_df.columns)
    )
