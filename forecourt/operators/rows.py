"""Filtering, reshaping and deduplicating rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    grouping,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)

from forecourt.functions.text import strip_text
from forecourt.schemas import Schema
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialize

# The partition key column added by ``in_groups``: rows with the same value share a task.
POSITION_COLUMN = "_place"

# Target rows per task for ``in_groups``. Groups above a quarter of this count as oversized.
ROWS_PER_TASK = 250_000

# The Bloom filter of duplicate rows is capped at this many 64-bit words, regardless of table size.
# Beyond the given number of rows per word it is too saturated to be useful.
_FILTER_WORDS = 2**20
_MAX_ROWS_PER_WORD = 64

_ROW_COPIES_PER_CHUNK = 10_000
_MAX_LISTED_VALUES = 1000


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(t).alias(name) for name, t in schema.items()]
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, by_position: bool = False
) -> DataFrame:
    """Select exactly the schema's columns, in its order and cast to its types."""
    if by_position:
        df = df.toDF(*schema)
    return df.selectExpr(
        *[f"CAST(`{name}` AS {t}) AS `{name}`" for name, t in schema.items()]
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast if a required column is missing. Matching is case-insensitive, as in Spark."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_metrics(df: DataFrame, **aggregates: Column) -> dict:
    """Eagerly compute named aggregates as a dict. Null results, e.g. on empty input, become 0."""
    row = df.agg(*[column.alias(name) for name, column in aggregates.items()]).first()
    return {name: value or 0 for name, value in row.asDict().items()}


def is_empty_row(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of ``columns`` are null."""
    return expr(" AND ".join(f"`{name}` IS NULL" for name in columns))


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows that are null in every column outside ``ignore``."""
    return df.filter(~is_empty_row(name for name in df.columns if name not in ignore))


def coalesce_for_row_count(df: DataFrame, rows: int | None) -> DataFrame:
    """Coalesce ``df`` to the number of partitions needed for ``rows`` narrow rows, if known.

    The target is at least one partition per core. Without this, each small table in an iterative
    job can cost a task and a file per shuffle partition in a session tuned for the largest table.
    """
    if rows is None:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_cores, ceil(rows / ROWS_PER_TASK)))


@dataclass(frozen=True)
class GroupSizes:
    """The partition key expression (``place``) and its hot keys that cannot be split (``floods``).

    ``row_count`` is the table's row count, or 0 if the whole table is within the group size limit.
    """

    place: Column
    floods: list[int]
    row_count: int


def compute_group_sizes(
    df: DataFrame, keys: Sequence[Column | str], counts_df: DataFrame | None = None
) -> GroupSizes:
    """Plan the partitioning for ``in_groups``, scanning the table at most once per key.

    Pass ``counts_df`` to skip the first scan. Its two columns are a value of the first key, which
    need not be unique, and a row count for that value.
    """
    partition_key = xxhash64(keys[0])
    if counts_df is None:
        oversized = _find_oversized_groups(df, partition_key)
    else:
        oversized = _find_oversized_groups(
            counts_df.toDF("key", "rows"), xxhash64("key"), weight="rows"
        )
    row_count = oversized.pop(None, 0)
    for depth in range(2, len(keys) + 1):
        if oversized:
            needs_split = partition_key.isin(*oversized)
            finer_key = xxhash64(*keys[:depth], lit(depth))
            partition_key = when(needs_split, finer_key).otherwise(partition_key)
            oversized = _find_oversized_groups(df.filter(needs_split), finer_key)
            oversized.pop(None, 0)
    return GroupSizes(partition_key, list(oversized), row_count)


def in_groups(
    df: DataFrame,
    keys: Sequence[Column | str],
    step: Callable[[DataFrame], DataFrame],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Co-locate rows with equal ``keys`` in small partitions, then apply ``step``.

    ``step`` must group by ``POSITION_COLUMN`` as well as its own keys, avoiding a further shuffle.

    Keys are ordered from coarse to fine, e.g. file, station and row. Rows are partitioned by the
    first key, and only oversized groups are split by the next. This preserves data locality, so
    both shuffle data and output files compress several times better than with scattered rows.
    Hot keys that cannot be split skip the repartition, so ``step`` can combine them map-side.

    Unless ``sizes`` is given, ``compute_group_sizes`` scans ``df`` eagerly, so materialize it first.
    """
    sizes = sizes or compute_group_sizes(df, keys)
    keyed_df = df.withColumn(POSITION_COLUMN, sizes.place)
    if not sizes.row_count:
        return step(keyed_df.repartition(POSITION_COLUMN))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, ceil(sizes.row_count / ROWS_PER_TASK))
    if not sizes.floods:
        return step(keyed_df.repartition(num_partitions, POSITION_COLUMN))
    is_hot_key = col(POSITION_COLUMN).isin(*sizes.floods)
    repartitioned_df = keyed_df.filter(~is_hot_key).repartition(
        num_partitions, POSITION_COLUMN
    )
    return step(repartitioned_df).union(step(keyed_df.filter(is_hot_key)))


def _find_oversized_groups(
    df: DataFrame, place: Column, weight: str | None = None
) -> dict[int | None, int]:
    """Return oversized groups' row counts, plus the total under None if it exceeds the limit."""
    row_count = F.sum(weight) if weight else F.count("*")
    counts_df = (
        df.withColumn(POSITION_COLUMN, place)
        .rollup(POSITION_COLUMN)
        .agg(row_count.alias("count"))
    )
    return dict(counts_df.filter(col("count") > ROWS_PER_TASK // 4).collect())


def drop_duplicate_rows(df: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. See ``count_duplicates``."""
    return count_duplicates(df, "_copies", near).drop("_copies")


def count_duplicates(
    df: DataFrame, name: str = "copies", near: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in column ``name``.

    Duplicates are combined map-side, which only wastes memory when most rows are distinct. In that
    case, pass the columns that adjacent rows share as ``near`` to compare them with ``in_groups``.
    For tables above ``ROWS_PER_TASK`` rows per core, only candidate duplicates are then compared.

    Grouping on a single struct hashes the whole row at once, which is much faster than hashing
    many string columns separately.
    """
    if near and not df.isStreaming:
        # List the columns explicitly so that adding a hash column does not change the partition key.
        keys = [*near, struct(*[f"`{column}`" for column in df.columns])]
        sizes = compute_group_sizes(df, keys)
        if (
            sizes.row_count
            > ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism
        ):
            return _count_duplicates_with_bloom_filter(df, name, keys, sizes)
        return _count_duplicates_by_group(df, name, keys, sizes)
    partition_keys = [POSITION_COLUMN] if POSITION_COLUMN in df.columns else []
    values = [col(f"`{column}`") for column in df.columns if column != POSITION_COLUMN]
    struct_df = df.select(*partition_keys, struct(*values).alias("row"))
    return (
        struct_df.groupBy(*partition_keys, "row")
        .agg(F.count("*").alias(name))
        .select("row.*", *partition_keys, name)
    )


def _count_duplicates_by_group(
    df: DataFrame,
    name: str,
    keys: Sequence[Column | str],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    return in_groups(
        df, keys, lambda rows: count_duplicates(rows, name).drop(POSITION_COLUMN), sizes
    )


def _count_duplicates_with_bloom_filter(
    df: DataFrame, name: str, keys: Sequence[Column | str], sizes: GroupSizes
) -> DataFrame:
    """Count duplicates by shuffling a short hash of each row and only a few full rows.

    Repeated hashes are added to a Bloom filter. Rows not in the filter are unique and skip the
    shuffle. The rest are compared in full, so a false positive only costs a little extra work.
    """
    row_hash = pmod(xxhash64(struct("*")), lit(_FILTER_WORDS * 64**3))
    hashed_df = df.withColumn("_hash", row_hash)
    # The low 18 bits of a hash select three bit positions in a word, and the rest select the word.
    word_index = shiftright("_hash", 18)
    bit_positions = [f"int(shiftright(_hash, {shift}) & 63)" for shift in (0, 6, 12)]
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    counts_df = in_groups(
        hashed_df,
        keys,
        lambda rows: rows.groupBy(POSITION_COLUMN, "_hash").count(),
        sizes,
    )
    bloom_df = materialize(
        counts_df.filter(col("count") > 1)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"), F.sum("count").alias("_rows"))
    )
    candidate_count = collect_metrics(bloom_df, rows=F.sum("_rows"))["rows"]
    if candidate_count > min(sizes.row_count // 2, _FILTER_WORDS * _MAX_ROWS_PER_WORD):
        return _count_duplicates_by_group(df, name, keys, sizes)
    joined_df = hashed_df.join(
        broadcast(bloom_df.drop("_rows")), word_index == col("_word"), "left"
    )
    is_candidate = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    unique_df = joined_df.filter(~is_candidate).drop("_hash", "_word", "_bits")
    candidates_df = materialize(
        joined_df.filter(is_candidate).drop("_hash", "_word", "_bits")
    )
    return unique_df.withColumn(name, lit(1)).union(
        _count_duplicates_by_group(candidates_df, name, keys)
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Rows with very large counts are split into chunks that are repartitioned across the cluster
    before being exploded. Other rows are not shuffled. ``df`` is read twice, so materialize it.
    """
    columns = [name for name in df.columns if name != count_column]
    count = col(count_column)
    unchunked_df = df.filter(count.between(1, _ROW_COPIES_PER_CHUNK)).withColumn(
        "_done", lit(0)
    )
    chunks_df = df.filter(count > _ROW_COPIES_PER_CHUNK).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(_ROW_COPIES_PER_CHUNK)))
    )
    chunk_size = least(count - col("_done"), lit(_ROW_COPIES_PER_CHUNK)).cast("int")
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), "_done", *columns
        )
        .union(unchunked_df)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*columns)
    )


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit row hash as a struct of ``high`` and ``low``.

    The hash also depends on which values are null. Among a trillion distinct rows, the probability
    of any collision is about one in 10**15.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )


def strip_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip whitespace from the given columns, or from every string column by default."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: strip_text(name) for name in columns})


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows with ``low <= column <= high``. Null and NaN values are excluded."""
    return df.filter(col(column).between(low, high))


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every value of ``column`` in ``keys_df``.

    A join cannot skip Parquet row groups, so apply this filter first. It uses an IN list for up to
    a thousand values, then falls back to a min/max range, which also matches other values.
    """
    value = col(column)
    grouped = keys_df.select(value.alias("key"), value.alias("value")).rollup("key")
    ranges_df = grouped.agg(
        grouping("key").alias("is_all"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # The rollup row with the overall range sorts first, followed by one row per distinct value.
    range_rows = ranges_df.orderBy(desc("is_all")).take(_MAX_LISTED_VALUES + 2)
    distinct_keys = [row.key for row in range_rows[1:]]
    if len(distinct_keys) > _MAX_LISTED_VALUES:
        return value.between(range_rows[0].low, range_rows[0].high) | value.isNull()
    in_predicate = value.isin([key for key in distinct_keys if key is not None])
    return in_predicate | value.isNull() if None in distinct_keys else in_predicate


def filter_years(df: DataFrame, column: str, years: Iterable[int]) -> DataFrame:
    """Keep rows whose date falls in one of the given years."""
    return df.filter(year(column).isin(*years))


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return reduce(lambda rows, name: rows.filter(isnotnull(name)), columns, df)


def drop_null_or_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the string ``columns`` is null or empty."""
    return reduce(lambda rows, name: rows.filter(col(name) != ""), columns, df)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown through them.

    Spark pushes a filter below a projection by inlining the expressions, so a parsed value would
    be parsed for each predicate and again for the output. A single-row generator acts as a
    pushdown barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))
