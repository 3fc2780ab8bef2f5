"""Validate and repair primary and foreign keys between fact and dimension tables.

Parquet does not enforce constraints, so they are checked with queries. Facts are pre-aggregated by
key before comparison with the dimension, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import count_duplicates, collect_metrics, require_fields
from forecourt.sources.scratch import materialize


def count_facts(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of ``columns`` as ``fact_rows``."""
    return count_duplicates(facts.select(*columns), "fact_rows")


def check_keys(
    fact_counts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Check the dimension's primary key and the foreign key of ``count_facts`` in one aggregation.

    Returns one row per key in either table, with ``dimension_rows``, ``fact_rows`` and a
    ``problem``: ``null_key`` or ``repeated_key`` in the dimension, ``missing_key`` for orphaned
    facts, or null. As in SQL, a foreign key containing a null is not a violation.
    """
    combined = fact_counts.select(*keys, "fact_rows").union(
        dimension.select(*keys, lit(0))
    )
    counts = combined.groupBy(*keys).agg(
        count_if(col("fact_rows") == 0).alias("dimension_rows"),
        F.sum("fact_rows").alias("fact_rows"),
    )
    dim_count = col("dimension_rows")
    missing = when((dim_count == 0) & ~_has_null(keys), "missing_key")
    return counts.withColumn(
        "problem", coalesce(_primary_key_problem(keys, dim_count), missing)
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null and duplicate keys, each with its ``row_count`` and ``problem``."""
    counts = count_duplicates(df.select(*keys), "row_count")
    problem = _primary_key_problem(keys, col("row_count"))
    return counts.withColumn("problem", problem).filter(isnotnull("problem"))


def count_bad_ids(df: DataFrame, column: str) -> int:
    """Count rows with a null or duplicate integer ID, excluding each ID's first occurrence.

    Adjacent IDs share a bitmap, so dense IDs cost one bit each in the shuffle instead of a row.
    """
    n_distinct = bitmap_count(bitmap_construct_agg(bitmap_bit_position(column)))
    buckets = df.groupBy(bitmap_bucket_number(column)).agg(
        (count("*") - n_distinct).alias("bad")
    )
    return collect_metrics(buckets, bad=F.sum("bad"))["bad"]


def _primary_key_problem(keys: Sequence[str], row_count: Column) -> Column:
    return when(_has_null(keys) & (row_count > 0), "null_key").when(
        row_count > 1, "repeated_key"
    )


def _has_null(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{key}` IS NULL" for key in keys))


def left_join_indicator(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``match_state`` to ``left``: ``both`` if ``right`` has the row's key, else ``left_only``.

    The join is null-safe, and duplicate keys in ``right`` do not multiply rows.
    """
    key = struct(*keys).alias("_match")
    right_keys = materialize(
        right.select(key).distinct().withColumn("match_state", lit("both"))
    )
    joined = Lookup(right_keys, ["_match"]).join_to(left.select("*", key))
    return joined.drop("_match").fillna({"match_state": "left_only"})


def find_orphans(
    fact_counts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``count_facts`` keys missing from the dimension, nulls included, with counts."""
    key_counts = check_keys(fact_counts, dimension, keys)
    return key_counts.filter(col("dimension_rows") == 0).select(*keys, "fact_rows")


def build_placeholder_members(
    orphans: DataFrame, keys: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Build a placeholder dimension row from ``defaults`` for each non-null orphan key."""
    default_cols = [lit(value).alias(name) for name, value in defaults.items()]
    return require_fields(orphans, keys).select(*keys, *default_cols)
