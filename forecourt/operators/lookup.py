"""Join a large, possibly skewed table to a dimension whose size is not known in advance."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from forecourt.operators.rows import collect_metrics
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialize

# A key is salted when its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.25

# Size of a field in a hash table, excluding any string or binary payload.
_FIELD_BYTES = 16

# Maximum join fan-out per row before the work is redistributed across tasks.
_MAX_FAN_OUT = 16


class Lookup:
    """A dimension table whose size is estimated once and reused across joins.

    It is broadcast only if its in-memory size is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a sort-merge join is used, with hot keys
    salted to distribute them across tasks.

    ``rows`` is scanned to estimate its size, unless ``byte_count`` is given, and again for each
    join. Pass a stored table, or ``materialize`` it first if it is expensive to compute.

    Detecting hot keys takes an extra pass over the facts. To skip it, pass ``frequency``, the column
    holding the fact count per key in a dimension aggregated from those facts, or ``fact_counts``, a
    table of the keys and their ``count``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        byte_count: int | None = None,
        frequency: str | None = None,
        fact_counts: DataFrame | None = None,
    ):
        self.rows = rows
        self.keys = list(keys)
        self.frequency = frequency
        self.fact_counts = fact_counts
        self.byte_count = (
            _estimate_size_bytes(rows) if byte_count is None else byte_count
        )
        self.is_empty = self.byte_count == 0
        self.is_small = self.byte_count <= _get_broadcast_threshold(rows.sparkSession)

    def join_to(
        self, facts: DataFrame, how: str = "left", costly: bool = False
    ) -> DataFrame:
        """Join ``facts`` to the dimension using a left, inner, semi or anti join.

        Set ``costly`` if the facts are more expensive to recompute than to materialize. They are
        then computed only once, regardless of the join strategy.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        if costly:
            facts = materialize(facts)
        hot_keys = self._hot_keys(facts)
        # Hashing the partition ID also distributes identical rows, and is stable on task retry.
        row_hash = xxhash64(*facts.columns, spark_partition_id())
        salted = self._with_salt(
            facts, hot_keys, lambda num_salts: pmod(row_hash, num_salts)
        )
        replicated = self._with_salt(
            self.rows,
            hot_keys,
            lambda num_salts: explode(sequence(lit(0), num_salts - 1)),
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the hash and salt count of each hot key. There are fewer than ``num_buckets``."""
        num_buckets = (
            get_shuffle_partitions(facts.sparkSession) / _HOT_KEY_TASK_FRACTION
        )
        key_hash = xxhash64(*self.keys).alias("_key")
        if self.frequency:
            counts = self.rows.select(key_hash, col(self.frequency).alias("count"))
        elif self.fact_counts is not None:
            nonzero_counts = self.fact_counts.filter(col("count") > 0)
            counts = nonzero_counts.groupBy(key_hash).agg(F.sum("count").alias("count"))
        else:
            counts = facts.groupBy(key_hash).count()
        row_fraction = col("count") / counts.select(F.sum("count")).scalar()
        num_salts = least(ceil(row_fraction * num_buckets), "count").alias("_salts")
        return materialize(counts.select("_key", num_salts).filter(col("_salts") > 1))

    def _with_salt(
        self, df: DataFrame, hot_keys: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(*self.keys) == col("_key"), "left"
        )
        return joined.select(
            *df.columns, salt_fn(coalesce("_salts", lit(1))).alias("_salt")
        )


def _estimate_size_bytes(df: DataFrame) -> int:
    def size_expr(column: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                size_expr(f"{column}.`{f.name}`", f.dataType) for f in data_type
            )
        if isinstance(data_type, (StringType, BinaryType)):
            return f"{_FIELD_BYTES}L + coalesce(octet_length({column}), 0)"
        if isinstance(data_type, AtomicType):
            return f"{_FIELD_BYTES}L"
        raise TypeError(f"a lookup cannot hold {data_type.simpleString()}")

    row_bytes = " + ".join(
        size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return collect_metrics(df, total=expr(f"sum({row_bytes})"))["total"]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return max(0, int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit))


def join_many_to_many(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    large_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join two stored tables, handling key skew on either side.

    By default ``small`` is the lookup side, so ``large`` usually avoids a shuffle. For hot keys in
    ``small`` the sides are swapped, which distributes the fan-out across all tasks. Pass
    ``large_counts``, the row ``count`` per key in ``large``, to avoid an extra scan.
    """
    counts = small.groupBy(*keys).count().filter(col("count") > _MAX_FAN_OUT)
    hot_keys = Lookup(counts.select(*keys), keys)
    if hot_keys.is_empty:
        return Lookup(small, keys, fact_counts=large_counts).join_to(large, "inner")
    cold_lookup = Lookup(
        materialize(hot_keys.join_to(small, "anti")), keys, fact_counts=large_counts
    )
    hot_lookup = Lookup(materialize(hot_keys.join_to(large, "semi")), keys)
    hot_df = hot_keys.join_to(small, "semi").repartition(
        get_shuffle_partitions(small.sparkSession)
    )
    return cold_lookup.join_to(large, "inner").unionByName(
        hot_lookup.join_to(hot_df, "inner")
    )


def lookup_with_fallback(
    df: DataFrame, lookup: Lookup, candidate_cols: Sequence[str], level_col: str
) -> DataFrame:
    """Add values from a single-key lookup, using the first candidate column that matches.

    All values come from one lookup row, and lookup rows with a null value do not match.
    ``level_col`` records which candidate matched; unmatched rows are kept, with level ``none`` and
    null values. ``df`` is computed once.
    """
    (key,) = lookup.keys
    value_cols = [name for name in lookup.rows.columns if name != key]
    is_complete = least(lit(True), *[isnotnull(name) for name in value_cols])
    result, prior_match = df, lit(None)
    for candidate in candidate_cols:
        matched = when(
            is_complete, struct(*value_cols, lit(candidate).alias(level_col))
        )
        result = lookup.join_to(result.withColumn(key, col(candidate)), costly=True)
        result = result.select(
            *df.columns, coalesce(prior_match, matched).alias("_found")
        )
        prior_match = col("_found")
    return result.select(*df.columns, "_found.*").fillna({level_col: "none"})


def impute_group_mean(
    df: DataFrame, keys: Sequence[str], column: str, small_groups: bool = False
) -> DataFrame:
    """Fill nulls with the group mean. All-null groups stay null.

    Set ``small_groups`` when group size is bounded, such as one row per month, to use a single
    window instead of an aggregation and join.
    """
    if small_groups:
        mean = avg(column).over(Window.partitionBy(*keys))
        return df.withColumn(column, coalesce(column, mean))
    keyed = df.withColumn("_group", struct(*keys))
    means = materialize(keyed.groupBy("_group").agg(avg(column).alias("_mean")))
    joined = Lookup(means, ["_group"]).join_to(keyed)
    return joined.withColumn(column, coalesce(column, "_mean")).select(*df.columns)
