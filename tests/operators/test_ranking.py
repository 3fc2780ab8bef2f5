"""Tests for top-k selection, sampling and surrogate keys."""

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from forecourt.operators.ranking import (
    add_surrogate_key,
    sample_n,
    top_k,
    top_k_per_group,
)
from forecourt.session import session_settings
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_top_k_numbers_rows_in_sort_order(spark):
    assert collect_sorted_rows(
        top_k(spark.range(100), [desc("id")], 2, "n", start=0)
    ) == [(0, 99), (1, 98)]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("odd", col("id") % 2)
    top_df = top_k_per_group(df, ["odd"], ["id"], 2, "n")
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_sample_depends_only_on_rows_and_seed(spark):
    def collect_sample(df, seed=1, estimated_rows=0):
        return collect_sorted_rows(sample_n(df, 5, seed, ["id"], "n", estimated_rows))

    df = spark.range(5000)
    sample = collect_sample(df)
    assert [row_number for row_number, _ in sample] == [1, 2, 3, 4, 5]
    assert sample == collect_sample(df.repartition(3).sortWithinPartitions(desc("id")))
    assert (
        sample
        == collect_sample(df, estimated_rows=5000)
        == collect_sample(df, estimated_rows=10**12)
    )
    assert sample != collect_sample(df, seed=2)
    assert len(collect_sample(spark.range(3))) == 3


def test_sample_is_uniformly_distributed(spark):
    sample_df = sample_n(spark.range(10_000), 2000, 1, ["id"], "n")
    decile_counts = sample_df.groupBy(floor(col("id") / 1000)).count().collect()
    assert len(decile_counts) == 10 and all(
        150 < count < 250 for _, count in decile_counts
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_with_duplicate_rows_and_split_files(
    spark, partitions
):
    duplicates_df = spark.range(0, 1000, 1, partitions).select(
        lit("same").alias("value")
    )
    small_file_settings = {
        "spark.sql.files.maxRecordsPerFile": "90",
        "spark.sql.files.maxPartitionBytes": "300",
    }
    with session_settings(spark, small_file_settings):
        keyed_df = add_surrogate_key(duplicates_df, "key", start=11)
        assert collect_sorted_rows(keyed_df) == [
            (key, "same") for key in range(11, 1011)
        ]


def test_surrogate_keys_follow_sort_order_and_are_stable_after_filter(
    spark, either_join
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keyed_df = add_surrogate_key(spark.range(1000), "key", order=[desc("id")])
    assert collect_sorted_rows(keyed_df.filter("id % 7 = 0")) == sorted(
        (1000 - n, n) for n in range(0, 1000, 7)
    )
