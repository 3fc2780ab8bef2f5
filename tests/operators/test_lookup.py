"""Tests for lookups using broadcast and salted shuffle joins."""

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, struct, when

from forecourt.operators.lookup import (
    Lookup,
    impute_group_mean,
    join_many_to_many,
    lookup_with_fallback,
)
from forecourt.session import session_settings
from tests.building import make_df
from tests.comparing import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)


def make_skewed_facts(spark):
    """Build a fact table where a third of the rows have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, 30_000, 1, 16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    dimension_df = make_df(
        spark, "key bigint, v string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    facts_df = make_skewed_facts(spark)
    joined_df = Lookup(dimension_df, ["key"]).join_to(facts_df, how)
    assert_same_table(joined_df, facts_df.join(dimension_df, "key", how))


def test_broadcast_decision_uses_in_memory_dimension_size(spark):
    compressible_df = spark.range(100).select(
        "id", struct(repeat(lit("x"), 1000)).alias("text")
    )
    for threshold, is_small in (("200k", True), ("100000b", False), ("-1", False)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert Lookup(compressible_df, ["id"]).is_small == is_small


def test_hot_keys_are_salted_when_dimension_is_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        dimension_df = spark.range(1000).select(
            col("id").alias("key"), lit("x").alias("value")
        )
        joined_df = Lookup(dimension_df, ["key"]).join_to(make_skewed_facts(spark))
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 30_000 / 6


def test_precomputed_counts_salt_hot_key_without_scanning_facts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    facts_df = make_skewed_facts(spark)
    key_counts = [(0, 5000), (0, 5000), (None, 10_000), (7, None), (8, 0)]
    counts_df = make_df(spark, "key bigint, count bigint", key_counts)
    joined_dfs = []
    with session_settings(spark, settings):
        lookup = Lookup(spark.range(1000).toDF("key"), ["key"], fact_counts=counts_df)
        assert (
            count_scanned_rows(
                spark, lambda: joined_dfs.append(lookup.join_to(facts_df))
            )
            < 100
        )
        assert_same_table(joined_dfs[0], facts_df)
        partition_counts = joined_dfs[0].groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 30_000 / 6


def make_records_and_links(spark):
    """Build 20 records for each of keys 0-9, with 1,000 links for key 0 and one each for keys 1-8."""
    records_df = spark.range(0, 200, 1, 1).selectExpr("id % 10 AS key", "id AS record")
    links_df = spark.range(0, 1008, 1, 1).selectExpr(
        "greatest(id - 999, 0) AS key", "id % 2 AS link"
    )
    return records_df, links_df


def test_many_to_many_join_matches_plain_join(spark, either_join):
    records_df, links_df = make_records_and_links(spark)
    assert_same_table(
        join_many_to_many(records_df, links_df, ["key"]),
        records_df.join(links_df, "key"),
    )


def test_many_to_many_join_mitigates_skew_on_small_side(spark):
    joined_df = join_many_to_many(*make_records_and_links(spark), ["key"])
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_fallback_takes_all_values_from_one_lookup_row(spark, either_join):
    lookup_rows = [("exact", 1.0, 2.0), ("half", 3.0, None), ("town", 0.0, 0.0)]
    lookup = Lookup(
        make_df(spark, "place string, x double, y double", lookup_rows), ["place"]
    )
    join_keys = [("exact", "town"), ("half", "town"), ("other", "half"), (None, None)]
    df = make_df(spark, "first string, second string", join_keys)
    assert collect_sorted_rows(
        lookup_with_fallback(df, lookup, ["first", "second"], "level")
    ) == [
        (None, None, None, None, "none"),
        ("exact", "town", 1.0, 2.0, "first"),
        ("half", "town", 0.0, 0.0, "second"),
        ("other", "half", None, None, "none"),
    ]


@pytest.mark.parametrize("small_groups", [True, False])
def test_nulls_are_imputed_with_group_mean(spark, small_groups):
    rows = [("a", 1.0), ("a", None), ("a", 5.0), ("b", None), (None, 7.0), (None, None)]
    df = make_df(spark, "key string, value double", rows)
    imputed_df = impute_group_mean(df, ["key"], "value", small_groups)
    expected = [
        (None, 7.0),
        (None, 7.0),
        ("a", 1.0),
        ("a", 3.0),
        ("a", 5.0),
        ("b", None),
    ]
    assert collect_sorted_rows(imputed_df) == expected
