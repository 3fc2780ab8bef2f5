"""Tests that operators which split keys across partitions match a single window per key."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id

from forecourt.operators import ordered
from forecourt.session import session_settings
from tests.building import make_df
from tests.comparing import assert_same_table

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(params=[0, 3, 200], ids=["stuck clock", "three hours", "a week"])
def events(request, spark):
    rng = Random(request.param)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", None, f"rare {event_id % 50}"]),
            datetime(2025, 4, 6)
            + timedelta(minutes=10 * rng.randint(0, 6 * request.param)),
            event_id,
            rng.choice([None, None, rng.randrange(1000)]),
        )
        for event_id in range(3000)
    ]
    return make_df(spark, "key string, time timestamp_ntz, id int, value int", rows)


def make_reference_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def test_with_previous_matches_lag(events):
    result_df = ordered.with_previous(events, ["key"], ORDER_COLUMNS, ["id"])
    expected_df = events.withColumn("previous", lag("id").over(make_reference_window()))
    assert_same_table(result_df.withColumn("previous", col("previous.id")), expected_df)


def test_with_next_matches_lead(events):
    result_df = ordered.with_next(events, ["key"], ORDER_COLUMNS, ["value"])
    expected_df = events.withColumn("next", lead("value").over(make_reference_window()))
    assert_same_table(result_df.withColumn("next", col("next.value")), expected_df)


def test_with_preceding_max_matches_window_max(events):
    result_df = ordered.with_preceding_max(
        events, ["key"], ORDER_COLUMNS, col("value"), "record"
    )
    preceding_window = make_reference_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_table(
        result_df, events.withColumn("record", F.max("value").over(preceding_window))
    )


def test_hot_key_with_constant_timestamp_is_spread_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumns({"key": lit("hot"), "time": lit(0)})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = ordered.with_previous(skewed_df, ["key"], ORDER_COLUMNS, ["id"])
        partition_counts_df = (
            result_df.filter("previous.id = id - 1")
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == 19_999
    assert max(partition_sizes) < 20_000 * 0.4


def test_latest_per_key_matches_last_row_in_window(events):
    latest_df = events.withColumn(
        "next", lead("id").over(make_reference_window())
    ).filter("next IS NULL")
    assert_same_table(
        ordered.latest_per_key(events, ["key"], ORDER_COLUMNS), latest_df.drop("next")
    )
