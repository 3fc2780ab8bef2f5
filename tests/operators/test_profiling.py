"""Tests for column profiling and exact and approximate statistics."""

from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from forecourt.operators import profiling
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def test_nan_counts_as_missing_only_in_numeric_columns(spark):
    df = make_df(spark, "a string, b double", [("NaN", nan), ("", None), (None, 1.0)])
    expected = [("a", 1, "string", 3, 2, 1), ("b", 2, "double", 3, 2, 2)]
    assert collect_sorted_rows(profiling.profile_columns(df)) == expected


def test_placeholders_are_counted_case_insensitively_but_listed_by_exact_match(spark):
    dates_df = make_df(
        spark, "day string", [(day,) for day in (None, "", "n/a", "N/A", "junk")]
    )
    assert collect_sorted_rows(
        profiling.profile_column_quality(dates_df, "day", ["n/a"])
    ) == [(5, 1, 1, 2, 4)]
    assert collect_sorted_rows(
        profiling.find_missing_value_rows(dates_df, "day", ["n/a"])
    ) == [(None,), ("",), ("n/a",)]


@pytest.mark.parametrize("band_width", [0.125, 50.0])
def test_statistics_match_numpy(spark, band_width):
    rng = np.random.default_rng(1)
    groups = {
        "steps": [1.0, 2.0, 3.0, 4.0],
        "equal": [0.1] * 7,
        "spread": rng.normal(0, 30, 502).tolist(),
        "lumpy": rng.choice([1.5, 1.6, 90.0], 99).tolist(),
        None: (1e9 + rng.normal(0, 1, 40)).tolist(),
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None, nan]
    ]
    df = make_df(
        spark, "key string, value double", [*rows, ("one", 5.0), ("none", None)]
    )
    stats_df = profiling.describe_numeric(df, "value", ["key"], band_width=band_width)
    stats_by_key = {key: stats for key, *stats in stats_df.collect()}
    assert stats_by_key.pop("one") == [1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0]
    assert stats_by_key.keys() == groups.keys()
    for key, values in groups.items():
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = [len(values), np.mean(values), np.std(values, ddof=1), *quantiles]
        assert stats_by_key[key] == pytest.approx(expected, rel=1e-10)


def test_mode_ignores_nulls_and_breaks_ties_by_value(spark):
    rows = [
        ("k", "b", None, 2),
        ("k", "a", None, 1),
        ("k", "a", 7, 1),
        ("empty", None, None, 1),
    ]
    df = make_df(spark, "key string, text string, number int, n int", rows)
    result_df = profiling.mode_per_group(df, ["key"], ["text", "number"], weight="n")
    assert collect_sorted_rows(result_df) == [("empty", None, None), ("k", "a", 7)]


def test_approx_cardinalities_are_within_tolerance(spark):
    df = spark.range(200_000).select(
        (col("id") % 70_000).cast("string").alias("many"),
        when(col("id") % 2 == 0, "").alias("blank"),
        lit(None).cast("string").alias("nothing"),
    )
    assert collect_sorted_rows(profiling.approx_cardinalities(df)) == [
        ("blank", 100_000, 1),
        ("many", 200_000, pytest.approx(70_000, rel=0.03)),
        ("nothing", 0, 0),
    ]


def test_frequent_items_are_found_in_high_cardinality_column(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 20, "")
        .when(bucket < 29, "under one percent")
        .when(bucket < 330, "flood")
        .when(bucket >= 500, col("id").cast("string"))
    )
    df = spark.range(200_000).select(
        value.alias("a"), lit(None).cast("string").alias("b")
    )
    assert collect_sorted_rows(profiling.approx_frequent_items(df, 0.02)) == [
        ("a", "", pytest.approx(4000, abs=1000)),
        ("a", "flood", pytest.approx(60_200, abs=1000)),
    ]
