"""Tests for filtering, reshaping and deduplicating rows."""

from itertools import product
from math import nan

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forecourt.operators import rows
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows


def test_union_by_name_allows_missing_columns(spark):
    first_df = make_df(spark, "a string, b string", [("a1", "b1")])
    second_df = make_df(spark, "c string, a string", [("c2", "a2")])
    assert collect_sorted_rows(rows.union_by_name([first_df, second_df])) == [
        ("a1", "b1", None),
        ("a2", None, "c2"),
    ]


def test_conform_to_schema_casts_by_name_or_position(spark):
    df = make_df(spark, "B string, a string", [("1", "2")])
    assert collect_sorted_rows(
        rows.conform_to_schema(df, {"a": "int", "b": "double"})
    ) == [(2, 1.0)]
    assert collect_sorted_rows(
        rows.conform_to_schema(df, {"x": "int", "y": "int"}, by_position=True)
    ) == [(1, 2)]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="missing required columns: b, c"):
        rows.require_columns(make_df(spark, "A int", []), ["a", "b", "c"])


def test_drop_empty_rows_skips_ignored_columns(spark):
    df = make_df(spark, "a string, file string", [(None, "f"), ("", "f"), ("x", None)])
    assert collect_sorted_rows(rows.drop_empty_rows(df, ignore=["file"])) == [
        ("", "f"),
        ("x", None),
    ]


def test_deduplication_treats_nulls_as_equal_and_distinct_from_empty_strings(spark):
    df = make_df(spark, "a string, row int", [(None, 1), (None, 1), ("", 1)])
    assert collect_sorted_rows(rows.drop_duplicate_rows(df)) == [(None, 1), ("", 1)]
    assert collect_sorted_rows(rows.count_duplicates(df)) == [(None, 1, 2), ("", 1, 1)]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    values = list(product([None, "", "a", "aa"], repeat=3))
    df = make_df(spark, "a string, b string, c string", values * 2)
    assert df.select(rows.fingerprint("abc")).distinct().count() == len(values)


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts_df = make_df(
        spark, "a string, n bigint", [("x", 200_001), ("y", 1), ("z", 0), ("w", None)]
    )
    repeated_df = rows.repeat_rows(counts_df, "n")
    assert collect_sorted_rows(repeated_df.groupBy("a").count()) == [
        ("x", 200_001),
        ("y", 1),
    ]
    partition_counts = repeated_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 100_000


def test_filter_range_includes_bounds_and_excludes_null_and_nan(spark):
    prices_df = make_df(
        spark, "p double", [(p,) for p in (49.9, 50.0, 300.0, 300.1, None, nan)]
    )
    assert collect_sorted_rows(rows.filter_range(prices_df, "p", 50, 300)) == [
        (50.0,),
        (300.0,),
    ]


def test_empty_strings_pass_require_fields_but_not_drop_null_or_empty(spark):
    df = make_df(spark, "a string", [(None,), ("",), ("x",)])
    assert collect_sorted_rows(rows.require_fields(df, ["a"])) == [("",), ("x",)]
    assert collect_sorted_rows(rows.drop_null_or_empty(df, ["a"])) == [("x",)]


def test_strip_strings_only_affects_string_columns(spark):
    df = make_df(spark, "a string, n int", [(" x\t", 1), (None, None)])
    assert collect_sorted_rows(rows.strip_strings(df)) == sort_rows(
        [("x", 1), (None, None)]
    )


def test_count_duplicates_colocates_small_groups_and_splits_large_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 40)
    small_file_rows = [(f"small {n % 5}", f"station {n}", n) for n in range(40)]
    large_file_rows = [(None, f"station {n % 8}", n) for n in range(64)]
    skewed_rows = [(None, None, n) for n in range(200)]
    hot_key_rows = [(None, None, None)] * 99
    df = make_df(
        spark,
        "file string, station string, n int",
        small_file_rows + large_file_rows + skewed_rows * 2 + hot_key_rows,
    )
    counts_df = rows.count_duplicates(df, near=["file", "station"])
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        rows.count_duplicates(df)
    )
    partitioned_rows = counts_df.withColumn("task", spark_partition_id()).collect()
    assert len({(row.file, row.task) for row in partitioned_rows if row.file}) == 5
    assert (
        len(
            {
                (row.station, row.task)
                for row in partitioned_rows
                if row.station and not row.file
            }
        )
        == 8
    )
    assert len({row.task for row in partitioned_rows if not row.station}) > 8


def test_unique_rows_stay_in_their_input_partition(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 40)
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "least(id, 990) % 200 file", "least(id, 990) n"
    )
    counts_df = rows.count_duplicates(df, near=["file"]).withColumn(
        "task", spark_partition_id()
    )
    *unique_rows, duplicated_row = collect_sorted_rows(counts_df, "n", "copies", "task")
    assert unique_rows == [(n, 1, n // 250) for n in range(990)]
    assert duplicated_row[:2] == (990, 10)


def test_repeat_rows_does_not_shuffle_small_counts(spark):
    counts_df = spark.range(0, 100, 1, 2).withColumn("n", lit(2))
    repeated_rows = (
        rows.repeat_rows(counts_df, "n")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in repeated_rows) == sorted(2 * list(range(100)))
    assert len({(row.id // 50, row.task) for row in repeated_rows}) == 2


@pytest.mark.parametrize(
    ("copied", "is_filtered"), [(0, True), (30, True), (500, False)]
)
def test_hash_collisions_do_not_drop_rows_at_any_duplicate_rate(
    spark, monkeypatch, copied, is_filtered
):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 40)
    # Spark's hash skips nulls, so rows that differ only in the position of a null collide.
    distinct_rows = [(n, None, "a") for n in range(480)] + [
        (n, "a", None) for n in range(20)
    ]
    df = make_df(
        spark,
        "file int, left string, right string",
        distinct_rows + distinct_rows[:copied],
    )
    counts_df = rows.count_duplicates(df, near=["file"])
    assert counts_df.dtypes == rows.count_duplicates(df).dtypes
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*row, 1 + (n < copied)) for n, row in enumerate(distinct_rows)
    )
    assert bool(counts_df.inputFiles()) == is_filtered


def test_group_sizes_from_precomputed_counts_match_full_scan(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 40)
    input_rows = [("a", n) for n in range(12)] + [(None, 0)] * 11 + [("b", 1)]
    df = make_df(spark, "file string, n int", input_rows)
    counts_df = make_df(
        spark, "file string, rows bigint", [("a", 6), ("a", 6), (None, 11), ("b", 1)]
    )
    scanned, precomputed = (
        rows.compute_group_sizes(df, ["file", "n"], counts)
        for counts in (None, counts_df)
    )
    assert (precomputed.row_count, precomputed.floods) == (24, scanned.floods) and len(
        scanned.floods
    ) == 1
    assert df.filter(precomputed.place != scanned.place).isEmpty()


def test_hot_key_hashes_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 40)
    hot_key_counts = []
    original_in_groups = rows.in_groups

    def spy_in_groups(df, keys, step, sizes):
        if "_hash" in df.columns:
            hot_key_counts.append(df.filter(sizes.place.isin(sizes.floods)).count())
        return original_in_groups(df, keys, step, sizes)

    monkeypatch.setattr(rows, "in_groups", spy_in_groups)
    input_df = spark.range(1000).selectExpr("string(NULL) file", "least(id, 800) `n.o`")
    counts_df = rows.count_duplicates(input_df, near=["file"])
    assert collect_sorted_rows(counts_df) == [(None, n, 1) for n in range(800)] + [
        (None, 800, 200)
    ]
    assert hot_key_counts == [200]
