"""Tests for the table store and its atomic multi-table commits."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from forecourt.sources.store import MAX_UNMERGED_PARTS, Store, Table
from tests.comparing import collect_sorted_rows

LEFT = Table("left", {"id": "int"})
RIGHT = Table("right", {"id": "int", "odd": "int"}, partition_by=("odd",))
TOTAL = Table(
    "total", {"id": "bigint"}, merge=lambda df: df.agg(F.sum("id").alias("id"))
)


def test_unwritten_table_is_empty_with_declared_schema(spark):
    df = Store(spark).read(RIGHT)
    assert df.dtypes == [("id", "int"), ("odd", "int")] and df.isEmpty()


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a folder"))
    numbers_df = spark.range(2).withColumn("odd", col("id") % 2)
    store.commit(replace={LEFT: numbers_df, RIGHT: numbers_df}, notes={"a": 1})
    snapshot_df = store.read(LEFT)
    store.commit(
        replace={LEFT: spark.range(5, 6)}, add={RIGHT: numbers_df}, notes={"b": 2}
    )

    reopened_store = Store(spark, store.root)
    assert (reopened_store.version, reopened_store.notes) == (2, {"a": 1, "b": 2})
    assert collect_sorted_rows(reopened_store.read(LEFT)) == [(5,)]
    assert collect_sorted_rows(reopened_store.read(RIGHT)) == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
    ]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    (replaced_folder,) = reopened_store.unused_folders()
    assert "/left/part=v1-" in replaced_folder


def test_failed_write_leaves_all_tables_unchanged(spark):
    store = Store(spark)
    store.commit(replace={LEFT: spark.range(1)})
    failing_df = spark.range(1).withColumn("odd", raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        store.commit(replace={LEFT: spark.range(9), RIGHT: failing_df}, notes={"a": 1})
    reopened_store = Store(spark, store.root)
    assert (collect_sorted_rows(reopened_store.read(LEFT)), reopened_store.notes) == (
        [(0,)],
        {},
    )


def test_rejects_conflicting_commit_from_stale_writer(spark):
    store = Store(spark)
    stale_store = Store(spark, store.root)
    store.commit(add={LEFT: spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_store.commit(add={LEFT: spark.range(9)})
    assert collect_sorted_rows(Store(spark, store.root).read(LEFT)) == [(0,)]


def test_table_is_initialized_only_once(spark):
    store = Store(spark)
    store.initialize(LEFT, lambda: spark.range(0))
    store.initialize(LEFT, lambda: pytest.fail("built again"))


def test_upserts_are_merged_and_compacted(spark):
    store = Store(spark)
    upsert_count = MAX_UNMERGED_PARTS + 2
    for _ in range(upsert_count):
        store.commit(add={TOTAL: spark.range(1, 2, 1, 1)})
    assert collect_sorted_rows(Store(spark, store.root).read(TOTAL)) == [
        (upsert_count,)
    ]
    assert len(store.folders(TOTAL)) == 2


def test_appended_parts_use_tiered_compaction(spark, monkeypatch):
    monkeypatch.setattr("forecourt.sources.store.MAX_UNMERGED_PARTS", 2)
    store, part_counts = Store(spark), []
    for row_id in range(10):
        store.commit(add={LEFT: spark.range(row_id, row_id + 1, 1, 1)})
        part_counts.append(len(store.folders(LEFT)))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(Store(spark, store.root).read(LEFT)) == [
        (row_id,) for row_id in range(10)
    ]


def test_staged_write_is_readable_but_not_published_until_commit(spark):
    store = Store(spark)
    staged_write = store.draft(LEFT, spark.range(1))
    assert (
        collect_sorted_rows(staged_write.rows),
        collect_sorted_rows(store.read(LEFT)),
    ) == ([(0,)], [])
    store.commit(replace={LEFT: staged_write})
    assert (collect_sorted_rows(store.read(LEFT)), store.unused_folders()) == (
        [(0,)],
        [],
    )
