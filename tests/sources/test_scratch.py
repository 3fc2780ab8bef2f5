"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace

import pytest

from forecourt.sources import scratch
from forecourt.sources.folders import Folder


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"
    assert scratch.get_checkpoint_folder(make_stub_session("local[2]", {})).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session("yarn", {}))


def test_tables_are_materialized_under_checkpoint_dir(spark):
    checkpoint_dir = Folder(
        spark, scratch.get_checkpoint_folder(spark)
    ).uri.removeprefix("file:")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(f"{checkpoint_dir}/forecourt-" in file for file in files)


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (scoped_file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    after_df = scratch.materialize(spark.range(3))
    assert not Folder(spark, scratch.get_checkpoint_folder(spark)).has(scoped_file)
    assert before_df.count() == after_df.count() == 3
