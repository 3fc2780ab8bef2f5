"""Tests for running kernels on Arrow batches."""

from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.llm.batches import apply_batch_udf


def test_worker_releases_unused_memory_when_task_ends(spark, monkeypatch):
    mock_arrow_udf, mock_pool = Mock(), Mock()
    monkeypatch.setattr(F, "arrow_udf", mock_arrow_udf)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    apply_batch_udf(lambda values: values, "long", lit(1))
    process_batches, _ = mock_arrow_udf.call_args.args
    results = process_batches(
        iter([pa.array([{"input0": 1}]), pa.array([{"input0": 2}])])
    )
    assert [values.to_pylist() for values in results] == [[1], [2]]
    mock_pool.release_unused.assert_called_once()
