"""Tests for Hilbert curve indexing and shard assignment."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from forecourt.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    add_colliding_columns,
)

SCHEMA = "doc_id bigint, source string, score double"


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_and_contiguous_despite_nulls_ties_and_skew(spark):
    rng = Random(1)
    scores = [None, 0.0, float("inf"), -2.5, 7.0]
    rows = [(n, rng.choice(EDGE_CASE_TEXTS), rng.choice(scores)) for n in range(300)]
    rows += (
        [(n, "hot", 1.0) for n in range(300, 700)] + [(None, "hot", 1.0)] * 9 + rows[:9]
    )
    docs_df = add_colliding_columns(make_df(spark, SCHEMA, rows), "slot")
    sharded_df = assign_shards(docs_df, ["source", "score"], shards=7)
    assert collect_sorted_rows(sharded_df, "doc_id", "source", "score") == sort_rows(
        rows
    )
    assert_colliding_columns_preserved(sharded_df)

    assignments = collect_sorted_rows(
        sharded_df, "shard", "slot", "curve_index", "doc_id"
    )
    shard_sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (s, slot) for s in range(7) for slot in range(shard_sizes[s])
    ]
    assert max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    assert [row[2:] for row in assignments] == sort_rows(row[2:] for row in assignments)


def test_filter_on_either_dimension_prunes_to_four_of_sixteen_shards(spark, tmp_path):
    grid = product(range(32), repeat=2)
    rows = [(n, f"source{x:02d}", 1.5**y) for n, (x, y) in enumerate(grid)]
    sharded_df = assign_shards(
        make_df(spark, SCHEMA, rows), ["source", "score"], shards=16
    )
    ranges = shard_ranges(sharded_df, ["source", "score"]).collect()
    assert sum(row.min_source <= "source09" <= row.max_source for row in ranges) == 4
    assert sum(row.min_score <= 1.5**20 <= row.max_score for row in ranges) == 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_rows_get_distinct_shards_when_fewer_rows_than_shards(spark, count):
    docs_df = make_df(spark, SCHEMA, [(n, None, None) for n in range(count)])
    assignments = collect_sorted_rows(
        assign_shards(docs_df, ["source"], shards=16), "shard", "slot"
    )
    assert len(set(assignments)) == count and all(
        0 <= shard < 16 and not slot for shard, slot in assignments
    )
