"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding."""

from collections import defaultdict
from itertools import cycle
from math import log
from random import Random

import pytest
from pyspark.sql.functions import col

from forecourt.llm.columns import word_count
from forecourt.llm.mixing import mix_sources, explode_copies
from forecourt.session import session_settings
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    words_of,
)

SCHEMA = "doc_id bigint, source string, words bigint"
DOC_COUNTS_BY_SOURCE = {
    "hot": 1500,
    "B": 300,
    "a": 20,
    "￮": 200,
    "😀": 60,
    "": 1,
    None: 400,
}
RNG = Random(1)
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (n, source, int(RNG.lognormvariate(4, 1.3))) for n, source in enumerate(SOURCES)
]
ROWS += [
    (-1, "hot", 100_000),
    (-2, "wordless", 0),
    (-3, "B", None),
    (None, "B", 7),
    ROWS[0],
]


def group_by_source(rows: list) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = add_colliding_columns(make_df(spark, SCHEMA, ROWS), "rate", "tilt")
    return mix_sources(docs_df, (1, 2, 3), col("words"))


def test_targets_follow_weights_and_are_capped_at_three_times_source_size(mixed):
    grouped = group_by_source(mixed.collect())
    sizes = {
        source: sum(row.words or 0 for row in rows) for source, rows in grouped.items()
    }
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle((1, 2, 3))))
    targets = compute_reference_targets(sizes, weights)
    assert sum(map(len, grouped.values())) == len(ROWS)
    for source, rows in grouped.items():
        ((size, target),) = {(row.source_size, row.target) for row in rows}
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))


def test_sampling_rates_are_exponential_in_size_and_meet_target(mixed):
    for rows in group_by_source(mixed.collect()).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        tilts = [
            log(row.rate) / row.size
            for row in rows
            if row.size and 1e-99 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounded_copy_counts_meet_target_within_half_a_document(mixed):
    for rows in group_by_source(mixed.collect()).values():
        assert all(
            abs(row.copies - row.rate) < 1 and 0 <= row.copies <= 3 for row in rows
        )
        max_size = max((row.size for row in rows if row.rate % 1 > 1e-6), default=0)
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max_size / 2
        )


def test_copy_counts_are_independent_of_partitioning_and_join_strategy(spark, mixed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        rerun_df = mix_sources(
            make_df(spark, SCHEMA, ROWS[::-1]), (1, 2, 3), col("words")
        )
        assert collect_sorted_rows(rerun_df, "doc_id", "copies") == collect_sorted_rows(
            mixed, "doc_id", "copies"
        )


def test_explode_copies_preserves_columns_without_python_udfs(mixed):
    exploded_df = explode_copies(mixed)
    assert exploded_df.count() == sum(row.copies for row in mixed.collect())
    assert_colliding_columns_preserved(exploded_df)
    assert "Python" not in get_physical_plan(exploded_df)


def test_named_weights_with_larger_budget_and_edge_case_texts(spark):
    rows = [
        (n, source, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for source in (None, "unnamed")
    ]
    docs_df = make_df(spark, "doc_id bigint, source string, text string", rows)
    for row in mix_sources(
        docs_df, {None: 1, "absent": 5}, word_count("text"), budget=9
    ).collect():
        assert row.size == len(words_of(row.text))
        assert row.copies == (0 if row.source else 3 if row.size else 1)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs_df = make_df(spark, SCHEMA, [])
    assert mix_sources(docs_df, (1, 2), col("words")).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, (1, -2), col("words"))
