"""Tests for primary and foreign key validation and repair."""

import pytest

from forecourt.operators import keys
from tests.building import make_df
from tests.comparing import collect_sorted_rows

KEY_COLUMNS = ["code", "month"]


@pytest.fixture
def facts(spark):
    return make_df(
        spark, "code string, month int", [("a", 1), ("a", 1), ("a", 2), (None, 1)]
    )


@pytest.fixture
def dimension(spark):
    return make_df(
        spark, "code string, month int", [("a", 1), ("a", 1), ("b", 1), ("b", None)]
    )


def test_key_violations_are_classified_by_type(facts, dimension):
    assert collect_sorted_rows(
        keys.check_keys(keys.count_facts(facts, KEY_COLUMNS), dimension, KEY_COLUMNS)
    ) == [
        (None, 1, 0, 1, None),
        ("a", 1, 2, 2, "repeated_key"),
        ("a", 2, 0, 1, "missing_key"),
        ("b", None, 1, 0, "null_key"),
        ("b", 1, 1, 0, None),
    ]
    violations = [("a", 1, 2, "repeated_key"), ("b", None, 1, "null_key")]
    assert (
        collect_sorted_rows(keys.check_primary_key(dimension, KEY_COLUMNS))
        == violations
    )


def test_null_key_is_orphan_but_gets_no_placeholder(facts, dimension):
    orphans_df = keys.find_orphans(
        keys.count_facts(facts, KEY_COLUMNS), dimension, KEY_COLUMNS
    )
    assert collect_sorted_rows(orphans_df) == [(None, 1, 1), ("a", 2, 1)]
    assert collect_sorted_rows(
        keys.build_placeholder_members(orphans_df, KEY_COLUMNS, {"label": "?"})
    ) == [("a", 2, "?")]


def test_left_join_indicator_is_null_safe_and_does_not_fan_out(
    either_join, facts, dimension
):
    assert collect_sorted_rows(
        keys.left_join_indicator(facts, dimension, KEY_COLUMNS), "match_state"
    ) == [
        *[("both",)] * 2,
        *[("left_only",)] * 2,
    ]
    assert (
        collect_sorted_rows(
            keys.left_join_indicator(facts, facts, KEY_COLUMNS), "match_state"
        )
        == [("both",)] * 4
    )


@pytest.mark.parametrize(
    ("ids", "bad"),
    [
        ([], 0),
        ([-32768, -1, 0, 1, 32768, 32769, 2**40], 0),
        ([5, 5, 5, None, 2**40, 2**40], 4),
    ],
)
def test_null_and_duplicate_ids_are_counted(spark, ids, bad):
    assert (
        keys.count_bad_ids(make_df(spark, "id bigint", [(id_,) for id_ in ids]), "id")
        == bad
    )
