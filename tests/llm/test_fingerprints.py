"""Tests for prefix hashes, using direct string comparison as the reference."""

from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm.fingerprints import (
    PrefixHashes,
    common_extension,
    fingerprint_texts,
    likeness,
    spans_equal,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    add_colliding_columns,
)

TEXT_STRATEGY = st.text(alphabet="aaab\x00😀", max_size=70)
POSITION_STRATEGY = st.integers(-1, 9)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, POSITION_STRATEGY, TEXT_STRATEGY, POSITION_STRATEGY),
        min_size=1,
        max_size=5,
    )
)
def test_binary_search_finds_longest_common_extension(cases):
    texts, starts, other_texts, other_starts = zip(*cases)
    actual = PrefixHashes(texts).common_extension(
        np.array(starts), PrefixHashes(other_texts), np.array(other_starts)
    )
    expected = [
        len(commonprefix([a[i:], b[j:]])) * (min(i, j) >= 0) for a, i, b, j in cases
    ]
    assert actual.tolist() == expected


@DETERMINISTIC_SETTINGS
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_similarity_approximates_common_prefix_and_suffix_ratio(
    prefix, middle_a, middle_b, suffix
):
    a = prefix + middle_a + suffix
    b = prefix + middle_b + suffix
    fingerprints = PrefixHashes([a, "between", b]).fingerprints()[::2]
    assert (
        (fingerprints[0] == fingerprints[1])
        == (a == b)
        == (likeness(*fingerprints) == 1)
    )
    assert likeness(*fingerprints) == likeness(*fingerprints[::-1])
    if a != b:
        shared_length = len(commonprefix([a, b])) + len(
            commonprefix([a[::-1], b[::-1]])
        )
        exact_similarity = min(shared_length, len(a), len(b)) / max(len(a), len(b))
        assert exact_similarity - 0.25 < likeness(*fingerprints) <= exact_similarity


def test_thue_morse_strings_do_not_cause_hash_collisions():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    assert likeness(*PrefixHashes([thue_morse, complement]).fingerprints()) == 0


def test_compares_versions_of_edge_case_and_long_texts(spark):
    long_text = generate_prose(Random(1), 20_000)
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        (long_text, long_text[:-1] + "?"),
    ] * 2
    versions_df = make_df(spark, "text string, later string", pairs)
    rows = fingerprint_texts(versions_df, versions=["later"]).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        text, later = row.text or "", row.later or ""
        assert (row.n_chars, row.shared_with_later) == (
            len(text),
            len(commonprefix([text, later])),
        )
        expected_fingerprints = PrefixHashes([text, later]).fingerprints()
        assert [row.fingerprint, row.later_fingerprint] == expected_fingerprints
        assert row.near_later == 1 if text == later else 0.87 < row.near_later < 1


def test_compares_spans_with_column_expressions(spark):
    rows = [
        ("a😀cde", 1, "😀cdx", 0),
        ("abc", None, "abc", 0),
        (None, 0, "abc", 0),
        ("a", 5, "a", 0),
    ]
    span_cols = list(map(col, "aibj"))
    result_df = make_df(spark, "a string, i int, b string, j int", rows).select(
        common_extension(*span_cols),
        spans_equal(*span_cols, lit(3)),
        spans_equal(*span_cols, lit(4)),
    )
    assert collect_sorted_rows(result_df) == [(0, False, False)] * 3 + [
        (3, True, False)
    ]


def test_handles_empty_input_and_column_name_collisions(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
    result_df = fingerprint_texts(
        add_colliding_columns(documents(spark, [(None, "é😀")]), "n_chars")
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "n_chars") == [(2,)]
