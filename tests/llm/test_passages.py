"""Tests for repeated passage removal, using a brute-force sliding window as the reference."""

from itertools import product
from random import Random

import pytest

from forecourt.llm.passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_words,
    add_colliding_columns,
    words_of,
)


def remove_passages_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, retained words and removed word positions for each row."""

    def extract_windows(doc_id: int | None, words: list[str]) -> list[tuple]:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for _, passage in extract_windows(doc_id, words_of(text)):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, passage in extract_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results.append((doc_id, retained_words, sorted(removed)))
    return sort_rows(results)


def remove_passages_with_spark(
    spark, rows: list[tuple], window: int, block_bytes: int
) -> list[tuple]:
    result_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=block_bytes
    )
    results = []
    for row in result_df.collect():
        removed = [position for span in row.removed_spans for position in range(*span)]
        assert (row.n_removed, row.n_words) == (
            len(removed),
            len(removed + words_of(row.text)),
        )
        results.append((row.doc_id, words_of(row.text), removed))
    return sort_rows(results)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    differences = {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    }
    assert differences == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_matches_brute_force_across_passage_offsets_and_lengths(spark, window):
    rng = Random(window)
    passages = [
        generate_words(rng, window + extra)
        for extra in (-1, 0, 1, 30)
        for _ in range(40)
    ]

    def generate_text() -> str:
        parts = [
            generate_words(rng, rng.randint(0, 25)) + rng.choice(passages) for _ in "ab"
        ]
        return "".join(word + rng.choice(" \n\t") for part in parts for word in part)

    texts = [generate_text() for _ in range(250)] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += [
        *rows[:5],
        (None, texts[0]),
        (None, texts[0]),
        (-(2**63), texts[1]),
        (2**62, texts[2]),
    ]
    assert remove_passages_with_spark(
        spark, rows, window, 20_000
    ) == remove_passages_brute_force(rows, window)


def test_matches_brute_force_for_frequent_passage_and_long_texts(spark):
    rng = Random(1)
    shared_passage = generate_words(rng, 20)
    long_doc = generate_words(rng, 60_000)
    texts = [generate_words(rng, 9) + shared_passage for _ in range(900)] + [
        long_doc,
        long_doc[7:],
        ["a"] * 9000,
    ]
    rows = list(enumerate(map(" ".join, texts)))
    assert remove_passages_with_spark(
        spark, rows, 13, 100_000
    ) == remove_passages_brute_force(rows, 13)


def test_preserves_nulls_and_whitespace_in_retained_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na b\tc  y\r\nz a b c\n"), (3, None), (4, "A b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, " x\n\ny\r\nz "),
        *rows[2:],
    ]


def test_input_is_scanned_once(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, "a b c")]).write.parquet(str(tmp_path / "docs"))
    result_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "docs")), window=3
    )
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_columns_of_any_type_pass_through(spark):
    extra_exprs = [
        "timestamp'2024-10-06 01:30'",
        "map(doc_id, array(1.5))",
        "NULL",
        "X'00ff'",
    ]
    aliased_exprs = [f"{expr} AS other{i}" for i, expr in enumerate(extra_exprs)]
    docs_df = documents(spark, [(1, "a b")]).selectExpr("*", *aliased_exprs)
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df), *docs_df.columns
    ) == collect_sorted_rows(docs_df)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    result_df = remove_repeated_passages(
        add_colliding_columns(documents(spark, [(1, "a b")]), "n_words")
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "n_words") == [(2,)]
