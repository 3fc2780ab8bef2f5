"""Tests for fuzzy matching, checked against a brute-force pairwise comparison."""

from random import Random

import pytest

from forecourt.operators.spelling import find_fuzzy_matches
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(7)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", "a", "z", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [5, 1000], ids=["indexed", "compared directly"])
def test_fuzzy_match_returns_closest_entry_within_block(spark, small_block):
    rng = Random(1)
    # Generate random words, then inject typos to build the queries.
    words = ["".join(rng.choices("abcé😀", k=rng.randrange(22))) for _ in range(60)]
    entries = [("big" if n < 57 else "small", word, n) for n, word in enumerate(words)]
    queries = {(block, add_typos(rng, word)) for block, word, _ in entries * 4}
    queries |= {("big", ""), ("unknown", words[0])}
    expected = []
    for block, text in sorted(queries):
        candidates = [
            (edit_distance(text, word), n)
            for entry_block, word, n in entries
            if entry_block == block
        ]
        if candidates and min(candidates)[0] <= 4:
            expected.append((block, text, *min(candidates)))

    matches_df = find_fuzzy_matches(
        make_df(spark, "block string, text string", queries),
        make_df(spark, "block string, spelling string, entry int", entries),
        max_edits=4,
        small_block=small_block,
    )
    assert collect_sorted_rows(matches_df) == expected
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2, 3, 4}
