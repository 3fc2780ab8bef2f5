"""Tests for batched word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import iter_slices
from forecourt.llm.words import RollingHasher, TokenizedBatch, build_shingle_sets
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.text(alphabet="aaaaab \t\n\x0b\x1c\x00é ", max_size=40), max_size=6
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_words_are_equal(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts])[1:])
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_sets_contain_each_distinct_shingle_once(texts, shingle_size):
    batch = TokenizedBatch(pa.array(texts, pa.string()))
    _, offsets = build_shingle_sets(batch, RollingHasher(batch.hashes()), shingle_size)
    for words, set_size in zip(
        map(words_of, texts), offsets[1:] - offsets[:-1], strict=True
    ):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        assert set_size == len(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )


def test_slices_preserve_all_rows_and_respect_size_limits():
    texts = ["a" * 100_000] * 20 + ["b" * 3_000_000] + [""] * 30_000
    chunks = [chunk.to_pylist() for (chunk,) in iter_slices(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(map(len, chunk[:-1])) < 1_000_000 and len(chunk) < 10_000
        for chunk in chunks
    )
