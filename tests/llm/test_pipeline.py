"""Tests for the corpus pipeline, using synthetic low-quality, duplicate and overlapping documents."""

from random import Random

import pytest

import corpus_pipeline
from forecourt.llm.bpe import Vocabulary
from forecourt.llm.jobs import VOCABULARY_FILE
from forecourt.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    junk,
    generate_prose,
    add_colliding_columns,
    words_of,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = Random(1)
CLEAN_DOCS = {doc_id: generate_prose(RNG, RNG.randint(8, 30)) for doc_id in range(120)}
LOW_QUALITY_DOCS = {doc_id: junk(RNG) for doc_id in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].rpartition(" ")[0] + " other."}
UNIQUE_PASSAGE = generate_prose(RNG, 12)
OVERLAPPING_DOCS = {
    400: f"{' '.join(words_of(CLEAN_DOCS[2])[:50])} {UNIQUE_PASSAGE}",
    401: f"{' '.join(words_of(CLEAN_DOCS[3])[:49])} {generate_prose(RNG, 12)}",
}


def table(spark, texts: list[tuple]):
    sources = ("hot", "hot", "rare", None)
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 4], text and len(text) or 0)
        for doc_id, text in texts
    ]
    return make_df(spark, SCHEMA, rows).coalesce(2)


def write_input_folder(spark, folder, texts: dict, labels: list[tuple]) -> str:
    table(spark, texts.items()).write.parquet(str(folder / "documents.parquet"))
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def collect_stage_results(spark, docs_df, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    return results


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory):
    return write_input_folder(spark, tmp_path_factory.mktemp("unlabelled"), {}, [])


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    data_dir = write_input_folder(spark, tmp_path, texts, labels)
    docs_df = table(spark, texts.items())
    filtered_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = results = (
        collect_stage_results(spark, docs_df, data_dir)
    )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    assert (
        dict(collect_sorted_rows(filtered_df, "doc_id", "text"))
        == CLEAN_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    )
    assert (
        dict(collect_sorted_rows(deduplicated_df, "doc_id", "text"))
        == CLEAN_DOCS | OVERLAPPING_DOCS
    )
    expected_texts = CLEAN_DOCS | OVERLAPPING_DOCS | {400: UNIQUE_PASSAGE}
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected_texts.items()
    ]

    word_counts = {
        doc_id: len(words_of(text)) for doc_id, text in expected_texts.items()
    }
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "source")
    for weight, name in enumerate(("hot", "rare", None), start=1):
        source_word_count = sum(
            word_counts[doc_id] for doc_id, source in sampled_rows if source == name
        )
        assert source_word_count == pytest.approx(
            sum(word_counts.values()) * weight / 6, abs=150
        )

    tokens = Vocabulary.load(VOCABULARY_FILE).tokens
    assert collect_sorted_rows(encoded_df, "doc_id", "source") == sampled_rows
    for row in encoded_df.collect():
        assert (
            b"".join(tokens[token_id] for token_id in row.ids).decode()
            == expected_texts[row.doc_id]
        )


def test_stages_handle_nulls_duplicates_and_column_name_collisions(
    spark, unlabelled_dir
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_DOCS[0]),
        (7, CLEAN_DOCS[1]),
        (7, CLEAN_DOCS[1]),
    ]
    docs_df = add_colliding_columns(
        table(spark, texts), "score", "kept", "n_words", "size", "copies"
    )
    results = collect_stage_results(spark, docs_df, unlabelled_dir)
    assert [result.count() for result in results[:3]] == [9, 8, 8]
    for result in results[:-1]:
        assert result.dtypes == docs_df.dtypes
    assert_colliding_columns_preserved(results[-1])


def test_empty_input_returns_no_rows(spark, unlabelled_dir):
    encoded_df = corpus_pipeline.run(spark, unlabelled_dir)
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns
