"""Tests for language identification, using three synthetic languages."""

from random import Random

import pytest

from forecourt.llm.language import LanguageModel
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    add_colliding_columns,
)

SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_prose(Random(seed), 8, name), name)
    for name in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "east"), ("123 ...", "east"), (EXAMPLES[0][0], None)]
    return LanguageModel.fit(make_df(spark, SCHEMA, EXAMPLES + invalid_rows))


def test_identifies_holdout_texts_regardless_of_length_and_case(spark, model):
    rng = Random(99)
    rows = [
        (generate_prose(rng, size, name), name)
        for name in SYLLABLES
        for size in (1, 1, 5, 5000)
    ]
    rows += [
        ((text.upper() + "!! ") * 9, name) for text, name in rows if len(text) < 999
    ]
    predictions = collect_sorted_rows(
        model.identify(make_df(spark, SCHEMA, rows * 2)), "lang", "language", "score"
    )
    assert len(predictions) == 2 * len(rows)
    assert all(
        label == predicted and 0.3 < score <= 1
        for label, predicted, score in predictions
    )


def test_prediction_is_not_biased_toward_start_of_long_text(spark, model):
    text = generate_prose(Random(1), 60, "north") + generate_prose(
        Random(2), 600, "south"
    )
    assert collect_sorted_rows(
        model.identify(documents(spark, [(1, text)])), "language"
    ) == [("south",)]


def test_non_alphabetic_and_unknown_language_texts_are_undetermined(spark, model):
    texts = [None, "", "12 + 3 😀", "これは日本語の文章です"]
    result_df = model.identify(documents(spark, enumerate(texts)))
    *non_alphabetic, unknown_language = collect_sorted_rows(
        result_df, "doc_id", "best_language", "language", "score"
    )
    assert non_alphabetic == [(doc_id, "und", "und", 0.0) for doc_id in range(3)]
    assert unknown_language[1] in SYLLABLES and unknown_language[2] == "und"


def test_fit_ignores_duplicates_row_order_and_invalid_rows(spark, model):
    duplicated_df = make_df(spark, SCHEMA, EXAMPLES[::-1] + EXAMPLES[:1] * 500)
    assert (
        LanguageModel.fit(add_colliding_columns(duplicated_df, "name", "passage"))
        == model
    )


def test_tie_is_broken_alphabetically_and_marked_undetermined(spark):
    text = EXAMPLES[0][0]
    tied_model = LanguageModel.fit(make_df(spark, SCHEMA, [(text, "b"), (text, "a")]))
    result_df = tied_model.identify(documents(spark, [(None, text)]))
    assert collect_sorted_rows(result_df, "best_language", "language") == [("a", "und")]


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), (EXAMPLES[:9], "north")]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = LanguageModel.fit(make_df(spark, SCHEMA, examples))
    result_df = model.identify(
        documents(spark, [(1, generate_prose(Random(77), 3, "north"))])
    )
    assert collect_sorted_rows(result_df, "language") == [(expected,)]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(make_df(spark, SCHEMA, EXAMPLES), max_languages=2)


def test_handles_empty_input_and_column_name_collisions(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    result_df = model.identify(
        add_colliding_columns(documents(spark, [(1, "")]), "score")
    )
    assert_colliding_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "score") == [(0.0,)]
