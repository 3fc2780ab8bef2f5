"""Tests for the quality classifier, using synthetic prose and low-quality text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.batches import matrix_to_list_array as as_lists
from forecourt.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_isotonic_knots,
    extract_text_features,
)
from forecourt.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    generate_prose,
    add_colliding_columns,
)


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (generate_prose(rng, rng.randint(2, 9)), 1) if i % 4 else (junk(rng), 0)
        for i in range(count)
    ]


def make_statistics_df(spark, rows: list[tuple]):
    texts_df = add_colliding_columns(
        make_df(spark, "text string, label int", rows).coalesce(3), "score"
    )
    return texts_df.withColumn("statistics", extract_text_features("text"))


def score_rows(spark, model: QualityModel, rows: list[tuple]) -> list[tuple]:
    features_df = make_statistics_df(spark, rows)
    scored_rows = collect_sorted_rows(
        features_df.withColumn("score", model.score_text()), "label", "score"
    )
    assert scored_rows == collect_sorted_rows(
        features_df.select("label", model.score(features_df.statistics))
    )
    return scored_rows


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        make_statistics_df(
            spark, [*generate_labelled_rows(1, 400), ("a", None), ("b", 7)]
        )
    )


def test_classifies_holdout_texts_accurately(spark, model):
    scored_rows = score_rows(spark, model, generate_labelled_rows(2, 200))
    assert sum((score >= 0.5) == label for label, score in scored_rows) >= 198


def test_distributed_fit_matches_ridge_solution_for_valid_rows(model):
    texts, labels = zip(*generate_labelled_rows(1, 400))
    features = model.features(as_lists(compute_text_statistics(pa.array(texts))))
    gradient = features.T @ (features @ model.weights - labels) + 0.1 * model.weights
    np.testing.assert_allclose(gradient, 0, atol=1e-8)


def test_scores_edge_case_and_long_texts_deterministically(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(3), 20_000)]
    scored_rows = score_rows(
        spark, model, [(text, n) for n, text in enumerate(texts)] * 2
    )
    assert scored_rows[::2] == scored_rows[1::2] and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len(scored_rows) == 2 * len(texts) and scored_rows[0][1] == scored_rows[2][1]
    assert score_rows(spark, model, []) == []


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_fit_handles_unlabelled_or_single_class_data(spark, label, low, high):
    rows = [(text, label) for text, _ in generate_labelled_rows(4, 20)]
    scored_rows = score_rows(
        spark, QualityModel.fit(make_statistics_df(spark, rows)), rows
    )
    assert all(low <= score <= high for _, score in scored_rows)


def test_computes_statistics_for_short_text():
    empty_stats, stats = compute_text_statistics(pa.array(["", "Ab 12. x,\nAb #é"]))
    ratios = dict(zip(STATISTICS[2:], stats[2:] ** 2))
    assert not empty_stats.any() and np.expm1(stats[:2]) == pytest.approx([5, 12 / 5])
    assert [
        ratios[name] for name in ("words_ending_in_letter", "repeated_words")
    ] == pytest.approx([3 / 5, 1 / 5])
    assert [16 * ratios[name] for name in STATISTICS[-6:]] == pytest.approx(
        [2, 2, 1, 1, 1, 1]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.array([[0, 0], [1, 0], [1, 4], [5, 0]], float)
    features = FourierFeatures.draw(np.array([1.0, 4.0]), 20_000, seed=1)(
        as_lists(points)
    )[:, :-1]
    np.testing.assert_allclose(
        features @ features[0], np.exp([0, -0.5, -1, -12.5]), atol=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    bin_scores, counts, positives = np.array(
        [[0, 0.2, 0.5, 1], [4, 2, 1, 5], [1, 2, 0, 5]]
    )
    knots, probabilities = fit_isotonic_knots(bin_scores, counts, positives)
    assert knots[1:-1] == pytest.approx([0, 0.3, 1])
    assert probabilities == pytest.approx([0, 1 / 4, 2 / 3, 1, 1])
