"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. Each partition computes a partial sum of the normal equations, and only the fixed-size total
is collected to the driver. Isotonic regression then maps ridge scores to the probability that a
document is high quality. It is fitted to leave-one-out scores, which ridge regression provides
without refitting.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, stddev_pop

from forecourt.llm.batches import (
    apply_batch_udf,
    list_array_to_matrix,
    matrix_to_list_array,
    iter_slices,
)
from forecourt.llm.columns import text_or_empty
from forecourt.llm.text_statistics import STATISTICS, compute_text_statistics
from forecourt.sources.scratch import materialize, short_lived_scratch

# For calibration, ridge scores are clipped to [-1, 2] and grouped into bins of width 1/256.
_SCORE_BINS = 256
_LOWEST, _HIGHEST = -1.0, 2.0

# Lower bound on a feature's standard deviation, so scaling does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05


def extract_text_features(text_column: str = "text") -> Column:
    """Compute statistics over each full text, the model's only input. Null is treated as empty."""

    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(compute_text_statistics(texts))

    return apply_batch_udf(featurize, "array<double>", text_or_empty(text_column))


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-sum(((x - y) / length_scales) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), feature_count))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            list_array_to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        cosine_features = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features with a piecewise-linear calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_count: int = 256,
        bandwidth: float = 6.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on all rows with ``statistics`` (see ``extract_text_features``) and a ``label``.

        Label 1 is high quality and 0 is low quality; rows with a null or any other label are
        ignored. Rows are not deduplicated. ``bandwidth`` is the kernel width in standard
        deviations. With no examples every score is 0.5, and with a single class all scores are
        biased towards that class.
        """
        valid_examples = examples.filter(
            col("label").isin(0, 1) & isnotnull("statistics")
        )
        with short_lived_scratch(examples.sparkSession):
            train_df = materialize(
                valid_examples.select("statistics", col("label").cast("double"))
            )
            features = FourierFeatures.draw(
                bandwidth * _compute_feature_scales(train_df), feature_count, seed
            )
            equations = _build_normal_equations(train_df, features)
            # Avoid ``inv``: OpenBLAS's threaded LU can hang in a process that has forked the JVM.
            inverse = np.linalg.pinv(
                equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
            )
            weights = inverse @ equations[:, -1]
            score_bins = _bin_leave_one_out_scores(train_df, features, weights, inverse)
        return cls(features, weights, *fit_isotonic_knots(*score_bins))

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, given its precomputed statistics."""
        return apply_batch_udf(self._scorer(), "double", statistics)

    def score_text(self, text_column: str = "text") -> Column:
        """Extract features and score each full text in one step. Null is treated as empty."""
        scorer = self._scorer()

        def featurize_and_score(texts: pa.Array) -> pa.Array:
            return scorer(matrix_to_list_array(compute_text_statistics(texts)))

        return apply_batch_udf(
            featurize_and_score, "double", text_or_empty(text_column)
        )

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        features = self.features
        weights = self.weights
        knots = (self.ridge_scores, self.chances)
        return lambda batch: pa.array(
            np.interp(features(batch) @ weights, *knots).round(9)
        )


def fit_isotonic_knots(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ascending score bins by pooling adjacent violators (PAVA).

    Each knot is a pool's mean score and mean label. The curve is extended to 0 and 1 at the ends of
    the range to preserve the ranking of scores.
    """
    if not len(scores):
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.transpose(pools)
    return np.r_[_LOWEST, score_sums / sizes, _HIGHEST], np.r_[0, label_sums / sizes, 1]


def _compute_feature_scales(train_df: DataFrame) -> np.ndarray:
    stddev_exprs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    stddevs = np.array([stddev or 0 for stddev in train_df.agg(*stddev_exprs).first()])
    return np.maximum(stddevs.round(6), _MIN_FEATURE_SCALE)


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]``. Each equation is summed by its own reducer."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for statistics, labels in iter_slices(*batch.columns):
                design_matrix = features(statistics)
                sums += design_matrix.T @ np.column_stack([design_matrix, labels])
        yield pa.record_batch(
            {"equation": np.arange(size), "terms": matrix_to_list_array(sums)}
        )

    def sum_equation(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = sum(
            list_array_to_matrix(batch["terms"], size + 1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"equation": [key[0].as_py()], "terms": [terms]})

    schema = "equation long, terms array<double>"
    partial_sums = train_df.mapInArrow(sum_partition, schema).groupBy("equation")
    sums = np.zeros((size, size + 1))
    for equation, terms in partial_sums.applyInArrow(sum_equation, schema).collect():
        sums[equation] = terms
    return sums


def _bin_leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Return the leave-one-out score bins with their total and positive example counts."""

    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(scores.clip(_LOWEST, _HIGHEST) * _SCORE_BINS) / _SCORE_BINS
        )

    score_bin = apply_batch_udf(
        score_leave_one_out, "double", col("statistics"), col("label")
    ).alias("step")
    bin_counts = (
        train_df.select(score_bin, "label")
        .groupBy("step")
        .agg(count("*"), F.sum("label"))
    )
    return np.array(sorted(bin_counts.collect()), np.float64).reshape(-1, 3).T
