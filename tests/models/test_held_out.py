"""Tests that each model beats its baseline on held-out data without target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forecourt.models.fuel_codes import infer_missing_fuel_codes
from forecourt.models.price_estimate import is_held_out_day, learn_price_estimate
from forecourt.models.price_rise import predict_price_rise
from forecourt.models.sales_forecast import forecast_area_sales
from forecourt.models.scores import MODEL_SCORES
from forecourt.sources.inputs import read_input
from forecourt.sources.store import Store
from tests.comparing import run_reference_sql


@pytest.fixture
def run_twice(spark, sample_dir, tmp_path):
    """Return a helper that runs a job on the sample and on a copy with one column conditionally overwritten."""

    def run(job, table_name, column, condition, replacement):
        perturbed_col = when(condition, replacement).otherwise(col(column))
        perturbed_df = read_input(spark, sample_dir, table_name).withColumn(
            column, perturbed_col
        )
        perturbed_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        output_dir = str(tmp_path / "output")
        results = [job(spark, sample_dir, output_dir), job(spark, str(tmp_path))]
        scores = Store(spark, output_dir).read(MODEL_SCORES).first()
        return (
            *[df.orderBy(df.columns[:3]).toArrow().to_pandas() for df in results],
            scores,
        )

    return run


def valid_updates(data_dir):
    return (
        run_reference_sql("valid_updates", data_dir)
        .to_pandas()
        .set_index("update_id")
        .sort_index()
    )


def test_price_estimates(run_twice, sample_dir):
    original, perturbed, scores = run_twice(
        learn_price_estimate,
        "price_updates",
        "price",
        is_held_out_day() & col("price").between(50, 300),
        99.0,
    )
    np.testing.assert_allclose(original.predicted_price, perturbed.predicted_price)

    updates = valid_updates(sample_dir)
    is_held_out = updates.priceupdateddate.dt.day % 5 == 0
    assert list(original.update_id) == list(updates[is_held_out].index)
    training = updates[~is_held_out]
    mean_prices = original.fuelcode.map(training.groupby("fuelcode").price.mean())
    np.testing.assert_allclose(
        original.baseline_price, mean_prices.fillna(training.price.mean())
    )
    assert scores.model_score == pytest.approx(
        (original.predicted_price - original.price).abs().mean()
    )
    assert scores.model_score < 0.6 * scores.baseline_score


def test_fuel_codes(run_twice):
    original, perturbed, scores = run_twice(
        infer_missing_fuel_codes, "price_updates", "fuelcode", is_held_out_day(), "XXX"
    )
    assert list(original.predicted_code) == list(perturbed.predicted_code)

    assert original.fuelcode.isna().any() and original.predicted_code.notna().all()
    labelled = original.dropna()
    assert scores.model_score == pytest.approx(
        (labelled.predicted_code == labelled.fuelcode).mean()
    )
    assert scores.model_score > scores.baseline_score + 0.25


def test_price_rises(run_twice, sample_dir):
    after_cutoff = (col("priceupdateddate") > "2025-05-15 12:00:00") & col(
        "price"
    ).between(50, 300)
    original, perturbed, scores = run_twice(
        predict_price_rise, "price_updates", "price", after_cutoff, 290.0
    )
    updates = valid_updates(sample_dir).sort_values("priceupdateddate", kind="stable")
    before_cutoff = (
        original.update_id.map(updates.priceupdateddate) <= "2025-05-15 12:00:00"
    )
    np.testing.assert_allclose(
        original.rise_chance[before_cutoff],
        perturbed.rise_chance[before_cutoff],
        rtol=1e-5,
    )

    price_changes = (
        updates.groupby(["address", "fuelcode"]).price.shift(-1) - updates.price
    )
    held_out_changes = price_changes[updates.priceupdateddate >= "2025-05-01"].dropna()
    assert (
        dict(zip(original.update_id, original.rose))
        == (held_out_changes.round(6) >= 10).to_dict()
    )
    pos_probs, neg_probs = (
        original.rise_chance[original.rose == label].to_numpy()
        for label in (True, False)
    )
    assert scores.model_score == pytest.approx(
        (pos_probs[:, None] > neg_probs).mean(), abs=0.01
    )
    assert scores.model_score > 0.8


def test_sales_forecasts(run_twice, sample_dir):
    is_future = col("sales_month").rlike("(?i)^(?!jan|feb)... 2024|2025")
    original, perturbed, scores = run_twice(
        forecast_area_sales, "area_sales", "regular", is_future, "1"
    )
    np.testing.assert_allclose(original.forecast_value, perturbed.forecast_value)

    sales = run_reference_sql("upsert_sales_revisions", sample_dir).to_pandas()
    training = sales[sales.sales_month.astype(str) < "2024-03"].sort_values(
        "sales_month"
    )
    trailing_means = training.groupby(["area_id", "product"]).sales_value.apply(
        lambda s: s[-12:].mean()
    )
    joined = original.join(
        trailing_means.rename("recent"), on=["area_id", "product"]
    ).merge(sales, "left")
    np.testing.assert_allclose(joined.baseline_value, joined.recent)
    np.testing.assert_allclose(joined.actual_value, joined.sales_value)
    assert set(original.groupby(["area_id", "product"]).size()) == {12}
    assert scores.model_score < 0.7 * scores.baseline_score


@pytest.mark.parametrize(
    ("job", "is_sane"),
    [
        (learn_price_estimate, "predicted_price BETWEEN 50 AND 300"),
        (infer_missing_fuel_codes, "predicted_code IS NOT NULL"),
        (predict_price_rise, "rise_chance BETWEEN 0 AND 1"),
        (forecast_area_sales, "forecast_value BETWEEN 0 AND 1e6"),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, job, is_sane):
    assert job(spark, awkward_dir).selectExpr(is_sane).distinct().collect() == [(True,)]
