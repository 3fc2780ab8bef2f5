"""Tests for model behaviour on extreme input values."""

from datetime import date
from math import inf, isfinite

from forecourt.models.price_estimate import MAX_RESIDUAL_CENTS, fit_price_model
from forecourt.models.sales_forecast import forecast_year
from tests.building import make_df, make_input_df, make_update
from tests.comparing import collect_sorted_rows


def test_forecast_follows_steep_trend_and_stays_finite_on_extreme_growth(spark):
    rows = [
        (area_id, "regular", date(2021 + n // 12, n % 12 + 1, 1), growth**n)
        for area_id, growth in enumerate((1.5, 1e7))
        for n in range(38)
    ]
    schema = "area_id bigint, product string, sales_month date, sales_value double"
    forecasts_df = (
        forecast_year(make_df(spark, schema, rows))
        .groupBy("area_id")
        .max("forecast_value")
    )
    (_, steep_forecast), (_, extreme_forecast) = collect_sorted_rows(forecasts_df)
    assert steep_forecast > 50 * 1.5**37 and isfinite(extreme_forecast)


def test_residual_clipping_can_be_disabled(spark):
    prices = {(day, address): 180.0 for day in range(1, 10) for address in "abcdefghij"}
    prices[5, "a"] = 280.0
    updates = [
        make_update(update_id, f"2025-03-0{day}", price, address=address)
        for update_id, ((day, address), price) in enumerate(prices.items())
    ]
    training_df = make_input_df(spark, "price_updates", updates)
    for max_residual, expected_max_label in ((MAX_RESIDUAL_CENTS, 12), (inf, 90)):
        predictions_df = fit_price_model(
            training_df, max_residual
        ).regression.summary.predictions
        assert collect_sorted_rows(predictions_df.groupBy().max("label")) == [
            (expected_max_label,)
        ]
