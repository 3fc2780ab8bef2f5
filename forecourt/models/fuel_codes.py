"""Bayesian inference of an update's fuel code from its station, date and price.

Each fuel a station is known to sell is a candidate. The prior is the fuel's share of the station's
updates, and the likelihood measures how well the price fits the price model's estimate for that
fuel, station and day. Unknown stations fall back to market-wide prices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sequence,
    stddev,
    struct,
)

from forecourt.models.price_estimate import PriceModel, fit_price_model, is_held_out_day
from forecourt.models.scores import report_scores
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import (
    drop_duplicate_rows,
    create_empty_df,
    filter_range,
    require_fields,
)
from forecourt.plans.feed import STATION_FUEL_KEY, UPDATE_COLUMNS, read_updates
from forecourt.schemas import MAX_PRICE, MIN_PRICE
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store

MIN_SPREAD_CENTS = 0.5

_PREDICTION_SCHEMA = {
    "update_id": "bigint",
    "fuelcode": "string",
    "predicted_code": "string",
}


def predict_codes(model: PriceModel, updates: DataFrame) -> DataFrame:
    """Return each distinct update's ``predicted_code`` and actual code (not used to predict)."""
    updates = materialize(
        updates.withColumn("price_day", col("priceupdateddate").cast("date"))
    )
    scored = (
        _build_station_candidates(model, updates)
        .join_to(updates)
        .groupBy("update_id", "fuelcode", F.round("price").cast("int").alias("cents"))
        .agg(_most_likely_code().alias("station_code"))
    )
    predicted = coalesce("station_code", "market_code").alias("predicted_code")
    return (
        _build_market_code_lookup(model)
        .join_to(scored)
        .select("update_id", "fuelcode", predicted)
    )


def _build_station_candidates(model: PriceModel, updates: DataFrame) -> Lookup:
    """Build a lookup of candidate fuels and expected prices per station and day in ``updates``."""
    join_keys = ["address", "price_day"]
    fuel_counts = model.daily.groupBy(*STATION_FUEL_KEY).agg(
        F.sum("updates").alias("updates")
    )
    targets = updates.select(*join_keys).distinct().join(fuel_counts, "address")
    candidates = (
        model.estimate(targets)
        .withColumn("spread", lit(max(model.typical_error, MIN_SPREAD_CENTS)))
        .withColumnRenamed("fuelcode", "code")
    )
    return Lookup(materialize(candidates), join_keys)


def _build_market_code_lookup(model: PriceModel) -> Lookup:
    """Build the fallback for unknown stations: the most likely code per price in whole cents."""
    candidates = model.daily.groupBy(col("fuelcode").alias("code")).agg(
        F.sum("updates").alias("updates"),
        avg("price").alias("estimate"),
        greatest(stddev("price"), lit(MIN_SPREAD_CENTS)).alias("spread"),
    )
    prices = explode(sequence(lit(int(MIN_PRICE)), lit(int(MAX_PRICE))))
    by_price = candidates.withColumn("price", prices).groupBy(
        col("price").alias("cents")
    )
    return Lookup(
        materialize(by_price.agg(_most_likely_code().alias("market_code"))), ["cents"]
    )


def _most_likely_code() -> Column:
    """Return an aggregate expression for the candidate code with the highest posterior.

    Errors follow a Student's t-distribution (3 degrees of freedom) to tolerate price jumps.
    """
    error = (col("price") - col("estimate")) / col("spread")
    log_posterior = log(col("updates") / col("spread")) - 2 * log1p(error * error / 3)
    return F.max(struct(F.round(log_posterior, 6), "code"))["code"]


def infer_missing_fuel_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the fuel code for updates that are missing one.

    Returns one row with a ``predicted_code`` per such update and, for evaluation, per update on a
    held-out day. Model and baseline accuracy are written to ``model_scores``.
    """
    updates = require_fields(
        read_updates(spark, data_dir), ["address", "priceupdateddate"]
    )
    updates = filter_range(updates, "price", MIN_PRICE, MAX_PRICE)
    updates = drop_duplicate_rows(updates.select(*UPDATE_COLUMNS))
    is_train = isnotnull("fuelcode") & ~is_held_out_day()
    model = fit_price_model(updates.filter(is_train))
    if model is None:
        return create_empty_df(spark, _PREDICTION_SCHEMA)

    predictions = materialize(predict_codes(model, updates.filter(~is_train)))
    fuel_counts = model.daily.groupBy("fuelcode").agg(F.sum("updates").alias("updates"))
    most_common_code = fuel_counts.orderBy(desc("updates"), "fuelcode").first().fuelcode
    report_scores(
        Store(spark, output_dir),
        "fuel code",
        "accuracy",
        require_fields(predictions, ["fuelcode"]),
        avg((col("fuelcode") == col("predicted_code")).cast("int")),
        avg((col("fuelcode") == most_common_code).cast("int")),
    )
    return predictions
