"""Predict whether a station's next price for a fuel will jump.

Petrol prices rise sharply and then decline over several weeks. A logistic regression uses features
that describe the position of the station and its market in that cycle. To prevent data leakage,
every feature input except the update's own price comes from earlier days.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lag,
    lit,
    log,
    sqrt,
    tanh,
    unix_date,
    when,
)

from forecourt.models.linear import to_training_data, linear_score
from forecourt.models.scores import report_scores
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordered import with_next
from forecourt.operators.rows import collect_metrics
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    UPDATE_ORDER,
    aggregate_daily_prices,
    read_updates,
    valid_updates,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store

RISE_THRESHOLD_CENTS = 10
FIRST_PREDICTED_DAY = date(2025, 5, 1)
CYCLE_DAYS = 35


def predict_rises(
    valid_df: DataFrame, start_date: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict ``rise_chance`` for each update on or after ``start_date`` that has a next update.

    The model is trained only on updates whose next update is before ``start_date``.
    """
    examples = materialize(_build_examples(valid_df))
    train_df = examples.filter(col("next_day") < start_date).withColumn(
        "label", col("rose")
    )
    positives, negatives = _count_labels(train_df)
    if positives and negatives:
        model = LogisticRegression(regParam=1e-4, maxIter=25).fit(
            to_training_data(train_df)
        )
        probability = 1 / (1 + exp(-linear_score(model)))
    else:
        probability = lit((positives + 1) / (positives + negatives + 2))
    test_df = examples.filter(col("price_day") >= start_date)
    return test_df.select(
        "update_id", *STATION_FUEL_KEY, "rose", probability.alias("rise_chance")
    )


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    counts = collect_metrics(
        examples, rises=count_if("rose"), others=count_if(~col("rose"))
    )
    return counts["rises"], counts["others"]


def _build_examples(valid_df: DataFrame) -> DataFrame:
    paired = with_next(
        valid_df, STATION_FUEL_KEY, UPDATE_ORDER, ["price", "priceupdateddate"]
    )
    paired = materialize(
        paired.withColumn("price_day", col("priceupdateddate").cast("date"))
    )
    history = materialize(_build_station_history(aggregate_daily_prices(paired)))
    station_lookup = Lookup(history, [*STATION_FUEL_KEY, "price_day"])
    market_lookup = Lookup(
        materialize(_build_market_history(history)), ["fuelcode", "price_day"]
    )
    updates_with_next = paired.filter(isnotnull("next"))
    return market_lookup.join_to(station_lookup.join_to(updates_with_next)).select(
        "update_id",
        *STATION_FUEL_KEY,
        "price_day",
        col("next.priceupdateddate").cast("date").alias("next_day"),
        (F.round(col("next.price") - col("price"), 6) >= RISE_THRESHOLD_CENTS).alias(
            "rose"
        ),
        _feature_array().alias("signals"),
    )


def _build_station_history(daily: DataFrame) -> DataFrame:
    """Compute lagged features per station, fuel and day, plus a same-day ``jumped`` flag."""
    window = Window.partitionBy(*STATION_FUEL_KEY).orderBy("day_number")
    prior_window = window.rangeBetween(Window.unboundedPreceding, -1)
    cycle_window = window.rangeBetween(-CYCLE_DAYS, -1)
    day, price = col("day_number"), col("price")
    elapsed_days = day - F.min(day).over(prior_window)
    return (
        daily.withColumn("day_number", unix_date("price_day"))
        .withColumn("last_price", lag(price).over(window))
        .withColumn(
            "jumped", F.round(price - col("last_price"), 6) >= RISE_THRESHOLD_CENTS
        )
        .select(
            *STATION_FUEL_KEY,
            "price_day",
            "last_price",
            "jumped",
            avg(price).over(cycle_window).alias("cycle_mean"),
            F.max(price).over(cycle_window).alias("cycle_high"),
            (day - F.max(when(col("jumped"), day)).over(prior_window)).alias(
                "days_since_jump"
            ),
            (F.sum("updates").over(prior_window) / elapsed_days).alias("daily_updates"),
        )
    )


def _build_market_history(station_history: DataFrame) -> DataFrame:
    """Compute market-wide features per fuel and day, using only earlier days."""
    window = Window.partitionBy("fuelcode").orderBy("day_number")

    def jump_rate(lookback_days: int) -> Column:
        frame = window.rangeBetween(-lookback_days, -1)
        return F.sum("jumps").over(frame) / (F.sum("stations").over(frame) + 1)

    return (
        station_history.groupBy("fuelcode", "price_day")
        .agg(
            count("*").alias("stations"),
            count_if("jumped").alias("jumps"),
            avg(col("last_price") - col("cycle_mean")).alias("slump"),
        )
        .withColumn("day_number", unix_date("price_day"))
        .select(
            "fuelcode",
            "price_day",
            jump_rate(2).alias("market_jumps_now"),
            jump_rate(2 * CYCLE_DAYS).alias("market_jumps_usually"),
            lag("slump").over(window).alias("market_slump"),
        )
    )


def _feature_array() -> Column:
    price = col("price")
    change = F.round(price - col("last_price"), 6)
    cycle_age = when(change >= RISE_THRESHOLD_CENTS, 0).otherwise(
        col("days_since_jump")
    )
    is_rise_due = cycle_age.between(21, 2 * CYCLE_DAYS)
    drop_from_high = col("cycle_high") - price

    def tanh_scale(cents: Column) -> Column:
        return tanh(cents / RISE_THRESHOLD_CENTS)

    features = [
        change <= -2 * RISE_THRESHOLD_CENTS,
        price - col("cycle_mean") <= -3 * RISE_THRESHOLD_CENTS,
        tanh_scale(price - col("cycle_mean")),
        drop_from_high.between(1.5 * RISE_THRESHOLD_CENTS, 4 * RISE_THRESHOLD_CENTS),
        cycle_age.isNull(),
        *[cycle_age >= days for days in (14, 21, 25, 28, CYCLE_DAYS + 5)],
        log("daily_updates"),
        when(is_rise_due, col("market_jumps_now")),
        col("market_jumps_now"),
        sqrt("market_jumps_usually"),
        tanh_scale(col("market_slump")),
    ]
    return array(*[coalesce(feature.cast("double"), lit(0.0)) for feature in features])


def predict_price_rise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict price jumps so that motorists can fill up beforehand.

    Returns one row per update from May 2025 onwards that has a next update, with the probability
    that the next price is at least ten cents higher and the actual outcome (``rose``). The area
    under the ROC curve is written to ``model_scores``.
    """
    predictions = materialize(
        predict_rises(valid_updates(read_updates(spark, data_dir)))
    )
    auc = None
    if all(_count_labels(predictions)):
        labelled = predictions.withColumn("label", col("rose").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="rise_chance").evaluate(
            labelled
        )
    store = Store(spark, output_dir)
    report_scores(
        store, "price rise", "area under ROC curve", predictions, lit(auc), lit(0.5)
    )
    return predictions
