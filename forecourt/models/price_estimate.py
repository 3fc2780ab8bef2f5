"""Estimate a station's price for a fuel on days with no report.

A price is modelled as the fuel's daily market level plus the station's margin over it. The level is
interpolated between the nearest days with data. The margin is regressed on the station's mean
margin and its margins on the previous and next reporting days. Training is leave-one-out: each
observed day is predicted from the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    desc,
    exp,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.models.linear import to_training_data, linear_score
from forecourt.models.scores import mean_absolute_error, report_scores
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import create_empty_df, union_by_name
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    aggregate_daily_prices,
    read_updates,
    valid_updates,
)
from forecourt.schemas import MAX_PRICE, MIN_PRICE
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store

# Updates on every fifth day of the month are held out as the test set.
HOLD_OUT_EVERY = 5

# A margin further than this from the station's mean margin is probably a data entry error.
MAX_RESIDUAL_CENTS = 12.0

# Each neighbouring margin yields two features: one decays over days, the other over weeks.
DECAY_DAYS = (3.0, 20.0)

_FUEL_DAY_KEYS = ("fuelcode", "price_day")
_ESTIMATE_SCHEMA = {
    "update_id": "bigint",
    "fuelcode": "string",
    "price": "double",
    "baseline_price": "double",
    "predicted_price": "double",
}


def is_held_out_day() -> Column:
    """Return whether an update falls on a day held out from training."""
    return dayofmonth("priceupdateddate") % HOLD_OUT_EVERY == 0


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model with its daily training prices, market levels and station margins."""

    daily: DataFrame
    levels: DataFrame
    margins: DataFrame
    regression: LinearRegressionModel
    mean_price: float
    max_surprise: float

    @property
    def typical_error(self) -> float:
        """The mean absolute error, in cents, of predicting each training day from the others."""
        return self.regression.summary.meanAbsoluteError

    def estimate(self, targets: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Rows must be unique by address, fuel code and ``price_day``.

        Unknown stations fall back to the market level, and unknown fuels to the overall mean price.
        """
        targets = materialize(targets)
        combined = union_by_name([self.margins, targets])
        df = _with_features(combined, self.max_surprise).filter(isnull("margin"))
        df = df.select(*targets.columns, linear_score(self.regression).alias("margin"))
        df = _interpolate_levels(self.levels, targets).join_to(df)
        price = coalesce("level", lit(self.mean_price)) + col("margin")
        estimate = greatest(lit(MIN_PRICE), least(lit(MAX_PRICE), price))
        return df.select(*targets.columns, estimate.alias("estimate"))


def fit_price_model(
    train_df: DataFrame, max_residual: float = MAX_RESIDUAL_CENTS
) -> PriceModel | None:
    """Fit a price model on valid, deduplicated updates. Return None if there are none.

    Daily margins are clipped to within ``max_residual`` cents of the station's mean, in both labels
    and features, so that data entry errors do not distort the fit. Pass infinity to disable this.
    """
    daily = materialize(aggregate_daily_prices(train_df))
    (mean_price,) = daily.agg(_weighted_mean_price()).first()
    if mean_price is None:
        return None
    levels = materialize(
        daily.groupBy(*_FUEL_DAY_KEYS).agg(avg("price").alias("level"))
    )
    margin = (col("price") - col("level")).alias("margin")
    margins = (
        Lookup(levels, _FUEL_DAY_KEYS)
        .join_to(daily)
        .select(*STATION_FUEL_KEY, "price_day", margin)
    )
    label = (col("usual") + _clipped_residual(col("margin"), max_residual)).alias(
        "label"
    )
    examples = materialize(
        _with_features(margins, max_residual).select("signals", label)
    )
    regression = LinearRegression(solver="normal", regParam=0.01).fit(
        to_training_data(examples)
    )
    return PriceModel(daily, levels, margins, regression, mean_price, max_residual)


def _weighted_mean_price() -> Column:
    """Return the mean price over ``aggregate_daily_prices`` rows, weighted by update count."""
    return F.sum(col("price") * col("updates")) / F.sum("updates")


def _interpolate_levels(levels: DataFrame, targets: DataFrame) -> Lookup:
    target_days = targets.select(*_FUEL_DAY_KEYS).distinct()
    df = _with_nearest_known(
        union_by_name([levels, target_days]), ["fuelcode"], "level"
    )
    before = col("before.value")
    after = col("after.value")
    fraction = try_divide(_days_to("before"), _days_to("before") + _days_to("after"))
    level = coalesce(before + (after - before) * fraction, before, after)
    interpolated = df.filter(isnull("level")).select(
        *_FUEL_DAY_KEYS, level.alias("level")
    )
    return Lookup(materialize(interpolated), _FUEL_DAY_KEYS)


def _with_features(margins: DataFrame, limit: float) -> DataFrame:
    """Add leave-one-out margin features. Expects one row per station, fuel and day."""
    window = Window.partitionBy(*STATION_FUEL_KEY)
    margin = col("margin")
    other_sum = F.sum(margin).over(window) - coalesce(margin, lit(0.0))
    other_count = count(margin).over(window) - margin.isNotNull().cast("int")
    df = margins.withColumn(
        "usual", coalesce(try_divide(other_sum, other_count), lit(0.0))
    )
    decayed_residuals = [
        zeroifnull(
            _clipped_residual(col(f"{side}.value"), limit)
            * exp(-_days_to(side) / decay)
        )
        for side in ("before", "after")
        for decay in DECAY_DAYS
    ]
    df = _with_nearest_known(df, STATION_FUEL_KEY, "margin")
    return df.withColumn("signals", array("usual", *decayed_residuals))


def _with_nearest_known(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-null values in other rows, same day included."""
    known = when(
        isnotnull(value_col), struct("price_day", col(value_col).alias("value"))
    )
    for side, sort_order in (("before", asc), ("after", desc)):
        window = Window.partitionBy(*keys).orderBy(
            sort_order("price_day"), isnull(value_col)
        )
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumn(side, last(known, ignorenulls=True).over(window))
    return df


def _days_to(side: str) -> Column:
    return F.abs(datediff("price_day", f"{side}.price_day"))


def _clipped_residual(margin: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(lit(limit), margin - col("usual")))


def estimate_held_out(valid_df: DataFrame) -> DataFrame:
    """Fit on the training days and predict held-out prices, with each fuel's mean as a baseline."""
    model = fit_price_model(valid_df.filter(~is_held_out_day()))
    if model is None:
        return create_empty_df(valid_df.sparkSession, _ESTIMATE_SCHEMA)
    test_df = valid_df.filter(is_held_out_day())
    test_df = materialize(
        test_df.withColumn("price_day", col("priceupdateddate").cast("date"))
    )
    means = materialize(
        model.daily.groupBy("fuelcode").agg(_weighted_mean_price().alias("mean"))
    )
    join_keys = [*STATION_FUEL_KEY, "price_day"]
    estimates = materialize(model.estimate(test_df.select(*join_keys).distinct()))
    joined = Lookup(estimates, join_keys).join_to(test_df)
    joined = Lookup(means, ["fuelcode"]).join_to(joined)
    return joined.select(
        "update_id",
        "fuelcode",
        "price",
        coalesce("mean", lit(model.mean_price)).alias("baseline_price"),
        col("estimate").alias("predicted_price"),
    )


def learn_price_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the price imputation model and evaluate it against each fuel's mean price.

    Every fifth day of the month is held out. Returns one row per held-out update, with the
    predicted and baseline prices. The errors of both are written to ``model_scores``.
    """
    estimates = materialize(
        estimate_held_out(valid_updates(read_updates(spark, data_dir)))
    )
    report_scores(
        Store(spark, output_dir),
        "price estimate",
        "mean absolute error",
        estimates,
        mean_absolute_error("predicted_price", "price"),
        mean_absolute_error("baseline_price", "price"),
    )
    return estimates
