"""Anomaly detection for stations' live feeds.

Each station gets a set of health metrics, where higher is always worse. Baselines are estimated
across all stations, using medians and quantiles so that faulty stations do not skew them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from forecourt.functions.times import SECONDS_PER_DAY, seconds_between
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import add_surrogate_key
from forecourt.operators.rows import count_duplicates, require_fields
from forecourt.plans.feed import read_updates, filter_valid_updates
from forecourt.schemas import MAX_PRICE, MIN_PRICE, REPORT_COLUMNS
from forecourt.sources.scratch import materialize

# Maps each metric to a floor on its standard deviation, for when nearly all stations are alike.
HEALTH_METRICS = {
    "updates_per_day": 0.5,
    "silent_days": 7.0,
    "redelivered_share": 0.01,
    "late_share": 0.01,
    "wrong_clock_share": 0.01,
    "incomplete_share": 0.01,
    "impossible_price_share": 0.01,
    "off_market_share": 0.01,
}

# A station is flagged when its combined metrics are this many standard deviations above baseline.
ANOMALY_THRESHOLD = 6.0
OFF_MARKET_RATIO = 0.25

# Additive smoothing: ratios assume this many extra good updates, so small samples count for less.
_SMOOTHING_COUNT = 20

# The 84th percentile of a normal distribution lies one standard deviation above its median.
_BASELINE_QUANTILES = [0.5, 0.84]


def compute_health_metrics(updates: DataFrame) -> DataFrame:
    """Return one row per address with its distinct update count and its ``HEALTH_METRICS``."""
    price = col("price")
    published_at = col("published_at")
    price_day = col("priceupdateddate").cast("date").alias("price_day")
    by_fuel_and_day = filter_valid_updates(updates).groupBy("fuelcode", price_day)
    market_prices_df = materialize(
        by_fuel_and_day.agg(avg(price).alias("market_price"))
    )
    deliveries_df = require_fields(updates, ["address"]).select(
        "update_id",
        "address",
        "fuelcode",
        price_day,
        price,
        published_at,
        seconds_between(col("priceupdateddate"), published_at).alias("delay"),
        greatest(*[isnull(name) for name in REPORT_COLUMNS]).alias("incomplete"),
    )
    is_valid_price = price.between(MIN_PRICE, MAX_PRICE)
    is_off_market = F.abs(price / col("market_price") - 1) > OFF_MARKET_RATIO
    redelivery_ratio = (F.sum("copies") - count("*")) / (
        F.sum("copies") + _SMOOTHING_COUNT
    )

    def smoothed_ratio(condition: Column) -> Column:
        return count_if(condition) / (count("*") + _SMOOTHING_COUNT)

    def days_between(start: Column, end: Column) -> Column:
        return seconds_between(start, end) / SECONDS_PER_DAY

    # Use the last on-time update as the feed's end, since late updates keep arriving after it.
    feed_end = (
        deliveries_df.filter(F.abs("delay") <= SECONDS_PER_DAY)
        .select(F.max(published_at))
        .scalar()
    )
    return (
        Lookup(market_prices_df, ["fuelcode", "price_day"])
        .join_to(count_duplicates(deliveries_df))
        .groupBy("address")
        .agg(
            count("*").alias("update_count"),
            F.max(published_at).alias("last_sent"),
            (
                count("*")
                / (days_between(F.min(published_at), F.max(published_at)) + 1)
            ).alias("updates_per_day"),
            redelivery_ratio.alias("redelivered_share"),
            smoothed_ratio(col("delay") > SECONDS_PER_DAY).alias("late_share"),
            smoothed_ratio(col("delay") < 0).alias("wrong_clock_share"),
            smoothed_ratio(col("incomplete")).alias("incomplete_share"),
            smoothed_ratio(~is_valid_price).alias("impossible_price_share"),
            smoothed_ratio(is_valid_price & is_off_market).alias("off_market_share"),
        )
        .withColumn(
            "silent_days", greatest(days_between(col("last_sent"), feed_end), lit(0.0))
        )
        .select("address", "update_count", *HEALTH_METRICS)
    )


def rank_feeds(metrics_df: DataFrame) -> DataFrame:
    """Rank all stations, worst first, by how far their health metrics exceed the baseline."""
    metrics_df = materialize(metrics_df)
    quantiles = metrics_df.approxQuantile(
        list(HEALTH_METRICS), _BASELINE_QUANTILES, 1e-4
    )
    z_scores = {}
    for (name, min_stddev), baseline in zip(HEALTH_METRICS.items(), quantiles):
        median, upper_quantile = baseline or (0.0, 0.0)
        z_score = (col(name) - median) / max(upper_quantile - median, min_stddev)
        z_scores[name] = greatest(z_score, lit(0.0))
    anomaly_score = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    named_z_scores = [
        struct(z_score, lit(name).alias("name")) for name, z_score in z_scores.items()
    ]
    scored_df = metrics_df.select(
        "address",
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= ANOMALY_THRESHOLD).alias("is_suspect"),
        when(anomaly_score > 0, greatest(*named_z_scores)["name"]).alias(
            "main_symptom"
        ),
        "update_count",
        *HEALTH_METRICS,
    )
    return add_surrogate_key(
        scored_df, "fault_rank", order=[desc("anomaly_score"), "address"]
    )


def detect_faulty_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station feeds so that operators know which to investigate first.

    Returns one row per address, ranked by ``anomaly_score``, with its health metrics and the name
    of the most anomalous one.
    """
    return rank_feeds(compute_health_metrics(read_updates(spark, data_dir)))
