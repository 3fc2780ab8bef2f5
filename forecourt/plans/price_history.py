"""Derive per-station price history from the live feed.

A malfunctioning feed can heavily skew the data toward one address. Steps that need individual
updates in order use ``operators.ordered``; the others pre-aggregate to one row per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from forecourt.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    month_start,
    seconds_between,
)
from forecourt.operators.ordered import (
    latest_per_key,
    with_preceding_max,
    with_next,
    with_previous,
)
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    UPDATE_COLUMNS,
    UPDATE_ORDER,
    read_updates,
    filter_valid_updates,
    valid_updates,
)

MAX_PRICE_AGE_DAYS = 30
MAX_GAP_DAYS = 14
REGULAR_PETROL = "U91"
PREMIUM_PETROL = "P98"


def detect_price_changes(valid_df: DataFrame) -> DataFrame:
    """Return the updates that change the price, with the previous price and timestamp."""
    return (
        with_previous(
            valid_df, STATION_FUEL_KEY, UPDATE_ORDER, ["price", "priceupdateddate"]
        )
        .filter(col("price") != col("previous.price"))
        .select(
            *valid_df.columns,
            col("previous.price").alias("previous_price"),
            col("previous.priceupdateddate").alias("previous_time"),
            (col("price") - col("previous.price")).alias("price_change"),
        )
    )


def compute_closing_prices(
    updates: DataFrame, max_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Compute daily closing prices per station and fuel, forward-filled up to ``max_age_days``."""
    dated_updates = filter_valid_updates(updates).select(
        *UPDATE_COLUMNS, col("priceupdateddate").cast("date").alias("day")
    )
    next_day = lead("day").over(Window.partitionBy(*STATION_FUEL_KEY).orderBy("day"))
    feed_end = dated_updates.select(F.max("day")).scalar()
    fill_days = least(
        datediff("next_day", "day") - 1, datediff(feed_end, "day"), lit(max_age_days)
    )
    return (
        latest_per_key(dated_updates, [*STATION_FUEL_KEY, "day"], UPDATE_ORDER)
        .withColumn("next_day", next_day)
        .withColumn("days_held", fill_days)
        .withColumn("age_days", explode(sequence(lit(0), "days_held")))
        .withColumn("price_day", date_add("day", "age_days"))
        .select(*STATION_FUEL_KEY, "price_day", "price", "age_days")
    )


def compute_time_weighted_prices(valid_df: DataFrame) -> DataFrame:
    """Compute monthly mean prices, weighting each price by how long it was in effect."""
    valid_from = col("priceupdateddate")
    valid_to = col("next.priceupdateddate")
    month_count = months_between(month_start(valid_to), month_start(valid_from)).cast(
        "int"
    )
    period_start = col("fuel_date").cast("timestamp_ntz")
    period_end = add_months("fuel_date", 1).cast("timestamp_ntz")
    overlap_seconds = seconds_between(
        greatest(valid_from, period_start), least(valid_to, period_end)
    )
    return (
        with_next(valid_df, STATION_FUEL_KEY, UPDATE_ORDER, ["priceupdateddate"])
        .filter(valid_to > valid_from)
        .withColumn("months_on", explode(sequence(lit(0), month_count)))
        .withColumn("fuel_date", add_months(month_start(valid_from), "months_on"))
        .withColumn("held", overlap_seconds)
        .groupBy(*STATION_FUEL_KEY, "fuel_date")
        .agg(
            (F.sum("held") / SECONDS_PER_HOUR).alias("held_hours"),
            expr("try_divide(sum(price * held), sum(held))").alias("weighted_price"),
        )
        .filter(col("held_hours") > 0)
    )


def compute_spread_as_of(
    valid_df: DataFrame,
    premium_code: str = PREMIUM_PETROL,
    regular_code: str = REGULAR_PETROL,
) -> DataFrame:
    """Compute each premium update's spread over the station's regular price as of that time.

    Both fuels are sorted into one sequence, regular first on timestamp ties, to avoid a self-join.
    """
    fuel_updates = valid_df.filter(col("fuelcode").isin(premium_code, regular_code))
    fuel_updates = fuel_updates.withColumn(
        "is_premium", col("fuelcode") == premium_code
    )
    regular_update = when(~col("is_premium"), struct(*UPDATE_ORDER, "price"))
    order_by = ["priceupdateddate", "is_premium", "update_id"]
    return (
        with_preceding_max(
            fuel_updates, ["address"], order_by, regular_update, "regular"
        )
        .filter("is_premium")
        .select(
            "update_id",
            "address",
            "priceupdateddate",
            "price",
            col("regular.price").alias("regular_price"),
            col("regular.priceupdateddate").alias("regular_time"),
            (col("price") - col("regular.price")).alias("spread"),
        )
    )


def find_reporting_gaps(
    updates: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Find gaps in each station's updates longer than ``max_gap_days``, which must be at least 1.

    A gap still open at the end of the feed has a null ``gap_end`` and is measured up to the feed's
    latest valid update.
    """
    valid_df = filter_valid_updates(updates)
    update_time = col("priceupdateddate")
    effective_end = coalesce("gap_end", valid_df.select(F.max(update_time)).scalar())
    next_update_time = lead("first_time").over(
        Window.partitionBy("address").orderBy("first_time")
    )
    return (
        valid_df.groupBy("address", update_time.cast("date"))
        .agg(
            F.min(update_time).alias("first_time"),
            F.max(update_time).alias("gap_start"),
        )
        .select("address", "gap_start", next_update_time.alias("gap_end"))
        .withColumn(
            "gap_days",
            seconds_between(col("gap_start"), effective_end) / SECONDS_PER_DAY,
        )
        .filter(col("gap_days") > max_gap_days)
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes, excluding updates that repeat the previous price.

    Returns one row per update whose price differs from the previous one for that station and fuel,
    with the previous price and timestamp.
    """
    return detect_price_changes(valid_updates(read_updates(spark, data_dir)))


def daily_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the feed to daily closing prices for time-series models.

    Returns one row per station, fuel and day up to the end of the feed. Prices are forward-filled
    for at most 30 days; ``age_days`` is the number of days since the last update.
    """
    return compute_closing_prices(read_updates(spark, data_dir))


def time_weighted_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean price, i.e. the expected price at a random point in time.

    Returns one row per station, fuel and month. Each price is in effect until the next update, so
    the final update has zero weight.
    """
    return compute_time_weighted_prices(valid_updates(read_updates(spark, data_dir)))


def premium_spread_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the price spread between premium and regular petrol.

    Returns one row per P98 update, with the station's latest U91 price at or before it, regardless
    of age. The ``spread`` is null if there is no such price.
    """
    return compute_spread_as_of(valid_updates(read_updates(spark, data_dir)))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that stopped reporting prices and need follow-up.

    Returns one row per gap longer than 14 days. A gap still open at the end of the feed has a null
    ``gap_end``.
    """
    return find_reporting_gaps(read_updates(spark, data_dir))
