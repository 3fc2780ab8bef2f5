"""Market price trends per fuel. Window functions here run over one row per calendar day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    first,
    isnotnull,
    lag,
    lit,
    unix_date,
    when,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import require_fields
from forecourt.plans.cleaning import read_clean_reports
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    aggregate_daily_prices,
    read_updates,
    valid_updates,
)
from forecourt.plans.sales import (
    SALES_KEY,
    read_sales_members,
    require_unique_members,
    with_fuel_date,
)
from forecourt.session import session_settings
from forecourt.sources.scratch import materialize

WEEK_DAYS = 7
TURNING_POINT_WINDOW_DAYS = 10
PRICE_LEVEL_ITERATIONS = 10


def weekly_prices(clean_df: DataFrame) -> DataFrame:
    """Compute each fuel's daily mean price and the seven-day rolling mean of its reports.

    Reports with an imputed date are excluded because they cluster on the first of the month.
    """
    week_window = _build_fuel_day_window().rangeBetween(1 - WEEK_DAYS, 0)
    week_count = F.sum("day_count").over(week_window)
    return (
        require_fields(clean_df, ["fuelcode", "stated_at"])
        .groupBy("fuelcode", "price_day")
        .agg(count("*").alias("day_count"), F.sum("price").alias("price_sum"))
        .select(
            "fuelcode",
            "price_day",
            "day_count",
            (col("price_sum") / col("day_count")).alias("day_price"),
            week_count.alias("week_count"),
            (F.sum("price_sum").over(week_window) / week_count).alias("week_price"),
        )
    )


def find_turning_points(
    weekly_df: DataFrame, window_days: int = TURNING_POINT_WINDOW_DAYS
) -> DataFrame:
    """Find local peaks and troughs in the weekly price, within ``window_days`` on either side.

    Ties go to the earliest day. ``cycle_days`` is the number of days since the previous turning
    point of the same kind.
    """
    level = col("level")
    preceding = _build_fuel_day_window().rangeBetween(-window_days, -1)
    following = _build_fuel_day_window().rangeBetween(1, window_days)
    is_peak = (level > F.max(level).over(preceding)) & (
        level >= F.max(level).over(following)
    )
    is_trough = (level < F.min(level).over(preceding)) & (
        level <= F.min(level).over(following)
    )
    cycle_window = Window.partitionBy("fuelcode", "turn_kind").orderBy("price_day")
    return (
        weekly_df.withColumn("level", F.round("week_price", 6))
        .withColumn("turn_kind", when(is_peak, "peak").when(is_trough, "trough"))
        .filter(isnotnull("turn_kind"))
        .withColumn(
            "cycle_days", datediff("price_day", lag("price_day").over(cycle_window))
        )
        .select("fuelcode", "price_day", "turn_kind", "week_price", "cycle_days")
    )


def _build_fuel_day_window():
    return Window.partitionBy("fuelcode").orderBy(unix_date("price_day"))


def compute_weighted_price_index(
    clean_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Compute a monthly sales-weighted price index across fuels (first month = 100)."""
    sales = col("sales").cast("double")
    monthly_df = (
        with_fuel_date(clean_df)
        .groupBy(*SALES_KEY)
        .agg(avg("price").alias("avg_price"))
        .join(members_df.filter(sales > 0), list(SALES_KEY))
        .groupBy("fuel_date")
        .agg(
            count("*").cast("int").alias("fuel_count"),
            F.sum("sales").cast("double").alias("total_sales"),
            (F.sum(col("avg_price") * sales) / F.sum(sales)).alias("weighted_price"),
        )
    )
    base_price = first("weighted_price").over(Window.orderBy("fuel_date"))
    return monthly_df.withColumn(
        "price_index", 100 * col("weighted_price") / base_price
    )


def estimate_like_for_like_levels(
    daily_df: DataFrame, iterations: int = PRICE_LEVEL_ITERATIONS
) -> DataFrame:
    """Estimate each fuel's daily price level, controlling for station fixed effects.

    ``daily_df`` is the output of ``aggregate_daily_prices``. Daily levels and station offsets are
    fitted alternately. The input is partitioned by station once, so each iteration shuffles only
    per-day partial sums.
    """
    fuel_day_key = ["fuelcode", "price_day"]
    price = col("price")
    station_offset = avg(price - col("price_level")).over(
        Window.partitionBy(*STATION_FUEL_KEY)
    )

    def compute_daily_levels(df: DataFrame) -> DataFrame:
        levels_df = df.groupBy(*fuel_day_key).agg(
            count("*").alias("station_count"),
            avg(price).alias("plain_price"),
            avg(price - col("offset")).alias("price_level"),
        )
        return materialize(levels_df)

    partitioned_df = daily_df.repartition(*STATION_FUEL_KEY).sortWithinPartitions(
        *STATION_FUEL_KEY
    )
    # Each iteration scans every cached partition, so let AQE fit the partition count to the data.
    cache_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(daily_df.sparkSession, cache_conf):
        partitioned_df.persist()
    try:
        levels = Lookup(
            compute_daily_levels(partitioned_df.withColumn("offset", lit(0.0))),
            fuel_day_key,
        )
        for _ in range(iterations - 1):
            offsets_df = levels.join_to(partitioned_df, "inner").withColumn(
                "offset", station_offset
            )
            levels = Lookup(
                compute_daily_levels(offsets_df), fuel_day_key, levels.byte_count
            )
        return levels.rows
    finally:
        partitioned_df.unpersist()


def rolling_weekly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's seven-day rolling mean price to smooth out day-of-week seasonality.

    Returns one row per fuel and day that has dated reports, with the daily mean and the mean of all
    reports in the seven days ending on that day.
    """
    return weekly_prices(
        read_clean_reports(
            spark, data_dir, "fuelcode", "price_day", "stated_at", "price"
        )
    )


def price_cycle_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the turning points of the price cycle to show when each fuel is cheapest.

    Returns one row per ``peak`` or ``trough`` of the weekly price within ten days on either side,
    with the number of days since the previous turning point of the same kind.
    """
    return find_turning_points(rolling_weekly_price(spark, data_dir))


def sales_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single retail price index across all fuels.

    Returns one row per month, with each fuel weighted by its sales and the first month set to 100.
    Fuels without a sales figure are excluded.
    """
    members_df = require_unique_members(read_sales_members(spark, data_dir))
    clean_df = read_clean_reports(spark, data_dir, "fuelcode", "price_day", "price")
    return compute_weighted_price_index(clean_df, members_df)


def like_for_like_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily prices so that a change in station mix is not mistaken for a price change.

    Returns one row per fuel and day, with the unadjusted mean across reporting stations and the
    price level after removing each station's mean offset.
    """
    return estimate_like_for_like_levels(
        aggregate_daily_prices(valid_updates(read_updates(spark, data_dir)))
    )
