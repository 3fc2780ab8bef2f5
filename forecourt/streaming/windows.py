"""Weekly, hourly and session window aggregations over the live feed.

Windows are never finalized: a late update is merged into the stored aggregate it belongs to.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    flatten,
    lit,
    size,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.times import hour_start, period_number
from forecourt.plans.feed import UPDATE_COLUMNS, read_updates
from forecourt.schemas import PRICE_UPDATE_SCHEMA
from forecourt.sources.store import Store, Table
from forecourt.streaming.feeds import backfill, build_valid_updates_writer
from forecourt.streaming.sinks import TableWrites

LATENESS_THRESHOLD = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)


def _merge_weekly_aggregates(weeks: DataFrame) -> DataFrame:
    total_updates = F.sum("update_count")
    return weeks.groupBy("window_start", "brand", "fuelcode").agg(
        total_updates.alias("update_count"),
        (F.sum(col("avg_price") * col("update_count")) / total_updates).alias(
            "avg_price"
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("on_time_count", "late_count", "price_sum")
    ]
    return hours.groupBy("fuelcode", "hour_start").agg(*sum_exprs)


def _merge_session_spans(spans: DataFrame, group_key: str) -> DataFrame:
    return spans.groupBy("address", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("update_count").alias("update_count"),
        array_distinct(flatten(collect_set("fuelcodes"))).alias("fuelcodes"),
    )


def join_sessions(spans: DataFrame) -> DataFrame:
    """Merge each address's activity spans that overlap or are at most ``SESSION_GAP`` apart."""
    address_window = Window.partitionBy("address").orderBy("session_start")
    previous_end = F.max("session_end").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = spans.withColumn(
        "opens", col("session_start") - previous_end > SESSION_GAP
    ).withColumn("session_no", count_if("opens").over(address_window))
    return _merge_session_spans(numbered_df, "session_no")


def sessionize_updates(valid_df: DataFrame) -> DataFrame:
    """Group deduplicated updates into sessions per address.

    Updates in the same ``SESSION_GAP``-wide time bucket always share a session. Pre-aggregating by
    bucket limits the window function to 48 rows per address and day, regardless of update rate.
    """
    event_time = col("priceupdateddate")
    spans_df = valid_df.select(
        "address",
        period_number(event_time, int(SESSION_GAP.total_seconds())).alias("slot"),
        event_time.alias("session_start"),
        event_time.alias("session_end"),
        lit(1).alias("update_count"),
        array("fuelcode").alias("fuelcodes"),
    )
    return join_sessions(_merge_session_spans(spans_df, "slot"))


WEEKLY_BRAND_PRICES = Table(
    "weekly_brand_prices",
    {
        "window_start": "date",
        "brand": "string",
        "fuelcode": "string",
        "update_count": "bigint",
        "avg_price": "double",
        "min_price": "double",
        "max_price": "double",
    },
    merge=_merge_weekly_aggregates,
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        "fuelcode": "string",
        "hour_start": "timestamp_ntz",
        "on_time_count": "bigint",
        "late_count": "bigint",
        "price_sum": "double",
    },
    merge=_merge_hourly_totals,
)
LATE_UPDATES = Table(
    "late_updates",
    {name: PRICE_UPDATE_SCHEMA[name] for name in (*UPDATE_COLUMNS, "published_at")},
)
UPDATE_SESSIONS = Table(
    "update_sessions",
    {
        "address": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "update_count": "bigint",
        "fuelcodes": "array<string>",
    },
    merge=join_sessions,
)


def weekly_prices_writer(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that aggregates prices over seven-day windows starting at each midnight."""

    def process_batch(batch_df: DataFrame) -> TableWrites:
        daily_df = batch_df.select(
            col("priceupdateddate").cast("date").alias("window_start"),
            "brand",
            "fuelcode",
            lit(1).alias("update_count"),
            *[
                col("price").alias(name)
                for name in ("avg_price", "min_price", "max_price")
            ],
        )
        event_date = col("window_start")
        window_starts = explode(
            array(*[date_sub(event_date, offset) for offset in range(7)])
        )
        weekly_df = _merge_weekly_aggregates(daily_df).withColumn(
            "window_start", window_starts
        )
        return {WEEKLY_BRAND_PRICES: _merge_weekly_aggregates(weekly_df)}

    return build_valid_updates_writer(
        updates, store, "weekly_prices", process_batch, "brand"
    )


def hourly_prices_writer(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that maintains hourly totals and appends late updates to a separate table.

    Lateness is publication time minus event time, so it does not depend on batch boundaries.
    """
    is_late = col("published_at") - col("priceupdateddate") > LATENESS_THRESHOLD

    def process_batch(batch_df: DataFrame) -> TableWrites:
        increments_df = batch_df.select(
            "fuelcode",
            hour_start(col("priceupdateddate")).alias("hour_start"),
            (~is_late).cast("int").alias("on_time_count"),
            is_late.cast("int").alias("late_count"),
            when(~is_late, col("price")).alias("price_sum"),
        )
        return {
            HOURLY_TOTALS: _merge_hourly_totals(increments_df),
            LATE_UPDATES: batch_df.filter(is_late),
        }

    return build_valid_updates_writer(
        updates, store, "hourly_prices", process_batch, "published_at"
    )


def read_hourly_prices(store: Store) -> DataFrame:
    """Read the hourly totals and compute the average price of on-time updates."""
    avg_price = try_divide("price_sum", "on_time_count")
    return (
        store.read(HOURLY_TOTALS).withColumn("avg_price", avg_price).drop("price_sum")
    )


def sessions_writer(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts sessions, merging with stored ones within ``SESSION_GAP``."""

    def process_batch(batch_df: DataFrame) -> TableWrites:
        return {UPDATE_SESSIONS: sessionize_updates(batch_df)}

    return build_valid_updates_writer(updates, store, "sessions", process_batch)


def read_sessions(store: Store) -> DataFrame:
    """Read the stored sessions and count the distinct fuel codes in each."""
    sessions_df = store.read(UPDATE_SESSIONS)
    return sessions_df.withColumn("fuel_count", size("fuelcodes")).drop("fuelcodes")


def stream_weekly_brand_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain price statistics per brand over seven-day sliding windows.

    Returns ``weekly_brand_prices``: one row per brand, fuel and window, with a window starting at
    each midnight. A late update is merged into all seven of its windows.
    """
    store = backfill(read_updates(spark, data_dir), weekly_prices_writer, output_dir)
    return store.read(WEEKLY_BRAND_PRICES)


def stream_hourly_prices_with_late(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly average prices with 24 hours of allowed lateness.

    Returns one row per fuel and hour. An update published more than 24 hours after its event time
    is counted as late, excluded from the average and stored in ``late_updates``.
    """
    store = backfill(read_updates(spark, data_dir), hourly_prices_writer, output_dir)
    return read_hourly_prices(store)


def stream_update_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize updates to show whether stations report in bursts or continuously.

    Returns one row per session: consecutive updates from one address with no gap longer than 30
    minutes. A late update may merge two sessions.
    """
    return read_sessions(
        backfill(read_updates(spark, data_dir), sessions_writer, output_dir)
    )
