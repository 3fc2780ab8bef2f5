"""Streams for current station prices and price jump alerts.

The stored table is the only state. A redelivered or stale update never supersedes the stored row,
so these streams need no separate deduplication state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.ordered import latest_per_key, with_preceding_max
from forecourt.operators.rows import union_by_name
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    UPDATE_COLUMNS,
    UPDATE_ORDER,
    current_prices,
    read_updates,
    valid_updates,
)
from forecourt.schemas import PRICE_UPDATE_SCHEMA
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store, Table
from forecourt.streaming.feeds import backfill
from forecourt.streaming.sinks import TableWrites, build_store_writer

JUMP_THRESHOLD_CENTS = 15

_keep_latest = partial(latest_per_key, keys=STATION_FUEL_KEY, order=UPDATE_ORDER)
_UPDATE_SCHEMA = {name: PRICE_UPDATE_SCHEMA[name] for name in UPDATE_COLUMNS}

CURRENT_PRICES = Table(
    "current_prices",
    {
        "address": "string",
        "fuelcode": "string",
        "update_id": "bigint",
        "servicestationname": "string",
        "brand": "string",
        "priceupdateddate": "timestamp_ntz",
        "price": "double",
    },
    merge=_keep_latest,
)
ALERT_PRICE_STATE = Table("watched_prices", _UPDATE_SCHEMA, merge=_keep_latest)
JUMP_ALERTS = Table("jump_alerts", {**_UPDATE_SCHEMA, "previous_price": "double"})


def current_prices_writer(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts the latest update for each station and fuel."""

    def process_batch(batch_df: DataFrame) -> TableWrites:
        return {CURRENT_PRICES: current_prices(batch_df, "servicestationname", "brand")}

    return build_store_writer(updates, store, "current_prices", process_batch)


def detect_price_jumps(
    batch_df: DataFrame, state_df: DataFrame, cents: float = JUMP_THRESHOLD_CENTS
) -> DataFrame:
    """Return the updates that supersede the current price and change it by at least ``cents``.

    Updates are evaluated in publication order. Each is compared with the latest record by event
    time among ``state_df`` and all preceding updates. This is a running maximum, which can be
    parallelized across tasks, unlike a per-station state machine.
    """
    update_struct = struct(*UPDATE_ORDER, "price")
    # State rows have a null published_at after the union, so they sort before all new updates.
    combined_df = union_by_name([valid_updates(batch_df, "published_at"), state_df])
    arrival_order = ["published_at", "update_id"]
    return (
        with_preceding_max(
            combined_df, STATION_FUEL_KEY, arrival_order, update_struct, "current"
        )
        .filter(update_struct > col("current"))
        .select(*UPDATE_COLUMNS, col("current.price").alias("previous_price"))
        .filter(F.round(F.abs(col("price") - col("previous_price")), 6) >= cents)
    )


def jump_alerts_writer(
    updates: DataFrame, store: Store, cents: float = JUMP_THRESHOLD_CENTS
) -> DataStreamWriter:
    """Build a writer that appends price jump alerts, committed atomically with the price state."""

    def process_batch(batch_df: DataFrame) -> TableWrites:
        latest_df = materialize(current_prices(batch_df))
        state_df = store.read(ALERT_PRICE_STATE).join(
            latest_df, list(STATION_FUEL_KEY), "semi"
        )
        return {
            JUMP_ALERTS: detect_price_jumps(batch_df, state_df, cents),
            ALERT_PRICE_STATE: latest_df,
        }

    projected_df = updates.select(*UPDATE_COLUMNS, "published_at")
    return build_store_writer(projected_df, store, "jump_alerts", process_batch)


def stream_current_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each station's current prices.

    Returns ``current_prices``: the latest valid update by event time for each station and fuel,
    regardless of arrival order.
    """
    store = backfill(read_updates(spark, data_dir), current_prices_writer, output_dir)
    return store.read(CURRENT_PRICES)


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate alerts for large price increases and decreases.

    Returns ``jump_alerts``: each update that became current and changed the price by 15 cents or
    more. Stale and redelivered updates do not trigger alerts, and alerts are never retracted.
    """
    store = backfill(read_updates(spark, data_dir), jump_alerts_writer, output_dir)
    return store.read(JUMP_ALERTS)
