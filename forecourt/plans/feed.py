"""Validate live price feed updates and maintain the current price per station and fuel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, struct, when

from forecourt.operators.ordered import latest_per_key
from forecourt.operators.rows import drop_duplicate_rows, filter_range, require_fields
from forecourt.plans.cleaning import read_usable
from forecourt.schemas import MAX_PRICE, MIN_PRICE
from forecourt.sources.inputs import read_input
from forecourt.sources.store import Store, Table

STATION_FUEL_KEY = ("address", "fuelcode")

# A correction has the same timestamp as the original update and a higher update_id.
UPDATE_ORDER = ("priceupdateddate", "update_id")

UPDATE_COLUMNS = ("update_id", "address", "fuelcode", "priceupdateddate", "price")

PRICE_BOARD = Table(
    "price_board",
    {
        "address": "string",
        "fuelcode": "string",
        "price": "double",
        "price_time": "timestamp_ntz",
        "old_price": "double",
        "merge_action": "string",
    },
)


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw archived price updates from an input folder."""
    return read_input(spark, folder, "price_updates")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with an address, fuel code, timestamp and in-range price, including duplicates."""
    complete_updates = require_fields(updates, [*STATION_FUEL_KEY, "priceupdateddate"])
    return filter_range(complete_updates, "price", MIN_PRICE, MAX_PRICE)


def valid_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid updates, deduplicated.

    Redelivered updates are exact duplicates, so comparing a subset of columns is sufficient.
    """
    return drop_duplicate_rows(
        filter_valid_updates(updates).select(*UPDATE_COLUMNS, *extra_columns)
    )


def current_prices(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid update for each station and fuel."""
    valid_df = filter_valid_updates(updates).select(*UPDATE_COLUMNS, *extra_columns)
    return latest_per_key(valid_df, STATION_FUEL_KEY, UPDATE_ORDER)


def aggregate_daily_prices(valid_df: DataFrame) -> DataFrame:
    """Compute the mean ``price`` and ``updates`` count per station, fuel and ``price_day``."""
    day = col("priceupdateddate").cast("date").alias("price_day")
    return valid_df.groupBy(*STATION_FUEL_KEY, day).agg(
        avg("price").alias("price"), count("*").alias("updates")
    )


def build_board_from_reports(reports: DataFrame) -> DataFrame:
    """Build the price board from the latest timestamped report per station and fuel.

    Timestamp ties are resolved by taking the highest price.
    """
    dated_reports = require_fields(reports, [*STATION_FUEL_KEY, "stated_at"])
    prices = dated_reports.select(
        *STATION_FUEL_KEY, "price", col("stated_at").alias("price_time")
    )
    board = latest_per_key(prices, STATION_FUEL_KEY, ["price_time", "price"])
    return board.withColumns({"old_price": lit(None), "merge_action": lit("inserted")})


def merge_into_board(board: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert feed prices into the board; only strictly newer prices replace existing ones."""
    old, new = col("old"), col("new")
    existing_prices = board.select(
        *STATION_FUEL_KEY, struct("price", "price_time").alias("old")
    )
    incoming_prices = current_prices(updates).select(
        *STATION_FUEL_KEY,
        struct("price", col("priceupdateddate").alias("price_time")).alias("new")
    )
    is_newer = new["price_time"] > old["price_time"]
    action = when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    return (
        existing_prices.join(incoming_prices, list(STATION_FUEL_KEY), "full")
        .withColumns({"old_price": old["price"], "merge_action": action})
        .withColumn("winner", when(col("merge_action") == "kept", old).otherwise(new))
        .select(*STATION_FUEL_KEY, "winner.*", "old_price", "merge_action")
    )


def merge_current_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into the stored price board.

    The board is initialized from the monthly files on the first run. Returns one row per station
    and fuel, with its ``old_price`` and a ``merge_action`` of ``inserted``, ``updated`` or
    ``kept``.
    """
    store = Store(spark, output_dir)
    store.initialize(
        PRICE_BOARD, lambda: build_board_from_reports(read_usable(spark, data_dir))
    )
    merged = merge_into_board(store.read(PRICE_BOARD), read_updates(spark, data_dir))
    store.commit(replace={PRICE_BOARD: merged})
    return store.read(PRICE_BOARD)
