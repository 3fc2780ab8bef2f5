"""Compare stations with nearby competitors using the live price feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    least,
    lower,
    try_divide,
    when,
)

from forecourt.functions.times import SECONDS_PER_HOUR, period_number, seconds_between
from forecourt.operators.lookup import Lookup
from forecourt.operators.proximity import RadiusSearch, find_nearest_neighbour
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.rows import require_fields
from forecourt.plans.feed import (
    current_prices,
    read_updates,
    filter_valid_updates,
    valid_updates,
)
from forecourt.plans.geo import join_exact_coordinates
from forecourt.plans.price_history import detect_price_changes
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize

CHEAPEST_TOP_N = 3
COMPETITOR_RADIUS_KM = 5.0
SHARP_RISE_CENTS = 10
FOLLOW_WINDOW_HOURS = 168


def rank_cheapest_in_suburb(
    latest_prices: DataFrame, top_n: int = CHEAPEST_TOP_N
) -> DataFrame:
    """Return the ``top_n`` cheapest stations per suburb and fuel, with the total station count."""
    market_keys = ["suburb_key", "fuelcode"]
    prices = require_fields(latest_prices, ["suburb"]).withColumn(
        "suburb_key", lower("suburb")
    )
    prices = materialize(prices.select(*market_keys, "address", "brand", "price"))
    station_counts = prices.groupBy(*market_keys).agg(count("*").alias("station_count"))
    return (
        top_k_per_group(prices, market_keys, ["price", "address"], top_n, "price_rank")
        .join(station_counts, market_keys)
        .select(
            *market_keys, "price_rank", "address", "brand", "price", "station_count"
        )
    )


def compare_competitor_prices(
    geocoded: DataFrame, radius_km: float = COMPETITOR_RADIUS_KM
) -> DataFrame:
    """Compare each station's price with competitors selling the same fuel within ``radius_km``.

    Each station is joined to the cells in range, pre-aggregated to station counts per price. Prices
    have 0.1-cent precision, so a cell has at most 2,501 rows regardless of its station count.
    """
    sellers = geocoded.select("address", "fuelcode", "price", "point")
    search = RadiusSearch(sellers, radius_km, ["fuelcode"])
    cell_price_counts = materialize(
        search.cell_members()
        .groupBy("fuelcode", "cell", col("price").alias("offer"))
        .agg(count("*").alias("stations"))
    )
    price = col("price")
    offer_price = col("offer")
    station_count = col("stations")
    rival_count = F.sum(station_count) - 1
    has_price_tie = F.sum(when(offer_price == price, station_count)) > 1
    min_other_price = F.min(when(offer_price != price, offer_price))
    return (
        Lookup(cell_price_counts, ["fuelcode", "cell"])
        .join_to(search.cells_in_reach(), "inner", costly=True)
        .groupBy("address", "fuelcode", "price")
        .agg(
            rival_count.alias("rival_count"),
            F.sum(when(offer_price < price, station_count).otherwise(0)).alias(
                "cheaper_count"
            ),
            try_divide(F.sum(offer_price * station_count) - price, rival_count).alias(
                "avg_rival_price"
            ),
            least(min_other_price, when(has_price_tie, price)).alias("min_rival_price"),
        )
    )


def find_nearest_seller(
    updates: DataFrame, gazetteer: DataFrame, fuelcode: str
) -> DataFrame:
    """Find each geocoded station's nearest other seller of ``fuelcode``, at any distance."""
    sells_fuel = bool_or(col("fuelcode") == fuelcode).alias("sells")
    stations = filter_valid_updates(updates).groupBy("address").agg(sells_fuel)
    stations = materialize(join_exact_coordinates(stations, gazetteer))
    nearest = find_nearest_neighbour(stations, stations.filter("sells"), "address")
    return (
        stations.select("address")
        .join(nearest, "address", "left")
        .withColumnRenamed("nearest", "nearest_address")
    )


def followed_rises(
    updates: DataFrame,
    min_rise_cents: float = SHARP_RISE_CENTS,
    window_hours: int = FOLLOW_WINDOW_HOURS,
) -> DataFrame:
    """Count the sharp price rises followed in the same suburb, per leader and follower brand.

    Time is bucketed into periods of ``window_hours``. A brand follows a rise if its last rise in
    the same period is later, or its first rise in the next period is within the window. Two
    addresses per brand are kept for each case, as one may be the leader's own. Each rise therefore
    joins to at most four rows per brand, regardless of the number of rises in its suburb.
    """
    window_seconds = window_hours * SECONDS_PER_HOUR
    event_time = col("priceupdateddate")
    market_keys = ["suburb_key", "fuelcode", "period"]
    rises = materialize(
        require_fields(detect_price_changes(updates), ["brand", "suburb"])
        .filter(F.round("price_change", 6) >= min_rise_cents)
        .withColumns(
            {
                "suburb_key": lower("suburb"),
                "period": period_number(event_time, window_seconds),
            }
        )
        .select(*market_keys, "update_id", "brand", "address", event_time)
    )
    rise_times = rises.groupBy(
        *market_keys,
        col("brand").alias("follower_brand"),
        col("address").alias("follower")
    ).agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))

    def select_candidates(
        time_column: str, sort_order: Column, periods_back: int
    ) -> DataFrame:
        group_keys = [*market_keys, "follower_brand"]
        ranked = top_k_per_group(
            rise_times, group_keys, [sort_order, "follower"], 2, "place"
        )
        return ranked.withColumn("period", col("period") - periods_back).select(
            *market_keys,
            "follower_brand",
            "follower",
            col(time_column).alias("follow_time")
        )

    candidates = select_candidates("last", desc("last"), 0).union(
        select_candidates("first", asc("first"), 1)
    )
    follower_lookup = Lookup(materialize(candidates), market_keys)
    delay = seconds_between(event_time, col("follow_time"))
    leader_counts = rises.groupBy("brand").agg(count("*").alias("leader_rises"))
    return (
        follower_lookup.join_to(rises, "inner")
        .filter(
            (col("follower") != col("address"))
            & (delay > 0)
            & (delay <= window_seconds)
        )
        .groupBy("brand", "follower_brand")
        .agg(count_distinct("update_id").alias("followed_rises"))
        .join(leader_counts, "brand")
        .withColumnRenamed("brand", "leader_brand")
        .withColumn("follow_rate", col("followed_rises") / col("leader_rises"))
    )


def cheapest_stations_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest stations for each fuel in each suburb.

    Returns the three lowest current prices per suburb and fuel, with the total ``station_count``.
    Suburb matching is case-insensitive, and price ties are broken by address.
    """
    return rank_cheapest_in_suburb(
        current_prices(read_updates(spark, data_dir), "suburb", "brand")
    )


def nearby_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's current prices with those of nearby competitors.

    Returns one row per exactly geocoded station and fuel, with the count, mean and minimum of
    competitor prices within five kilometres, and the number that are cheaper.
    """
    latest_prices = current_prices(read_updates(spark, data_dir))
    return compare_competitor_prices(
        join_exact_coordinates(latest_prices, read_input(spark, data_dir, "gazetteer"))
    )


def nearest_lpg_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify gaps in LPG coverage.

    Returns one row per exactly geocoded station, with the nearest other station that sells LPG and
    the distance to it. There is no distance limit.
    """
    gazetteer = read_input(spark, data_dir, "gazetteer")
    return find_nearest_seller(read_updates(spark, data_dir), gazetteer, "LPG")


def price_rise_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which brands lead price rises.

    Returns one row per brand pair, counting the leader's rises of ten cents or more that were
    matched within a week by another station of the follower brand, for the same fuel and suburb.
    """
    return followed_rises(
        valid_updates(read_updates(spark, data_dir), "brand", "suburb")
    )
