"""Station brand history, turnover, entity resolution and market clustering.

Stations have no ID, so the address serves as the natural key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    months_between,
    nullif,
    sequence,
    struct,
    when,
    zeroifnull,
)

from forecourt.operators.components import connected_components
from forecourt.operators.lookup import Lookup
from forecourt.operators.proximity import RadiusSearch
from forecourt.operators.rows import (
    drop_duplicate_rows,
    require_fields,
    drop_null_or_empty,
)
from forecourt.plans.cleaning import read_usable
from forecourt.plans.geo import join_exact_coordinates
from forecourt.plans.sales import with_fuel_date
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store, Table

MARKET_LINK_KM = 2.0

BRAND_HISTORY = Table(
    "brand_history",
    {
        "address": "string",
        "version_no": "int",
        "brand": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "report_days": "int",
    },
)


def brand_history(reports_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per address and run of reporting days with one brand.

    Each day's brand comes from its latest timestamped report. Ties go to the brand that sorts first.
    """
    valid_df = drop_null_or_empty(
        require_fields(reports_df, ["stated_at"]), ["address", "brand"]
    )
    latest_first = col("price_day").cast("timestamp_ntz") - col("last_seen")
    day_window = Window.partitionBy("address").orderBy("price_day")
    version_window = Window.partitionBy("address").orderBy("version_no")
    return (
        valid_df.groupBy("address", "price_day", "brand")
        .agg(F.max("stated_at").alias("last_seen"))
        .repartition("address")
        .groupBy("address", "price_day")
        .agg(F.min(struct(latest_first, "brand"))["brand"].alias("brand"))
        .withColumn(
            "rebranded", ~col("brand").eqNullSafe(lag("brand").over(day_window))
        )
        .withColumn("version_no", count_if("rebranded").over(day_window))
        .groupBy("address", "version_no", "brand")
        .agg(F.min("price_day").alias("valid_from"), count("*").alias("report_days"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .withColumn("is_current", isnull("valid_to"))
    )


def compute_monthly_turnover(reports_df: DataFrame) -> DataFrame:
    """Count the active, new, returning and lapsed addresses in each calendar month."""
    active_df = with_fuel_date(drop_null_or_empty(reports_df, ["address"])).select(
        "address", "fuel_date"
    )
    month = col("fuel_date")
    last_active = col("last_active")
    count_exprs = {
        "active_count": count("*"),
        "new_count": count_if(last_active.isNull()),
        "returned_count": count_if(last_active < add_months(month, -1)),
    }
    monthly_df = (
        drop_duplicate_rows(active_df)
        .withColumn(
            "last_active", lag(month).over(Window.partitionBy("address").orderBy(month))
        )
        .groupBy(month)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    # From here on there is one row per month. Explode each to fill in the empty months after it.
    month_window = Window.orderBy(month)
    months_to_next = months_between(lead(month).over(month_window), month).cast("int")
    is_gap_month = col("months_on") > 0
    retained_count = col("active_count") - col("new_count") - col("returned_count")
    return (
        monthly_df.withColumn("silent_months", zeroifnull(months_to_next - 1))
        .withColumn("months_on", explode(sequence(lit(0), "silent_months")))
        .select(
            add_months(month, "months_on").alias("fuel_date"),
            *[
                when(is_gap_month, 0).otherwise(col(name)).alias(name)
                for name in count_exprs
            ],
        )
        .withColumn(
            "lapsed_count",
            lag("active_count", default=0).over(month_window) - retained_count,
        )
    )


def resolve_station_identities(reports_df: DataFrame) -> DataFrame:
    """Group addresses that differ only in case or that share a station name and postcode.

    Addresses with the same name and postcode are linked to their minimum address rather than
    pairwise, which gives the same connected components with one edge per address.
    """
    match_keys = ["name", "postcode"]
    stations_df = drop_null_or_empty(reports_df, ["address"]).select(
        "address", "servicestationname", "postcode"
    )
    lowercase_cols = {"name": lower("servicestationname"), "vertex": lower("address")}
    normalized_df = materialize(
        drop_duplicate_rows(stations_df).withColumns(lowercase_cols)
    )
    matchable_df = require_fields(
        drop_null_or_empty(normalized_df, ["name"]), ["postcode"]
    )
    shared_keys_df = (
        matchable_df.groupBy(*match_keys)
        .agg(nullif(F.min("vertex"), F.max("vertex")).alias("other"))
        .filter(isnotnull("other"))
    )
    edges_df = Lookup(materialize(shared_keys_df), match_keys).join_to(
        matchable_df, "inner"
    )
    components_df = connected_components(
        normalized_df.select("address", "vertex").distinct(), edges_df, "address"
    )
    return components_df.withColumnRenamed("group_key", "station_key")


def cluster_stations_into_markets(
    stations_df: DataFrame, radius_km: float = MARKET_LINK_KM
) -> DataFrame:
    """Cluster stations into connected components, linking those at most ``radius_km`` apart.

    Each station needs a ``point``. The graph's vertices are small neighbourhoods whose stations are
    all within range of each other, which bounds the edges per vertex even in the densest areas.
    """
    search = RadiusSearch(stations_df, radius_km)
    edges_df = materialize(
        search.cells_in_reach()
        .groupBy(
            "address",
            search.neighbourhood(col("point")).alias("vertex"),
            search.neighbourhood(col("low")).alias("other"),
        )
        .agg(F.sum("members").alias("members"))
    )
    neighbour_count = (F.sum("members") - 1).alias("neighbour_count")
    station_vertices_df = edges_df.groupBy("address", "vertex").agg(neighbour_count)
    return connected_components(station_vertices_df, edges_df, "address").selectExpr(
        "address",
        "group_key AS market_key",
        "group_size AS market_size",
        "neighbour_count",
    )


def station_brand_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track station brand changes, so that historical prices map to the brand at the time.

    Writes ``brand_history``, with one version per address and period under a brand. A version is
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    store = Store(spark, output_dir)
    store.commit(replace={BRAND_HISTORY: brand_history(read_usable(spark, data_dir))})
    return store.read(BRAND_HISTORY)


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station churn, to distinguish market changes from changes in reporting coverage.

    Returns one row per calendar month, counting the addresses that are active, new, returning after
    a gap, or lapsed since the previous month.
    """
    return compute_monthly_turnover(read_usable(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve different spellings of an address to a single station.

    Returns one row per address. ``station_key`` is the minimum address among those transitively
    linked to it by a case-insensitive match or by a shared name and postcode.
    """
    return resolve_station_identities(read_usable(spark, data_dir))


def local_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into local markets by location.

    Returns one row per address with an exact geocode. A market is a connected component of stations
    linked when at most two kilometres apart, and its key is its minimum address.
    """
    addresses_df = drop_duplicate_rows(read_usable(spark, data_dir).select("address"))
    return cluster_stations_into_markets(
        join_exact_coordinates(addresses_df, read_input(spark, data_dir, "gazetteer"))
    )
