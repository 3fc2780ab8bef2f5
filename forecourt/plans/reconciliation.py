"""Reconciliation checks that find discrepancies between two sources of the same data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    lit,
    when,
)

from forecourt.functions.sphere import distance_km, has_valid_coordinates, to_cartesian
from forecourt.functions.text import url_basename
from forecourt.operators.rows import require_fields
from forecourt.plans.cleaning import file_month, read_clean_reports
from forecourt.plans.feed import (
    STATION_FUEL_KEY,
    aggregate_daily_prices,
    read_updates,
    valid_updates,
)
from forecourt.plans.geo import deduplicate_coordinates
from forecourt.plans.ingest import (
    LINKED_EXTENSIONS,
    PERIOD_TOKENS,
    extract_catalog_links,
    landed_file_report,
)
from forecourt.plans.sales import SALES_KEY, with_fuel_date
from forecourt.schemas import COORDINATES_SCHEMA
from forecourt.sources.catalog import is_period_link
from forecourt.sources.inputs import read_input

# Geocoders can differ by up to this distance for the same site.
POSITION_TOLERANCE_KM = 0.5

# Daily mean prices within this tolerance are treated as matching.
PRICE_TOLERANCE_CENTS = 5.0


def compare_positions(
    coordinates_df: DataFrame,
    gazetteer_df: DataFrame,
    tolerance_km: float = POSITION_TOLERANCE_KM,
) -> DataFrame:
    """Compute the distance between each address's supplied and gazetteer coordinates.

    Supplied coordinates are deduplicated the same way as in a merge.
    """
    reference_df = gazetteer_df.filter(has_valid_coordinates()).select(
        col("place").alias("address"),
        *[col(name).alias(f"gazetteer_{name}") for name in COORDINATES_SCHEMA],
    )
    distance = distance_km(
        to_cartesian(col("latitude"), col("longitude")),
        to_cartesian(col("gazetteer_latitude"), col("gazetteer_longitude")),
    )
    return (
        require_fields(deduplicate_coordinates(coordinates_df), ["latitude"])
        .join(reference_df, "address")
        .withColumn("distance_km", distance)
        .withColumn("is_misplaced", col("distance_km") > tolerance_km)
    )


def compare_station_days(
    clean_df: DataFrame,
    valid_updates_df: DataFrame,
    tolerance: float = PRICE_TOLERANCE_CENTS,
) -> DataFrame:
    """Compare station-day coverage and prices between the files and the feed, per fuel and month.

    Each station-day uses its mean price. Reports with an imputed date are excluded.
    """
    join_keys = [*STATION_FUEL_KEY, "price_day"]
    dated_df = require_fields(clean_df, [*STATION_FUEL_KEY, "stated_at"])
    file_prices_df = dated_df.groupBy(*join_keys).agg(avg("price").alias("file_price"))
    feed_prices_df = aggregate_daily_prices(valid_updates_df).withColumnRenamed(
        "price", "feed_price"
    )
    difference = col("feed_price") - col("file_price")
    return (
        with_fuel_date(file_prices_df.join(feed_prices_df, join_keys, "full"))
        .groupBy(*SALES_KEY)
        .agg(
            count_if(isnull("feed_price")).alias("file_only_days"),
            count_if(isnull("file_price")).alias("feed_only_days"),
            count(difference).alias("shared_days"),
            count_if(F.round(F.abs(difference), 6) > tolerance).alias(
                "disagreeing_days"
            ),
            avg(difference).alias("avg_feed_excess"),
        )
    )


def summarize_delivery_status(
    links_df: DataFrame,
    file_status_df: DataFrame,
    periods: Sequence[str] = PERIOD_TOKENS,
) -> DataFrame:
    """Count expected files and any other landed files by month and status.

    An expected file takes the month that cleaning infers from its link, or the earliest month if
    its links conflict. Any other file takes the month in its file name.
    """
    href = col("href")
    is_expected_link = is_period_link(href, LINKED_EXTENSIONS, periods)
    linked_files_df = links_df.groupBy(url_basename(href).alias("file_name")).agg(
        bool_or(is_expected_link).alias("wanted"),
        F.min(when(is_expected_link, file_month(href))).alias("link_month"),
    )
    is_expected_file = col("wanted")
    month = when(is_expected_file, col("link_month")).otherwise(
        file_month(col("file_name"))
    )
    status = (
        when(is_expected_file, ifnull("status", lit("pending")))
        .when(~is_expected_file, "unselected")
        .otherwise("unlinked")
    )
    status_counts = [
        count_if(status == name).alias(f"{name}_files")
        for name in ("loaded", "failed", "pending", "unselected", "unlinked")
    ]
    loaded_records = F.sum(when(status == "loaded", col("record_count")).otherwise(0))
    return (
        linked_files_df.join(file_status_df, "file_name", "full")
        .filter(is_expected_file | isnotnull("status"))
        .groupBy(month.alias("file_month"))
        .agg(*status_counts, loaded_records.alias("loaded_records"))
    )


def compare_coordinate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an older coordinates file against the gazetteer to find misplaced stations.

    Returns one row per address with coordinates in both sources, with the distance between them.
    ``is_misplaced`` is true when the distance exceeds 500 metres.
    """
    coordinates_df = read_input(spark, data_dir, "address_coords")
    return compare_positions(coordinates_df, read_input(spark, data_dir, "gazetteer"))


def reconcile_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed with the monthly files to assess whether it could replace them.

    Returns one row per fuel and month, with counts of station-days found in one or both sources
    and the price differences between them.
    """
    clean_df = read_clean_reports(
        spark, data_dir, *STATION_FUEL_KEY, "price_day", "stated_at", "price"
    )
    return compare_station_days(clean_df, valid_updates(read_updates(spark, data_dir)))


def monthly_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file deliveries to show whether each month is complete enough for reporting.

    Returns one row per month, counting expected files (loaded, failed or pending), landed files
    whose links do not match a selected period or format, and landed files with no catalogue link.
    An expected file's month is inferred from its link, as in cleaning.
    """
    links_df = extract_catalog_links(spark, data_dir)
    return summarize_delivery_status(links_df, landed_file_report(spark, data_dir))
