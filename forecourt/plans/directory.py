"""Build a station directory and fill missing station attributes in reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.profiling import mode_per_group
from forecourt.operators.rows import drop_null_or_empty
from forecourt.plans.cleaning import clean_price_reports, read_clean_reports
from forecourt.plans.geo import geocode_distinct_addresses, read_places
from forecourt.plans.stations import brand_history
from forecourt.sources.scratch import materialize

# Station attributes other than the address. These are often inconsistent across reports.
STATION_ATTRIBUTES = ("servicestationname", "suburb", "postcode", "brand")


def count_attribute_variants(clean: DataFrame) -> DataFrame:
    """Return the report count and date range for each combination of address and attributes."""
    variant_key = struct("address", *STATION_ATTRIBUTES).alias("description")
    return (
        drop_null_or_empty(clean, ["address"])
        .groupBy(variant_key)
        .agg(
            count("*").alias("reports"),
            F.min("price_day").alias("first_day"),
            F.max("price_day").alias("last_day"),
        )
        .select("description.*", "reports", "first_day", "last_day")
    )


def get_most_common_attributes(variants: DataFrame) -> DataFrame:
    """Return the mode of each attribute per address, treating empty strings as null."""
    normalized = variants.replace("", None, list(STATION_ATTRIBUTES))
    return mode_per_group(normalized, ["address"], STATION_ATTRIBUTES, weight="reports")


def get_effective_brands(clean: DataFrame) -> DataFrame:
    """Return the effective brand, as ``in_force``, for each address and day with a null brand.

    Brands are forward-filled from ``brand_history``, and the first brand is backfilled to earlier
    days. The windows process at most two rows per address and day.
    """
    changes = brand_history(clean).selectExpr(
        "address", "valid_from AS price_day", "brand"
    )
    missing_brand_days = (
        clean.filter(isnull("brand")).select(*changes.columns).distinct()
    )
    running_window = Window.partitionBy("address").orderBy("price_day", isnull("brand"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_brand = coalesce(
        last("brand", ignorenulls=True).over(running_window),
        first("brand", ignorenulls=True).over(full_window),
    )
    timeline = changes.union(missing_brand_days).withColumn("in_force", effective_brand)
    return timeline.filter(isnull("brand")).drop("brand")


def build_station_directory(clean: DataFrame, places: Lookup) -> DataFrame:
    """Return each address with its most common attributes, report activity and coordinates."""
    variants = materialize(count_attribute_variants(clean))
    activity = variants.groupBy("address").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("reports").alias("report_count"),
    )
    geocoded = geocode_distinct_addresses(variants, places)
    return (
        get_most_common_attributes(variants)
        .join(activity, "address")
        .join(geocoded, "address")
    )


def fill_missing_attributes(clean: DataFrame) -> DataFrame:
    """Fill each report's null station attributes by address and count them in ``filled_fields``.

    Stations change ownership, so the brand is the one effective on the report date. Other
    attributes, and brands for addresses with no history, use the mode. ``clean`` is scanned several
    times, so materialize it first. Only reports with missing attributes go through the joins.
    """
    needs_fill = isnotnull("address") & greatest(*map(isnull, STATION_ATTRIBUTES))
    modes = get_most_common_attributes(count_attribute_variants(clean))
    modes = materialize(
        modes.select("address", struct(*STATION_ATTRIBUTES).alias("usual"))
    )
    incomplete_reports = Lookup(modes, ["address"]).join_to(clean.filter(needs_fill))
    brand_lookup = Lookup(
        materialize(get_effective_brands(clean)), ["address", "price_day"]
    )
    fill_values = {name: col(f"usual.{name}") for name in STATION_ATTRIBUTES}
    fill_values["brand"] = coalesce("in_force", fill_values["brand"])
    filled_flags = [
        isnull(name) & value.isNotNull() for name, value in fill_values.items()
    ]
    return (
        brand_lookup.join_to(incomplete_reports, costly=True)
        .withColumn("filled_fields", sum(flag.cast("int") for flag in filled_flags))
        .withColumns(
            {name: coalesce(name, value) for name, value in fill_values.items()}
        )
        .select(*clean.columns, "filled_fields")
        .union(clean.filter(~needs_fill).select("*", lit(0)))
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate inconsistent reports into one canonical record per station.

    Returns one row per address, with its most common name, suburb, postcode and brand, its report
    count and date range, and its coordinates.
    """
    clean = read_clean_reports(
        spark, data_dir, "address", *STATION_ATTRIBUTES, "price_day"
    )
    return build_station_directory(clean, read_places(spark, data_dir))


def fill_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing attributes so incomplete reports count towards suburb and brand aggregates.

    Returns the clean reports, with null suburbs and postcodes set to the address's mode and null
    brands set to the brand effective that day. ``filled_fields`` counts the imputed values.
    """
    return fill_missing_attributes(materialize(clean_price_reports(spark, data_dir)))
