"""Compute price statistics by fuel, brand and location from the monthly reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    floor,
    grouping_id,
    isnotnull,
    lower,
    try_divide,
    when,
)

from forecourt.operators.lookup import Lookup
from forecourt.operators.profiling import describe_numeric
from forecourt.operators.rows import require_fields, drop_null_or_empty
from forecourt.plans.cleaning import read_clean_reports
from forecourt.plans.geo import geocode_distinct_addresses, read_places
from forecourt.plans.sales import SALES_KEY, with_fuel_date
from forecourt.sources.scratch import materialize

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3
GRID_CELLS_PER_DEGREE = 4

_DAILY_PRICE_COLUMNS = ("fuelcode", "price_day", "price")
_FENCE_MARGIN = 1e-6


def compute_monthly_distribution(facts: DataFrame) -> DataFrame:
    """Compute price summary statistics, with exact quartiles, per fuel code and ``fuel_date``."""
    return describe_numeric(facts, "price", SALES_KEY).withColumnsRenamed(
        {
            "count": "report_count",
            "mean": "avg_price",
            "std": "std_price",
            "min": "min_price",
            "max": "max_price",
        }
    )


def find_outliers(
    clean_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return reports outside the Tukey fences for their fuel and month, as ``low`` or ``high``."""
    output_columns = ["address", *_DAILY_PRICE_COLUMNS]
    reports = with_fuel_date(
        materialize(require_fields(clean_df, ["fuelcode"]).select(*output_columns))
    )
    quartiles = materialize(
        compute_monthly_distribution(reports).select(*SALES_KEY, "q25", "q75")
    )
    price = col("price")
    q25 = col("q25")
    q75 = col("q75")
    fence_offset = iqr_multiplier * (q75 - q25) + _FENCE_MARGIN
    side = when(price < q25 - fence_offset, "low").when(
        price > q75 + fence_offset, "high"
    )
    with_quartiles = Lookup(quartiles, SALES_KEY).join_to(reports, "inner")
    return require_fields(
        with_quartiles.select(*output_columns, q25, q75, side.alias("side")), ["side"]
    )


def rollup_by_brand(clean_df: DataFrame) -> DataFrame:
    """Roll up prices overall (depth 0), by fuel (1), by fuel and brand (2), and also by month (3).

    Reports are pre-aggregated by address, so the rollup replicates far fewer rows per level.
    """
    rollup_columns = ["fuelcode", "brand", "fuel_date"]
    per_address = (
        with_fuel_date(clean_df)
        .groupBy(*rollup_columns, "address")
        .agg(
            count("*").alias("reports"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    totals = per_address.rollup(*rollup_columns).agg(
        (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
        F.sum("reports").alias("report_count"),
        count_distinct("address").alias("station_count"),
        (F.sum("price_sum") / F.sum("reports")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return totals.select("depth", *[name for name in totals.columns if name != "depth"])


def compute_local_premium(clean_df: DataFrame) -> DataFrame:
    """Compare each brand's prices with competitor prices for the same suburb, fuel and day.

    Competitor totals are the market totals minus the brand's own, which avoids a self-join.
    """
    reports = drop_null_or_empty(
        require_fields(clean_df, ["stated_at"]), ["suburb", "brand", "fuelcode"]
    )
    market_key = ["suburb_key", "fuelcode", "price_day"]
    row_count = col("rows")
    price_sum = col("price_sum")
    market_window = Window.partitionBy(*market_key)
    competitor_row_count = F.sum(row_count).over(market_window) - row_count
    competitor_price_sum = F.sum(price_sum).over(market_window) - price_sum
    return (
        reports.withColumn("suburb_key", lower("suburb"))
        .groupBy(*market_key, "brand")
        .agg(count("*").alias("rows"), F.sum("price").alias("price_sum"))
        .withColumn(
            "rival_price", try_divide(competitor_price_sum, competitor_row_count)
        )
        .filter(isnotnull("rival_price"))
        .groupBy("brand", "fuelcode")
        .agg(
            F.sum(row_count).alias("compared_rows"),
            (F.sum(price_sum) / F.sum(row_count)).alias("avg_price"),
            (F.sum(row_count * col("rival_price")) / F.sum(row_count)).alias(
                "avg_rival_price"
            ),
        )
        .withColumn("price_ratio", col("avg_price") / col("avg_rival_price"))
    )


def aggregate_prices_by_grid_cell(
    clean_df: DataFrame, places: Lookup, cells_per_degree: int = GRID_CELLS_PER_DEGREE
) -> DataFrame:
    """Monthly prices per map cell and fuel. Reports that cannot be placed are left out."""
    per_address = materialize(
        with_fuel_date(require_fields(clean_df, ["address"]))
        .groupBy("address", "suburb", *SALES_KEY)
        .agg(
            count("*").alias("reports"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
        )
    )
    cells = require_fields(
        geocode_distinct_addresses(per_address, places), ["latitude"]
    ).select(
        "address",
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    )
    return (
        Lookup(materialize(cells), ["address"])
        .join_to(require_fields(per_address, ["fuelcode"]), "inner")
        .groupBy("cell_lat", "cell_lon", *SALES_KEY)
        .agg(
            F.sum("reports").alias("report_count"),
            count_distinct("address").alias("station_count"),
            (F.sum("price_sum") / F.sum("reports")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
        )
    )


def price_distribution_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly price distribution to show variation around the mean.

    Returns one row per fuel code and month, with the mean, sample standard deviation, minimum,
    maximum and exact quartiles.
    """
    return compute_monthly_distribution(
        with_fuel_date(read_clean_reports(spark, data_dir, *_DAILY_PRICE_COLUMNS))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely data entry errors that pass the fixed price range check.

    Returns one row per report more than three interquartile ranges below the lower quartile or
    above the upper quartile for its fuel and month.
    """
    return find_outliers(
        read_clean_reports(spark, data_dir, "address", *_DAILY_PRICE_COLUMNS)
    )


def brand_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup table with every aggregation level of a price dashboard.

    Returns a grand total and one row per fuel, per fuel and brand, and per fuel, brand and month.
    ``depth`` distinguishes subtotals from groups with a null key.
    """
    return rollup_by_brand(
        read_clean_reports(spark, data_dir, "address", "brand", *_DAILY_PRICE_COLUMNS)
    )


def brand_local_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each brand's price premium, controlling for location.

    Returns one row per brand and fuel. ``price_ratio`` is the brand's mean price divided by the
    mean competitor price in the same suburb on the same day.
    """
    return compute_local_premium(
        read_clean_reports(
            spark, data_dir, "suburb", "brand", "stated_at", *_DAILY_PRICE_COLUMNS
        )
    )


def price_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices on a geographic grid for a heat map.

    Returns one row per quarter-degree cell, fuel and month. Stations matched only by suburb use
    the suburb's coordinates.
    """
    clean_df = read_clean_reports(
        spark, data_dir, "address", "suburb", *_DAILY_PRICE_COLUMNS
    )
    return aggregate_prices_by_grid_cell(clean_df, read_places(spark, data_dir))
