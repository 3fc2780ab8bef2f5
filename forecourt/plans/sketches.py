"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from forecourt.operators.profiling import (
    QUARTILES,
    approx_cardinalities,
    approx_frequent_items,
    distinct_sketch,
)
from forecourt.operators.rows import require_fields
from forecourt.plans.cleaning import read_clean_reports, read_reports
from forecourt.plans.sales import SALES_KEY, with_fuel_date
from forecourt.sources.store import Store, Table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MIN_FREQUENT_SHARE = 0.02

STATION_SKETCHES = Table(
    "station_sketches",
    {
        "fuelcode": "string",
        "fuel_date": "date",
        "report_count": "bigint",
        "stations": "binary",
    },
)


def estimate_quartiles(clean_df: DataFrame) -> DataFrame:
    """Compute approximate price quartiles and the exact count, min and max per fuel code."""
    quartiles = percentile_approx("price", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        require_fields(clean_df, ["fuelcode"])
        .groupBy("fuelcode")
        .agg(
            count("*").alias("report_count"),
            F.min("price").alias("min_price"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("price").alias("max_price"),
        )
    )


def build_monthly_station_sketches(clean_df: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of addresses per fuel code and month."""
    reports_df = with_fuel_date(require_fields(clean_df, ["fuelcode", "address"]))
    return reports_df.groupBy(*SALES_KEY).agg(
        count("*").alias("report_count"), distinct_sketch("address").alias("stations")
    )


def estimate_stations_per_period(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct stations per month, year and ``all`` time."""
    periods = [date_format("fuel_date", pattern) for pattern in ("yyyy-MM", "yyyy")]
    return (
        sketches_df.withColumn("period", explode(array(*periods, lit("all"))))
        .groupBy("fuelcode", "period")
        .agg(
            F.sum("report_count").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fuel's price quartiles in a single pass.

    Returns one row per fuel code. The count, min and max are exact. Each quartile is an observed
    price with a relative rank error of at most 0.05%.
    """
    return estimate_quartiles(read_clean_reports(spark, data_dir, "fuelcode", "price"))


def approx_active_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct station counts per fuel over any period without rescanning reports.

    Returns one row per fuel and period (month, year or ``all``), merged from the monthly sketches
    stored as ``station_sketches``. Estimates are typically within 1%.
    """
    store = Store(spark, output_dir)
    clean_df = read_clean_reports(spark, data_dir, "fuelcode", "price_day", "address")
    store.commit(replace={STATION_SKETCHES: build_monthly_station_sketches(clean_df)})
    return estimate_stations_per_period(store.read(STATION_SKETCHES))


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw column cardinalities to identify key, categorical and unusable columns.

    Returns one row per column, with its exact value count and an approximate distinct count that
    is typically within 1%.
    """
    return approx_cardinalities(read_reports(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent raw values, such as an over-reporting station or a common placeholder.

    Returns one row per column and value that occurs in at least 2% of rows, with its estimated
    count. Values with a frequency below 1% are never included.
    """
    return approx_frequent_items(read_reports(spark, data_dir), MIN_FREQUENT_SHARE)
