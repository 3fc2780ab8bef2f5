"""Analytical reports on the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, avg, count, lit, struct

from forecourt.operators.ranking import top_k
from forecourt.plans.cleaning import clean_price_reports
from forecourt.plans.star import FACT_VALUES_SCHEMA, Star, load_reports, to_facts
from forecourt.sources.store import Store, Table
from forecourt.sources.views import run_sql_with_views

TOP_FUELS = 10

# Standalone fact table for reports that need neither IDs nor dimensions.
PRICE_FACTS = Table("price_facts", FACT_VALUES_SCHEMA)

# Fuel codes grouped by engine type.
FUEL_FAMILIES = {
    "petrol": ("U91", "P95", "P98", "E10", "E85"),
    "diesel": ("DL", "PDL", "B20"),
    "gas": ("LPG", "CNG"),
}

# Both queries pre-aggregate the facts by address before joining the address dimension.
PRICE_AND_VOLUME_SQL = """
    WITH per_address AS (
        SELECT fuelcode, fuel_date, address, count(*) AS reports, sum(price) AS price_sum
        FROM fuel_data
        GROUP BY ALL
    ), per_month AS (
        SELECT fuelcode, fuel_date, sum(reports) AS reports, count(address) AS stations,
               count(latitude) AS located, sum(price_sum) / sum(reports) AS avg_price
        FROM per_address LEFT JOIN geo_mapping USING (address)
        GROUP BY ALL
    )
    SELECT fuelcode, fuel_date, fueltype, sales,
           coalesce(reports, 0) AS report_count,
           coalesce(stations, 0) AS station_count,
           coalesce(located, 0) AS located_count,
           avg_price,
           avg_price * sales / 100 AS spend_millions
    FROM fuel_details LEFT JOIN per_month USING (fuelcode, fuel_date)
"""

PRICES_BY_FAMILY_SQL = """
    WITH per_address AS (
        SELECT coalesce(family, 'other') AS fuel_family, fuel_date, address,
               count(*) AS reports, sum(price) AS price_sum, count_if(sales > 0) AS with_sales
        FROM fuel_data
        LEFT JOIN fuel_details USING (fuelcode, fuel_date)
        LEFT JOIN fuel_families USING (fuelcode)
        GROUP BY ALL
    )
    SELECT fuel_family,
           fuel_date,
           sum(reports) AS report_count,
           sum(price_sum) / sum(reports) AS avg_price,
           sum(if(latitude IS NULL, 0, reports)) AS located_reports,
           sum(with_sales) AS reports_with_sales
    FROM per_address LEFT JOIN geo_mapping USING (address)
    GROUP BY ALL
"""


def run_star_sql(star: Star, statement: str, /, **extra_views: DataFrame) -> DataFrame:
    """Run SQL over ``fuel_data``, ``fuel_details``, ``geo_mapping`` and any extra views."""
    star_views = {table.name: df for table, df in star.tables().items()}
    return run_sql_with_views(
        star.facts.sparkSession, statement, **star_views, **extra_views
    )


def build_price_report(facts_df: DataFrame, top_n: int = TOP_FUELS) -> DataFrame:
    """Return the ``top_n`` fuel codes by average price, each with the total fact count."""
    fuel_stats_df = facts_df.groupBy("fuelcode").agg(
        avg("price").alias("avg_price"), count("*").alias("report_count")
    )
    order_by = [F.round("avg_price", 9).desc(), asc_nulls_last("fuelcode")]
    total_rows = facts_df.select(count("*")).scalar()
    return top_k(fuel_stats_df, order_by, top_n, "price_rank").withColumn(
        "total_rows", total_rows
    )


def top_fuel_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank fuels by average price.

    Writes the fact table and queries it for the ten fuel codes with the highest average price,
    each with the total fact count.
    """
    store = Store(spark, output_dir)
    store.commit(replace={PRICE_FACTS: to_facts(clean_price_reports(spark, data_dir))})
    return build_price_report(store.read(PRICE_FACTS))


def monthly_price_and_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly consumer spend on each fuel.

    Loads the star schema and returns one row per sales dimension row, with its report count,
    station count and average price. ``spend_millions`` is that price times the volume sold.
    """
    return run_star_sql(load_reports(spark, data_dir, output_dir), PRICE_AND_VOLUME_SQL)


def adhoc_star_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = PRICES_BY_FAMILY_SQL,
) -> DataFrame:
    """Load the star schema and run an ad hoc Spark SQL query against it.

    ``statement`` can reference its three tables and ``fuel_families``. The default returns monthly
    prices for petrol, diesel and gas. If the star schema is already loaded, use ``run_star_sql``.
    """
    code_family_pairs = [
        (code, family) for family, codes in FUEL_FAMILIES.items() for code in codes
    ]
    structs = [struct(lit(code), lit(family)) for code, family in code_family_pairs]
    families_df = spark.tvf.inline(array(*structs)).toDF("fuelcode", "family")
    return run_star_sql(
        load_reports(spark, data_dir, output_dir), statement, fuel_families=families_df
    )
