"""The sales dimension: national sales volume per fuel code and month."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    isnotnull,
    lit,
    raise_error,
    to_date,
    when,
)

from forecourt.functions.text import map_values, parse_number
from forecourt.functions.times import month_start, parse_month
from forecourt.operators.keys import (
    check_primary_key,
    count_facts,
    find_orphans,
    left_join_indicator,
    build_placeholder_members,
)
from forecourt.operators.lookup import impute_group_mean
from forecourt.operators.rows import (
    conform_to_schema,
    filter_years,
    require_columns,
    require_fields,
)
from forecourt.plans.cleaning import read_clean_reports, read_usable
from forecourt.schemas import PRODUCT_CODES
from forecourt.sources.csv_folders import CsvFolders, CsvTable
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Table

SALES_YEARS = (2024, 2025)
SALES_KEY = ("fuelcode", "fuel_date")

# Placeholder dimension member for a fuel and month that has prices but no sales figure.
PLACEHOLDER_VALUES = {"fueltype": "UNKNOWN", "sales": 0}

# Column headers for the month and each measure in the published sheet.
MONTH_HEADER = "Month"
MEASURE_HEADERS = {
    "regular": "Regular (<95 RON) (ML)",
    "premium_95": "Premium (95-97 RON) (ML)",
    "premium_98": "Premium (98+ RON) (ML)",
    "ethanol_blend": "Ethanol-blended fuel (ML)",
    "gasoline_total": "Automotive gasoline total (ML)",
    "diesel_total": "Diesel oil: total (ML)",
    "diesel_premium": "Diesel oil: premium diesel (ML)",
    "jet_domestic": "Aviation turbine fuel Domestic (ML)",
    "jet_international": "Aviation turbine fuel International (ML)",
    "jet_total": "Aviation turbine fuel total (ML)",
    "lpg_auto": "LPG Automotive use (ML)",
    "lpg_other": "LPG Non-automotive use (ML)",
    "lpg_total": "LPG total (ML)",
    "aviation_gasoline": "Aviation gasoline (ML)",
    "fuel_oil": "Fuel oil (ML)",
    "lubricants": "Lubricating oils & greases (ML)",
    "other_products": "Other products (ML)",
    "grand_total": "Total (ML)",
}

# Sheet columns required to build the sales dimension.
PUBLISHED_HEADERS = (
    MONTH_HEADER,
    *(MEASURE_HEADERS[product] for product in PRODUCT_CODES),
)

SALES_DIMENSION = CsvTable(
    "sales_dimension",
    {
        "sales_month": "string",
        "product": "string",
        "sales_value": "double",
        "fuelcode": "string",
    },
)
FUEL_DETAILS = Table(
    "fuel_details",
    {
        "fuelcode": "string",
        "fuel_date": "date",
        "fueltype": "string",
        "sales": "decimal(10,2)",
    },
)


def read_published_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sales sheet with one string column per measure.

    Accepts any file extension and column order. The month and retail fuel columns are required.
    Any other missing measure is returned as null.
    """
    sheet_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    require_columns(sheet_df, PUBLISHED_HEADERS)
    sheet_headers = {header.lower() for header in sheet_df.columns}
    measures = [
        (
            sheet_df[header]
            if header.lower() in sheet_headers
            else lit(None).cast("string")
        ).alias(name)
        for name, header in MEASURE_HEADERS.items()
    ]
    return sheet_df.select(col(MONTH_HEADER).alias("sales_month"), *measures)


def extract_published_figures(sheet_df: DataFrame) -> DataFrame:
    """Return one row per month and measure, with its header and, for retail fuels, its code."""
    return unpivot_sheet(sheet_df, [], MEASURE_HEADERS).select(
        "sales_month",
        map_values(col("product"), MEASURE_HEADERS).alias("heading"),
        "product",
        map_values(col("product"), PRODUCT_CODES).alias("fuelcode"),
        "sales_value",
    )


def parse_monthly_rows(sheet_df: DataFrame) -> DataFrame:
    """Parse ``sales_month`` as a date and drop rows with no valid month, such as notes."""
    parsed_df = sheet_df.withColumn("sales_month", parse_month(col("sales_month")))
    return require_fields(parsed_df, ["sales_month"])


def unpivot_sheet(
    sheet_df: DataFrame, id_columns: Sequence[str], products: Iterable[str]
) -> DataFrame:
    """Unpivot each monthly row into one row per product. Non-numeric values are kept as nulls."""
    unpivoted_df = parse_monthly_rows(sheet_df).unpivot(
        [*id_columns, "sales_month"], list(products), "product", "sales_value"
    )
    return unpivoted_df.withColumn("sales_value", parse_number(col("sales_value")))


def compute_sales_by_fuel(
    sheet_df: DataFrame, years: Sequence[int] = SALES_YEARS
) -> DataFrame:
    """Return retail fuel sales per month (``MM-yyyy``), imputing nulls with the product's mean."""
    sales_df = filter_years(
        unpivot_sheet(sheet_df, [], PRODUCT_CODES), "sales_month", years
    )
    return impute_group_mean(
        sales_df, ["product"], "sales_value", small_groups=True
    ).withColumns(
        {
            "sales_month": date_format("sales_month", "MM-yyyy"),
            "fuelcode": map_values(col("product"), PRODUCT_CODES),
        }
    )


def to_sales_members(sales_df: DataFrame) -> DataFrame:
    """Convert the output of ``compute_sales_by_fuel`` to star schema dimension members.

    A sales value that overflows the decimal type raises an error.
    """
    # Round first so that a mean ending in exactly 0.005 rounds up despite floating-point error.
    decimal_sales = F.round("sales_value", 9).try_cast(FUEL_DETAILS.schema["sales"])
    overflow_error = raise_error(
        concat(lit("sales figure too large: "), col("sales_value"))
    )
    return sales_df.select(
        "fuelcode",
        to_date("sales_month", "MM-yyyy").alias("fuel_date"),
        col("product").alias("fueltype"),
        when(isnotnull("sales_value"), coalesce(decimal_sales, overflow_error)).alias(
            "sales"
        ),
    )


def require_unique_members(members_df: DataFrame) -> DataFrame:
    """Materialize the sales members, raising ``ValueError`` on a duplicate fuel and month key."""
    members_df = materialize(members_df)
    if duplicate := check_primary_key(members_df, SALES_KEY).first():
        raise ValueError(
            f"repeated sales key: {duplicate.fuelcode} in {duplicate.fuel_date:%Y-%m}"
        )
    return members_df


def with_fuel_date(clean_df: DataFrame) -> DataFrame:
    """Add ``fuel_date``, the monthly join key between clean reports and the sales dimension."""
    return clean_df.withColumn("fuel_date", month_start(col("price_day")))


def sales_placeholders(orphans_df: DataFrame) -> DataFrame:
    """Build placeholder dimension members for orphaned fact keys."""
    return conform_to_schema(
        build_placeholder_members(orphans_df, SALES_KEY, PLACEHOLDER_VALUES),
        FUEL_DETAILS.schema,
    )


def add_placeholder_members(members_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add placeholders so that every fact with a fuel code has a matching sales member."""
    orphans_df = find_orphans(count_facts(facts_df, SALES_KEY), members_df, SALES_KEY)
    return members_df.unionByName(sales_placeholders(orphans_df))


def read_sales_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read the national sales sheet from ``folder`` and convert it to dimension members."""
    return to_sales_members(
        compute_sales_by_fuel(read_input(spark, folder, "product_sales"))
    )


def build_sales_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension of national sales volumes per retail fuel, for joining to prices.

    Returns one row per fuel and month of 2024 and 2025, written to the CSV folder
    ``sales_dimension``. Missing values are imputed with the fuel's mean. A fully written folder is
    reused instead of rebuilt.
    """
    folders = CsvFolders(spark, output_dir)
    folders.write_once(
        SALES_DIMENSION,
        lambda: compute_sales_by_fuel(read_input(spark, data_dir, "product_sales")),
    )
    return folders.read(SALES_DIMENSION)


def sales_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many price reports have no match in the sales dimension.

    Returns one row per fuel code and month in the reports, with the report count and a
    ``match_state`` of ``both`` or ``left_only``.
    """
    facts_df = with_fuel_date(
        read_clean_reports(spark, data_dir, "fuelcode", "price_day")
    )
    members_df = read_sales_members(spark, data_dir)
    joined_df = left_join_indicator(
        count_facts(facts_df, SALES_KEY), members_df, SALES_KEY
    )
    return joined_df.select(
        *SALES_KEY, "match_state", col("fact_rows").alias("fact_count")
    )


def repair_sales_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing keys to the sales dimension so that joins do not drop reports.

    Returns the sheet's members plus an ``UNKNOWN`` member with zero sales for each fuel code and
    month found only in the reports. Raises ``ValueError`` if the sheet has a duplicate month.
    """
    members_df = require_unique_members(read_sales_members(spark, data_dir))
    return add_placeholder_members(
        members_df, with_fuel_date(read_usable(spark, data_dir))
    )
