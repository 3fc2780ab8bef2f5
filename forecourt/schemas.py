"""Input table schemas and constants for the fuel-price domain.

A schema is a mapping from column name to Spark SQL type, in column order. Prices are in cents per
litre, sales are in megalitres, and timestamps are local times without a time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Prices outside these bounds are data entry errors.
MIN_PRICE = 50.0
MAX_PRICE = 300.0

# The columns of a monthly price file.
REPORT_COLUMNS = (
    "servicestationname",
    "address",
    "suburb",
    "postcode",
    "brand",
    "fuelcode",
    "priceupdateddate",
    "price",
)

# The measure columns of a sales sheet.
SALES_MEASURES = (
    "regular",
    "premium_95",
    "premium_98",
    "ethanol_blend",
    "gasoline_total",
    "diesel_total",
    "diesel_premium",
    "jet_domestic",
    "jet_international",
    "jet_total",
    "lpg_auto",
    "lpg_other",
    "lpg_total",
    "aviation_gasoline",
    "fuel_oil",
    "lubricants",
    "other_products",
    "grand_total",
)

# Maps the sales measure of each retail fuel to the fuel code used in price reports.
PRODUCT_CODES = {
    "regular": "U91",
    "premium_95": "P95",
    "premium_98": "P98",
    "diesel_premium": "PDL",
    "diesel_total": "DL",
    "ethanol_blend": "E10",
    "lpg_auto": "LPG",
}

REPORT_TEXT_SCHEMA: Schema = dict.fromkeys(REPORT_COLUMNS, "string")
RAW_REPORT_SCHEMA: Schema = {**REPORT_TEXT_SCHEMA, "source_file": "string"}
STATION_AND_FUEL_SCHEMA: Schema = {
    "servicestationname": "string",
    "address": "string",
    "suburb": "string",
    "postcode": "int",
    "brand": "string",
    "fuelcode": "string",
}
TYPED_REPORT_SCHEMA: Schema = {
    **STATION_AND_FUEL_SCHEMA,
    "priceupdateddate": "timestamp_ntz",
    "price": "double",
}
CLEAN_REPORT_SCHEMA: Schema = {
    **TYPED_REPORT_SCHEMA,
    "source_file": "string",
    "price_day": "date",
    "stated_at": "timestamp_ntz",
}
PRICE_UPDATE_SCHEMA: Schema = {
    "update_id": "bigint",
    "published_at": "timestamp_ntz",
    **TYPED_REPORT_SCHEMA,
}
COORDINATES_SCHEMA: Schema = {"latitude": "double", "longitude": "double"}
SALES_SHEET_SCHEMA: Schema = dict.fromkeys(("sales_month", *SALES_MEASURES), "string")

INPUT_TABLES: Mapping[str, Schema] = {
    "price_reports": RAW_REPORT_SCHEMA,
    "price_updates": PRICE_UPDATE_SCHEMA,
    "landed_files": {
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "catalog_pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "gazetteer": {"place": "string", **COORDINATES_SCHEMA},
    "address_coords": {"address": "string", **COORDINATES_SCHEMA},
    "product_sales": SALES_SHEET_SCHEMA,
    "area_sales": {"area_id": "bigint", "published_on": "date", **SALES_SHEET_SCHEMA},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
