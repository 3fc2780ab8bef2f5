"""Export the clean reports as CSV for downstream tools."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators.ranking import top_k
from forecourt.operators.rows import conform_to_schema
from forecourt.plans.cleaning import clean_price_reports
from forecourt.schemas import STATION_AND_FUEL_SCHEMA, TYPED_REPORT_SCHEMA
from forecourt.sources.csv_folders import CsvFolders, CsvTable

PREVIEW_ROWS = 100

# Column headers as they appear in the monthly source files.
SOURCE_HEADERS = (
    "ServiceStationName",
    "Address",
    "Suburb",
    "Postcode",
    "Brand",
    "FuelCode",
    "PriceUpdatedDate",
    "Price",
)

CLEAN_EXPORT = CsvTable("clean_export", TYPED_REPORT_SCHEMA, rows_per_file=250_000)
SOURCE_STYLE_EXPORT = replace(
    CLEAN_EXPORT,
    schema={header: TYPED_REPORT_SCHEMA[header.lower()] for header in SOURCE_HEADERS},
)
EXPORT_PREVIEW = CsvTable(
    "export_preview",
    {
        "row_index": "int",
        **STATION_AND_FUEL_SCHEMA,
        "price_day": "date",
        "price": "double",
    },
)


def export_clean_to_csv(
    clean: DataFrame, folders: CsvFolders, use_source_headers: bool = False
) -> DataFrame:
    """Overwrite the CSV export, excluding lineage columns, and read it back.

    If ``use_source_headers`` is set, the headers match those of the source files.
    """
    table = SOURCE_STYLE_EXPORT if use_source_headers else CLEAN_EXPORT
    folders.replace(table, clean)
    exported = conform_to_schema(
        folders.read(table), TYPED_REPORT_SCHEMA, by_position=True
    )
    return exported.withColumn("price_day", col("priceupdateddate").cast("date"))


def export_preview(
    exported: DataFrame, folders: CsvFolders, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Write the earliest rows of an export as one CSV file, indexed from 0, and read it back."""
    sort_columns = ["price_day", *STATION_AND_FUEL_SCHEMA, "price"]
    preview = top_k(
        exported.select(*sort_columns), sort_columns, num_rows, "row_index", start=0
    )
    folders.replace(EXPORT_PREVIEW, preview)
    return folders.read(EXPORT_PREVIEW)


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean reports for tools that only read CSV.

    Overwrites the ``clean_export`` folder and returns the data read back from it. The source file
    column is excluded, and empty strings are read back as null.
    """
    return export_clean_to_csv(
        clean_price_reports(spark, data_dir), CsvFolders(spark, output_dir)
    )


def export_preview_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a preview that is small enough to open in a spreadsheet.

    Writes the full export, then writes its first 100 rows, ordered by day and station, to a single
    file in ``export_preview``. Returns the preview rows.
    """
    folders = CsvFolders(spark, output_dir)
    return export_preview(
        export_clean_to_csv(clean_price_reports(spark, data_dir), folders), folders
    )
