"""Ingest the landed monthly files listed in the portal's catalog into a raw price report table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from forecourt.functions.times import MONTH_NAMES
from forecourt.operators.lookup import join_many_to_many
from forecourt.schemas import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from forecourt.sources.catalog import extract_links, filter_period_links, resolve_landed
from forecourt.sources.decoders.tasks import CSV_EXTENSIONS, WORKBOOK_EXTENSIONS
from forecourt.sources.inputs import read_input
from forecourt.sources.landing import (
    FILE_OUTCOME_SCHEMA,
    LANDED_FILE_SCHEMA,
    Delivery,
    land_files,
    list_landed,
    read_files,
)
from forecourt.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from forecourt.sources.store import Store, Table

log = logging.getLogger(__name__)

LINKED_EXTENSIONS = ("xlsx", "xls", "csv")

RAW_REPORTS = Table("raw_reports", RAW_REPORT_SCHEMA)
FILE_OUTCOMES = Table("file_outcomes", FILE_OUTCOME_SCHEMA)
PENDING_LINKS = Table(
    "pending_links",
    {"page_id": "bigint", "link_no": "int", "href": "string", "file_name": "string"},
)


def build_month_tokens(year: str, month_count: int = 12) -> list[str]:
    """Build link tokens for the first ``month_count`` months: ``january2024``, ``jan2024``, ..."""
    return [
        name[:length] + year
        for name in MONTH_NAMES[:month_count]
        for length in (None, 3)
    ]


# January 2024 to March 2025. Links for 2025 may use a two-digit year.
PERIOD_TOKENS = (
    *build_month_tokens("2024"),
    *build_month_tokens("2025", 3),
    *build_month_tokens("25", 3),
)


def extract_period_links(
    pages: DataFrame, periods: Sequence[str] = PERIOD_TOKENS
) -> DataFrame:
    """Extract the catalog links to monthly files for the given periods."""
    return filter_period_links(extract_links(pages), LINKED_EXTENSIONS, periods)


def build_file_manifest(
    pages: DataFrame, landed_files: DataFrame, periods: Sequence[str] = PERIOD_TOKENS
) -> DataFrame:
    """Mark each link from ``extract_period_links`` as ``cached`` or ``pending``."""
    return resolve_landed(extract_period_links(pages, periods), landed_files)


def ingest_monthly(
    pages: DataFrame,
    landing_dir: str,
    store: Store,
    periods: Sequence[str] = PERIOD_TOKENS,
) -> DataFrame:
    """Read the records of every linked file, with the link as ``source_file``.

    Each file is decoded once and joined to every link that references it. The result is cheap to
    reread. Unreadable files produce no rows and are recorded with a reason in ``file_outcomes``.
    Links to files not yet downloaded are written to ``pending_links``.
    """
    landed_files = list_landed(store.spark, landing_dir).withColumn(
        "file", struct(*LANDED_FILE_SCHEMA)
    )
    manifest = materialize(
        resolve_landed(extract_period_links(pages, periods), landed_files, "file")
    )
    cached_links = manifest.filter(col("status") == "cached")
    delivery = read_files(
        cached_links.select("file.*").distinct(), landing_dir, REPORT_COLUMNS
    )
    pending_links = manifest.filter(col("status") == "pending")
    store.commit(
        replace={FILE_OUTCOMES: delivery.outcomes, PENDING_LINKS: pending_links}
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d links read, %d pending, %d files failed; details are under %s",
            cached_links.count(),
            pending_links.count(),
            store.read(FILE_OUTCOMES).filter(col("status") == "failed").count(),
            store.root,
        )
    links = cached_links.select("file_name", col("href").alias("source_file"))
    linked_records = join_many_to_many(
        delivery.records, links, ["file_name"], delivery.decoded_counts
    )
    return linked_records.select(*RAW_REPORT_SCHEMA)


def unpack_landed_files(spark: SparkSession, folder: str) -> str:
    """Unpack the ``landed_files`` input table into a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_files(read_input(spark, folder, "landed_files"), landing_dir)
    return landing_dir


def _read_landed(
    spark: SparkSession, data_dir: str, extensions: Sequence[str] = ()
) -> Delivery:
    landing_dir = unpack_landed_files(spark, data_dir)
    files = list_landed(spark, landing_dir)
    if extensions:
        files = files.filter(col("extension").isin(*extensions))
    return read_files(files, landing_dir, REPORT_COLUMNS)


def extract_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from the portal's pages, as the first step in file discovery.

    Returns one row per anchor, numbered from 1 within its page. Duplicate links are preserved.
    """
    return extract_links(read_input(spark, data_dir, "catalog_pages"))


def monthly_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required monthly files and their download status.

    Returns one row per link to a CSV or Excel file for January 2024 to March 2025. Its ``status``
    is ``cached`` if a file with exactly that name has landed, and ``pending`` otherwise.
    """
    pages = read_input(spark, data_dir, "catalog_pages")
    return build_file_manifest(pages, read_input(spark, data_dir, "landed_files"))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed CSV files, allowing for schema drift between months.

    Returns one row per record, with raw string values and its ``file_name``. Corrupt files produce
    no rows.
    """
    return _read_landed(spark, data_dir, CSV_EXTENSIONS).records.drop("row_no")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the first sheet of every landed workbook, reading cells as strings as for CSV files.

    Returns one row per non-empty sheet row, with its ``row_no``. Dates are converted to ISO format
    and numbers to their shortest decimal representation. Corrupt workbooks produce no rows.
    """
    return _read_landed(spark, data_dir, WORKBOOK_EXTENSIONS).records


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files need to be redelivered and which have schema drift.

    Returns one row per landed file, with its record count and missing and extra headers if it
    loads, or a failure ``reason`` if it does not.
    """
    return _read_landed(spark, data_dir).outcomes


def ingest_monthly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw price table from the files listed in the catalog.

    Returns one row per link and record, with the link as ``source_file``. Failed files and pending
    links are recorded in separate tables and do not fail the job.
    """
    store = Store(spark, output_dir)
    pages = read_input(spark, data_dir, "catalog_pages")
    with short_lived_scratch(spark):
        raw = ingest_monthly(pages, unpack_landed_files(spark, data_dir), store)
        store.commit(replace={RAW_REPORTS: raw})
    return store.read(RAW_REPORTS)
