"""Clean raw price reports.

Parsing and filtering are row-level operations. Exact deduplication is the only step that
shuffles, so there are three entry points, in order of increasing cost:

* ``get_valid_reports`` keeps duplicates, for queries whose results they cannot affect.
* ``clean_columns`` deduplicates and returns only the requested columns.
* ``clean_prices`` returns the full clean table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from forecourt.functions.text import (
    parse_cents,
    parse_number,
    parse_integer,
    strip_text,
)
from forecourt.functions.times import (
    jitter_time,
    parse_month_from_filename,
    parse_serial_date,
    parse_timestamp,
)
from forecourt.operators.rows import (
    with_columns_no_pushdown,
    conform_to_schema,
    drop_duplicate_rows,
    filter_range,
    fingerprint,
    require_columns,
    require_fields,
    strip_strings,
)
from forecourt.schemas import (
    CLEAN_REPORT_SCHEMA,
    MAX_PRICE,
    MIN_PRICE,
    RAW_REPORT_SCHEMA,
    STATION_AND_FUEL_SCHEMA,
)
from forecourt.sources.inputs import read_input
from forecourt.sources.store import Table

CLEAN_REPORTS = Table("clean_reports", CLEAN_REPORT_SCHEMA)

REQUIRED_COLUMNS = ("servicestationname", "priceupdateddate", "price")

# Columns that raw reports are clustered by, from coarse to fine. Exact duplicates match on both.
REPORT_ORIGIN_COLUMNS = ("source_file", "address")


@dataclass(frozen=True)
class CleaningRules:
    """Parsing and validation rules for raw reports.

    ``date_formats`` lists Spark datetime patterns to accept besides ISO dates. ``year_marks`` maps
    filename substrings to years; the first match is used. ``day_serials`` enables spreadsheet
    serial dates, and ``price_units`` enables prices with units, such as ``$1.799``.
    """

    min_price: float = MIN_PRICE
    max_price: float = MAX_PRICE
    date_formats: tuple[str, ...] = ()
    year_marks: Mapping[str, int] = field(
        default_factory=lambda: {"2024": 2024, "25": 2025}
    )
    day_serials: bool = False
    price_units: bool = False

    def read_price(self, text: Column) -> Column:
        """Parse a price in cents without a range check; return null if no format matches."""
        number = parse_number(text)
        return coalesce(number, parse_cents(text)) if self.price_units else number

    def read_time(self, text: Column) -> Column:
        """Parse a trimmed string as a timestamp; return null if no format matches."""
        timestamp = parse_timestamp(text, self.date_formats)
        return (
            coalesce(timestamp, parse_serial_date(text))
            if self.day_serials
            else timestamp
        )


DEFAULT_RULES = CleaningRules()


def file_month(source_file: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the first day of the month parsed from a file's URL, or null if there is none."""
    return parse_month_from_filename(source_file, rules.year_marks)


def conform_raw_reports(df: DataFrame) -> DataFrame:
    """Select the nine raw string columns. Missing columns become null, or raise if required."""
    require_columns(df, REQUIRED_COLUMNS)
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = {
        name: lit(None) for name in RAW_REPORT_SCHEMA if name not in existing_columns
    }
    return conform_to_schema(df.withColumns(missing_columns), RAW_REPORT_SCHEMA)


def deduplicate_raw_reports(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates. ``raw`` is also scanned to size its files, so materialize it first."""
    return drop_duplicate_rows(conform_raw_reports(raw), near=REPORT_ORIGIN_COLUMNS)


def parse_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the raw columns into clean, typed columns without dropping any rows.

    Also adds the raw row's ``fingerprint`` and an ``undated`` flag.
    """
    flagged = reports.withColumns(
        {
            "fingerprint": fingerprint(RAW_REPORT_SCHEMA),
            "priceupdateddate": strip_text("priceupdateddate"),
        }
    ).withColumn("undated", expr("coalesce(priceupdateddate, '') = ''"))
    parsed = with_columns_no_pushdown(
        flagged,
        price=rules.read_price(col("price")),
        stated_at=rules.read_time(col("priceupdateddate")),
        filled_day=when(col("undated"), file_month(col("source_file"), rules)),
    )
    imputed_time = jitter_time(col("filled_day"), col("fingerprint.high"))
    return strip_strings(parsed, [*STATION_AND_FUEL_SCHEMA, "source_file"]).withColumns(
        {
            "postcode": parse_integer(col("postcode")),
            "price_day": coalesce(col("stated_at").cast("date"), "filled_day"),
            "priceupdateddate": coalesce("stated_at", imputed_time),
        }
    )


def get_valid_reports(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return parsed reports that have a station, date and in-range price, with ``fingerprint``.

    A missing date is imputed as the first day of the file's month and marked by a null
    ``stated_at``. Rows with unparseable dates are dropped. Exact duplicates are kept. Also supports
    streaming DataFrames.
    """
    non_null_reports = require_fields(
        conform_raw_reports(raw), ["servicestationname", "price"]
    )
    in_range_reports = filter_range(
        parse_reports(non_null_reports, rules),
        "price",
        rules.min_price,
        rules.max_price,
    )
    return require_fields(in_range_reports, ["price_day"]).select(
        *CLEAN_REPORT_SCHEMA, "fingerprint"
    )


def clean_prices(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return valid reports with exact duplicates removed.

    Deduplication compares raw strings, so rows that differ in padding or source file are all kept.
    """
    return conform_to_schema(
        get_valid_reports(deduplicate_raw_reports(raw), rules), CLEAN_REPORT_SCHEMA
    )


def clean_columns(
    raw: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return selected columns of ``clean_prices``, optionally with the raw ``fingerprint``."""
    return get_valid_reports(deduplicate_raw_reports(raw), rules).select(*columns)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw price reports from an input folder."""
    return read_input(spark, folder, "price_reports")


def read_usable(spark: SparkSession, folder: str) -> DataFrame:
    """Read reports from an input folder and apply ``get_valid_reports``."""
    return get_valid_reports(read_reports(spark, folder))


def read_clean_reports(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read and clean reports from an input folder, returning the requested columns."""
    return clean_columns(read_reports(spark, folder), columns)


def clean_price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw text reports into the typed table used by downstream jobs.

    Returns one row per distinct raw report with a station name, a price of 50 to 300 cents and a
    date. ``stated_at`` is null when the date was imputed from the filename.
    """
    return clean_prices(read_reports(spark, data_dir))
