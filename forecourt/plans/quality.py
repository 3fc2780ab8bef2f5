"""Data profiling and sampling of the price reports, before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least, lit, zeroifnull

from forecourt.operators.lookup import Lookup
from forecourt.operators.profiling import (
    QUARTILES,
    find_missing_value_rows,
    profile_column_quality,
    describe_numeric,
    profile_columns,
    build_summary_rows,
    value_counts,
)
from forecourt.operators.ranking import random_order, sample_n, top_k_per_group
from forecourt.operators.rows import (
    drop_empty_rows,
    collect_metrics,
    require_fields,
    strip_strings,
    union_by_name,
)
from forecourt.plans.cleaning import (
    clean_price_reports,
    deduplicate_raw_reports,
    file_month,
    read_clean_reports,
    read_reports,
)
from forecourt.plans.sales import SALES_KEY, with_fuel_date
from forecourt.schemas import RAW_REPORT_SCHEMA, STATION_AND_FUEL_SCHEMA
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store, Table

# Placeholder values that publishers use for a missing date.
DATE_PLACEHOLDERS = ("--", "-", "null", "n/a", "na", "0")

PREVIEW_ROWS = 10
SAMPLE_ROWS = 5
STRATUM_SAMPLE_ROWS = 20
SAMPLE_SEED = 42

# Oversampling factor: each stratum is prefiltered to about this multiple of the sample size.
_STRATUM_MARGIN = 20

_COLUMN_METADATA_SCHEMA = {
    "column_name": "string",
    "column_no": "int",
    "data_type": "string",
}

RAW_PREVIEW = Table("raw_preview", RAW_REPORT_SCHEMA)
RAW_PROFILE = Table(
    "raw_profile",
    {
        **_COLUMN_METADATA_SCHEMA,
        "row_count": "bigint",
        "column_count": "int",
        "null_count": "bigint",
    },
)
CLEAN_COLUMNS = Table(
    "clean_columns", {**_COLUMN_METADATA_SCHEMA, "null_count": "bigint"}
)
CLEAN_PROFILE = Table(
    "clean_profile", {"section": "string", "metric": "string", "metric_value": "double"}
)


def raw_profile(raw_df: DataFrame) -> dict[Table, DataFrame]:
    """Return the raw table's profile (shape, types and null counts) and a ten-row preview."""
    return {
        RAW_PROFILE: profile_columns(raw_df),
        RAW_PREVIEW: raw_df.limit(PREVIEW_ROWS),
    }


def clean_profile(clean_df: DataFrame) -> dict[Table, DataFrame]:
    """Return the clean table's column metadata and a summary by section and metric.

    The reports are scanned once. All metrics are derived from counts per fuel code and price.
    """
    dtypes = dict(clean_df.select(*RAW_REPORT_SCHEMA).dtypes)
    null_counts = [count_if(isnull(name)).alias(f"null_{name}") for name in dtypes]
    counts_df = materialize(
        clean_df.groupBy("fuelcode", "price").agg(
            count("*").alias("rows"), *null_counts
        )
    )
    columns_df = build_summary_rows(
        counts_df,
        [
            {
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
                "null_count": zeroifnull(F.sum(f"null_{name}")),
            }
            for position, (name, data_type) in enumerate(dtypes.items(), start=1)
        ],
    )
    price_stats_df = describe_numeric(counts_df, "price", weight="rows").agg(
        zeroifnull(F.max("count")).cast("double").alias("count"),
        *[
            F.max(name).alias(name)
            for name in ("mean", "std", "min", *QUARTILES, "max")
        ],
    )
    sections = {
        "shape": counts_df.agg(lit("rows"), zeroifnull(F.sum("rows"))),
        "nulls": columns_df.select("column_name", "null_count"),
        "price": price_stats_df.unpivot([], None, "metric", "metric_value"),
        "fuelcode": value_counts(counts_df, "fuelcode", weight="rows"),
    }
    summary_df = union_by_name(
        metrics_df.toDF("metric", "metric_value").withColumn("section", lit(section))
        for section, metrics_df in sections.items()
    )
    return {CLEAN_COLUMNS: columns_df, CLEAN_PROFILE: summary_df}


def extract_raw_dates(raw_df: DataFrame, *other_columns: str) -> DataFrame:
    """Select and trim the date string and ``other_columns`` of distinct, non-empty raw reports."""
    columns = ["priceupdateddate", *other_columns]
    reports_df = drop_empty_rows(raw_df, ignore=["source_file"])
    return strip_strings(deduplicate_raw_reports(reports_df).select(*columns))


def sample_by_fuel_and_month(
    reports_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` reports per fuel and month by fingerprint.

    Only the leading rows of each stratum's random order are sorted. If that yields too few rows,
    the full input is ranked instead.
    """
    output_columns = [
        name for name in reports_df.columns if name not in ("fingerprint", "fuelcode")
    ]
    strata_df = with_fuel_date(materialize(require_fields(reports_df, ["fuelcode"])))
    sort_keys = random_order(["fingerprint"], seed)
    sizes_df = materialize(
        strata_df.groupBy(*SALES_KEY).agg(count("*").alias("stratum_rows"))
    )
    with_sizes_df = Lookup(sizes_df, SALES_KEY, frequency="stratum_rows").join_to(
        strata_df, "inner"
    )
    approx_rank = (sort_keys[0] / 2.0**64 + 0.5) * col("stratum_rows")
    candidates_df = with_sizes_df.filter(approx_rank <= _STRATUM_MARGIN * sample_size)
    sample_df = materialize(
        top_k_per_group(candidates_df, SALES_KEY, sort_keys, sample_size, "sample_no")
    )
    if (
        sample_df.count()
        < collect_metrics(sizes_df, due=F.sum(least("stratum_rows", lit(sample_size))))[
            "due"
        ]
    ):
        sample_df = top_k_per_group(
            with_sizes_df, SALES_KEY, sort_keys, sample_size, "sample_no"
        )
    return sample_df.select(*SALES_KEY, "sample_no", "stratum_rows", *output_columns)


def profile_raw_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw reports before any transformation.

    Returns one row per column, with its type, its null count and the table size. A ten-row preview
    is stored as ``raw_preview``.
    """
    store = Store(spark, output_dir)
    store.commit(replace=raw_profile(read_reports(spark, data_dir)))
    return store.read(RAW_PROFILE)


def profile_clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the reports after cleaning.

    Returns one row per ``section`` and ``metric``: the row count, null counts per column, price
    statistics and counts per fuel code. The column types are stored as ``clean_columns``.
    """
    store = Store(spark, output_dir)
    store.commit(replace=clean_profile(clean_price_reports(spark, data_dir)))
    return store.read(CLEAN_PROFILE)


def source_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month inferred from each file's URL for review, since URLs can be misleading.

    Returns one row per raw ``source_file`` value, with its raw row count. The inferred month is
    used to impute missing report dates.
    """
    raw_df = read_reports(spark, data_dir)
    file_counts_df = raw_df.groupBy("source_file").agg(count("*").alias("row_count"))
    month = file_month(col("source_file")).alias("file_month")
    return file_counts_df.select("source_file", month, "row_count")


def date_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing dates in the deduplicated raw reports.

    Returns a single row with counts of null, blank and placeholder dates, regardless of price
    validity. Placeholder matching is case-insensitive.
    """
    dates_df = extract_raw_dates(read_reports(spark, data_dir))
    return profile_column_quality(dates_df, "priceupdateddate", DATE_PLACEHOLDERS)


def bad_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace missing dates back to their source files.

    Returns one row per distinct raw report whose date is null, blank or a lowercase placeholder.
    """
    dates_df = extract_raw_dates(read_reports(spark, data_dir), "source_file")
    return find_missing_value_rows(dates_df, "priceupdateddate", DATE_PLACEHOLDERS)


def sample_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five clean reports for manual review.

    Sampling is uniform, and deterministic for a given input.
    """
    output_columns = [*STATION_AND_FUEL_SCHEMA, "price_day", "price", "source_file"]
    reports_df = read_clean_reports(spark, data_dir, "fingerprint", *output_columns)
    raw_count = read_reports(spark, data_dir).count()
    sample_df = sample_n(
        reports_df, SAMPLE_ROWS, SAMPLE_SEED, ["fingerprint"], "sample_no", raw_count
    )
    return sample_df.drop("fingerprint")


def stratified_report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified audit sample that represents rare and common fuels equally.

    Returns twenty reports per fuel code and month, or the whole stratum if it is smaller, with the
    stratum size. The sample is deterministic for a given input.
    """
    output_columns = ["address", "price_day", "price", "source_file"]
    reports_df = read_clean_reports(
        spark, data_dir, "fingerprint", "fuelcode", *output_columns
    )
    return sample_by_fuel_and_month(reports_df, STRATUM_SAMPLE_ROWS, SAMPLE_SEED)
