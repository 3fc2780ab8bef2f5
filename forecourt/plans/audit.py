"""Audit report cleaning for rejected rows, imputed values and remaining duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    last_day,
    lit,
    struct,
    when,
    xxhash64,
)

from forecourt.operators.profiling import build_summary_rows
from forecourt.operators.rows import (
    POSITION_COLUMN,
    count_duplicates,
    in_groups,
    is_empty_row,
    repeat_rows,
    require_fields,
)
from forecourt.plans.cleaning import (
    CLEAN_REPORTS,
    DEFAULT_RULES,
    REPORT_ORIGIN_COLUMNS,
    CleaningRules,
    conform_raw_reports,
    clean_price_reports,
    file_month,
    parse_reports,
    read_reports,
)
from forecourt.schemas import (
    CLEAN_REPORT_SCHEMA,
    RAW_REPORT_SCHEMA,
    REPORT_COLUMNS,
    STATION_AND_FUEL_SCHEMA,
)
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store, Table

REJECTED_REPORTS = Table("rejected_reports", {**RAW_REPORT_SCHEMA, "reason": "string"})


def validate_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each raw row independently against the cleaning rules.

    Returns the clean columns plus ``raw``, the original row, and the rejection ``reason``, which
    is null for valid reports.
    """
    flagged = reports.withColumns(
        {"raw": struct(*RAW_REPORT_SCHEMA), "is_empty": is_empty_row(REPORT_COLUMNS)}
    )
    in_range = col("price").between(rules.min_price, rules.max_price)
    reason = (
        when(col("is_empty"), "empty_row")
        .when(isnull("price") | ~in_range, "bad_price")
        .when(isnull("stated_at") & ~col("undated"), "bad_date")
        .when(isnull("price_day"), "no_file_month")
        .when(isnull("raw.servicestationname"), "no_station")
    )
    return parse_reports(flagged, rules).withColumn("reason", reason)


def _validate_distinct_reports(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Run ``validate_reports`` on distinct raw rows, with their occurrence count in ``copies``."""
    return validate_reports(
        count_duplicates(conform_raw_reports(raw), near=REPORT_ORIGIN_COLUMNS), rules
    )


def quarantine_invalid_reports(
    raw: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Write each raw row either to the clean table or, unchanged, to the rejected table."""
    copies, reason = col("copies"), col("reason")
    dropped_row = when(reason.isNotNull() | (copies > 1), col("raw")).alias("dropped")
    validated = _validate_distinct_reports(raw, rules)
    validated = materialize(
        validated.select(*CLEAN_REPORT_SCHEMA, copies, reason, dropped_row)
    )
    # One copy gets the validation result and the rest are rejected as duplicates, except that
    # every copy of an empty row is rejected as empty.
    validated_count = when(reason == "empty_row", copies).otherwise(1)
    rejection_counts = array(
        struct(reason, when(reason.isNotNull(), validated_count).alias("times")),
        struct(
            lit("repeated_row").alias("reason"),
            (copies - validated_count).alias("times"),
        ),
    )
    rejected = require_fields(validated, ["dropped"]).select(
        "dropped.*", inline(rejection_counts)
    )
    store.commit(
        replace={
            CLEAN_REPORTS: validated.filter(reason.isNull()),
            REJECTED_REPORTS: repeat_rows(rejected, "times"),
        }
    )


def audit_cleaning_stages(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count input rows, output rows and remaining null dates per cleaning stage in one pass."""
    validated = _validate_distinct_reports(raw, rules).select(
        "copies",
        coalesce("reason", lit("kept")).alias("reason"),
        isnull("raw.priceupdateddate").alias("null_date"),
    )
    copies = col("copies")
    reason = col("reason")
    null_date = col("null_date")
    is_non_empty = reason != "empty_row"
    valid_price_weight = when(is_non_empty & (reason != "bad_price"), 1)
    # Maps each stage to (output rows per distinct row, whether the date is null after the stage).
    stages = {
        "drop_empty": (when(is_non_empty, copies), null_date),
        "drop_repeats": (when(is_non_empty, 1), null_date),
        "price_range": (valid_price_weight, null_date),
        "fill_dates": (valid_price_weight, reason == "no_file_month"),
        "parse_dates": (valid_price_weight, reason.isin("no_file_month", "bad_date")),
        "require_fields": (when(reason == "kept", 1), lit(False)),
    }
    summary_rows, rows_in = [], _sum_or_zero(copies)
    for stage_no, (stage, (weight, is_date_null)) in enumerate(stages.items(), start=1):
        rows_out = _sum_or_zero(weight)
        summary_rows.append(
            {
                "stage_no": stage_no,
                "stage": stage,
                "rows_in": rows_in,
                "rows_out": rows_out,
                "null_dates": _sum_or_zero(when(is_date_null, weight)),
            }
        )
        rows_in = rows_out
    return build_summary_rows(validated, summary_rows)


def compute_file_quality_metrics(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's clean rows, imputed dates and reports dated outside its month."""
    validated = _validate_distinct_reports(raw, rules).select(
        "copies",
        "source_file",
        isnull("reason").alias("kept"),
        when(isnull("reason"), col("stated_at").cast("date")).alias("day"),
    )
    day = col("day")
    clean_rows = col("clean_rows")
    return (
        validated.groupBy(struct("source_file", "day").alias("file_day"))
        .agg(F.sum("copies").alias("raw_rows"), count_if("kept").alias("clean_rows"))
        .select("file_day.*", "raw_rows", "clean_rows")
        .withColumn("file_month", file_month(col("source_file"), rules))
        .groupBy("source_file", "file_month")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(clean_rows).alias("clean_rows"),
            _sum_or_zero(when(day.isNull(), clean_rows)).alias("filled_rows"),
            _sum_or_zero(when(day < col("file_month"), clean_rows)).alias(
                "earlier_rows"
            ),
            _sum_or_zero(when(day > last_day("file_month"), clean_rows)).alias(
                "later_rows"
            ),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def find_duplicate_reports(clean: DataFrame) -> DataFrame:
    """Find dated reports that are duplicates after cleaning, with occurrence and file counts."""
    key_columns = [*STATION_AND_FUEL_SCHEMA, "stated_at", "price"]
    dated = materialize(
        require_fields(clean, ["stated_at"]).select(*key_columns, "source_file")
    )
    report = struct(*key_columns)

    def summarize_duplicates(df: DataFrame) -> DataFrame:
        per_file = count_duplicates(
            df.select(POSITION_COLUMN, report.alias("report"), "source_file")
        )
        return (
            # min() on a string forces a sort-based aggregation; a leading hash makes it cheap.
            per_file.groupBy(xxhash64("report"), POSITION_COLUMN, "report")
            .agg(
                F.sum("copies").alias("copies"),
                count("source_file").alias("file_count"),
                F.min("source_file").alias("first_file"),
            )
            .filter(col("copies") > 1)
            .select("report.*", "copies", "file_count", "first_file")
        )

    return in_groups(dated, ["address", report], summarize_duplicates)


def cleaning_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and clean row counts.

    Returns one row for each of the six stages, with its input and output row counts and the number
    of dates still null afterwards.
    """
    return audit_cleaning_stages(read_reports(spark, data_dir))


def quarantine_rejected_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows rejected by cleaning so they can be fixed at the source.

    Returns each rejected raw row, unchanged, with the first ``reason`` that applies. Clean rows
    are written in the same commit, and the two tables together account for every input row.
    """
    store = Store(spark, output_dir)
    with short_lived_scratch(spark):
        quarantine_invalid_reports(read_reports(spark, data_dir), store)
    return store.read(REJECTED_REPORTS)


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source files to identify publishers that send low-quality or misdated data.

    Returns one row per file, with its date range and counts of raw rows, clean rows, imputed dates
    and reports dated before or after its month.
    """
    return compute_file_quality_metrics(read_reports(spark, data_dir))


def surviving_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates that remain after exact deduplication.

    Returns one row per dated report that occurs more than once after cleaning, with occurrence and
    file counts. Typical causes are reissued files and differences in whitespace padding.
    """
    return find_duplicate_reports(clean_price_reports(spark, data_dir))
