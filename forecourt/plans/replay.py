"""Reprocessing of quarantined reports with more lenient cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.plans.audit import (
    REJECTED_REPORTS,
    validate_reports,
    quarantine_invalid_reports,
)
from forecourt.plans.cleaning import CLEAN_REPORTS, CleaningRules, read_reports
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store

LENIENT_RULES = CleaningRules(
    date_formats=("dd/MM/yyyy[ H:mm]",), day_serials=True, price_units=True
)

# Other rejection reasons do not depend on value formatting.
REPLAYED_REASONS = ("bad_price", "bad_date")


def replay_quarantine(store: Store, rules: CleaningRules = LENIENT_RULES) -> DataFrame:
    """Revalidate quarantined rows with a bad price or date and return the result for each row.

    Recovered rows move from quarantine to the clean table in a single commit, so each moves exactly
    once. The rest have their rejection reason updated. Nothing is written if no result changes.
    """
    rejected_df = store.read(REJECTED_REPORTS)
    reason = col("reason")
    is_replayable = reason.isin(*REPLAYED_REASONS)
    replay_df = rejected_df.filter(is_replayable).withColumnRenamed(
        "reason", "old_reason"
    )
    results_df = materialize(validate_reports(replay_df, rules))
    if not results_df.filter(~reason.eqNullSafe(col("old_reason"))).isEmpty():
        still_rejected_df = results_df.filter(reason.isNotNull()).select(
            "raw.*", reason
        )
        store.commit(
            replace={
                REJECTED_REPORTS: rejected_df.filter(~is_replayable).unionByName(
                    still_rejected_df
                )
            },
            add={CLEAN_REPORTS: results_df.filter(reason.isNull())},
        )
    recovered_columns = ("price_day", "stated_at", "price")
    return results_df.select(
        "raw.source_file",
        "raw.address",
        "raw.fuelcode",
        col("raw.priceupdateddate").alias("raw_date"),
        col("raw.price").alias("raw_price"),
        "old_reason",
        reason.alias("new_reason"),
        *[when(reason.isNull(), col(name)).alias(name) for name in recovered_columns],
    )


def replay_quarantined_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover reports that were rejected only for a nonstandard date or price format.

    Returns one row per report rejected for its price or date. ``new_reason`` is null if the report
    is valid once day-first dates, spreadsheet serial dates and ``c`` or ``$`` units are accepted.
    Those rows move to the stored clean table, and a second replay verifies idempotency.
    """
    store = Store(spark, output_dir)
    with short_lived_scratch(spark):
        quarantine_invalid_reports(read_reports(spark, data_dir), store)
    results_df = replay_quarantine(store)
    version = store.version
    replay_quarantine(store)
    if store.version != version:
        raise RuntimeError("replaying the quarantine again changed the stored tables")
    return results_df
