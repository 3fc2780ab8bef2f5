"""Streaming ingestion: landed files to raw records, raw to clean reports, and updates to facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.text import strip_text, url_basename
from forecourt.functions.times import month_start
from forecourt.operators.keys import count_facts, find_orphans
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import fingerprint
from forecourt.plans.cleaning import (
    CLEAN_REPORTS,
    DEFAULT_RULES,
    CleaningRules,
    conform_raw_reports,
    read_reports,
    get_valid_reports,
)
from forecourt.plans.feed import read_updates
from forecourt.plans.geo import geocode, read_places
from forecourt.plans.ingest import FILE_OUTCOMES
from forecourt.plans.sales import (
    FUEL_DETAILS,
    PLACEHOLDER_VALUES,
    SALES_KEY,
    read_sales_members,
    require_unique_members,
    sales_placeholders,
)
from forecourt.schemas import (
    COORDINATES_SCHEMA,
    RAW_REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_TEXT_SCHEMA,
)
from forecourt.sources.inputs import read_input
from forecourt.sources.landing import (
    describe_landed,
    land_files,
    list_landed,
    read_files,
)
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store, Table
from forecourt.streaming.feeds import (
    DEFAULT_DELIVERY_COUNT,
    backfill,
    assign_delivery_number,
    deduplicate_across_batches,
    build_valid_updates_writer,
)
from forecourt.streaming.sinks import TableWrites, run_available_now, build_store_writer

# A backlog of landed files is processed in micro-batches of about this size.
MAX_BATCH_BYTES = 256 * 1024**3

LANDED_RECORDS = Table("landed_records", {"file_name": "string", **REPORT_TEXT_SCHEMA})
LANDED_OUTCOMES = Table("landed_outcomes", FILE_OUTCOMES.schema)
SEEN_REPORT_FINGERPRINTS = Table(
    "seen_reports",
    {"source_file": "string", "fingerprint": "struct<high: bigint, low: bigint>"},
    order_by=("source_file",),
)
UPDATE_FACTS = Table(
    "update_facts",
    {
        "update_id": "bigint",
        "address": "string",
        "fuelcode": "string",
        "fuel_date": "date",
        "price": "double",
        **COORDINATES_SCHEMA,
        "match_level": "string",
        "fueltype": "string",
        "sales": "decimal(10,2)",
    },
)


def build_landed_files_writer(landing_dir: str, store: Store) -> DataStreamWriter:
    """Build a writer that appends each landed file's records and ingestion outcome exactly once.

    Spark's file source is used only to discover the names and sizes of new files. It skips empty
    files and names that begin with ``_`` or a dot. Those are picked up by a single directory
    listing when this writer is built, that is, each time the stream starts.
    """
    spark = store.spark

    def parse_files(files_df: DataFrame) -> TableWrites:
        parsed = read_files(files_df, landing_dir, REPORT_COLUMNS)
        return {LANDED_RECORDS: parsed.records, LANDED_OUTCOMES: parsed.outcomes}

    with short_lived_scratch(spark):
        is_empty = col("byte_count") == 0
        skipped_df = list_landed(spark, landing_dir).filter(
            is_empty | _is_hidden("stored_name")
        )
        processed_df = store.read(LANDED_OUTCOMES).filter(
            is_empty | _is_hidden("file_name")
        )
        unprocessed_df = materialize(skipped_df.join(processed_df, "file_name", "anti"))
        if not unprocessed_df.isEmpty():
            store.commit(add=parse_files(unprocessed_df))

    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .option("maxFileAge", "36500d")
        .load(landing_dir)
        .select(url_basename(col("path")), "length")
        .toDF("stored_name", "byte_count")
    )
    return build_store_writer(
        new_files_df,
        store,
        "landed_files",
        lambda batch_df: parse_files(describe_landed(batch_df, landing_dir)),
    )


def _is_hidden(column_name: str) -> Column:
    return col(column_name).startswith("_") | col(column_name).startswith(".")


def clean_reports_writer(
    raw: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Build a writer that appends clean reports, deduplicated across batches.

    Fingerprints are persisted, so duplicates are dropped no matter how late they arrive.
    """
    process_batch = deduplicate_across_batches(
        store,
        SEEN_REPORT_FINGERPRINTS,
        CLEAN_REPORTS,
        prepare=lambda new_df: get_valid_reports(new_df, rules),
        derived={
            "source_file": strip_text("source_file"),
            "fingerprint": fingerprint(RAW_REPORT_SCHEMA),
        },
    )
    return build_store_writer(
        conform_raw_reports(raw), store, "clean_reports", process_batch
    )


def build_update_facts_writer(
    updates: DataFrame, store: Store, places_lookup: Lookup, members_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends updates as facts enriched with coordinates and sales.

    ``members_df`` initializes the sales dimension if it does not exist yet. To preserve referential
    integrity, a placeholder for a new fuel and month is committed atomically with the first facts
    that reference it.
    """
    store.initialize(FUEL_DETAILS, lambda: require_unique_members(members_df))
    sales_lookup = Lookup(store.read(FUEL_DETAILS), SALES_KEY)
    is_matched = isnotnull("fueltype")
    columns_with_defaults = {
        name: when(is_matched, col(name)).otherwise(value)
        for name, value in PLACEHOLDER_VALUES.items()
    }

    def process_batch(batch_df: DataFrame) -> TableWrites:
        facts_df = batch_df.withColumn(
            "fuel_date", month_start(col("priceupdateddate"))
        )
        orphans_df = find_orphans(
            count_facts(facts_df, SALES_KEY), store.read(FUEL_DETAILS), SALES_KEY
        )
        placeholders_df = materialize(sales_placeholders(orphans_df))
        enriched_df = sales_lookup.join_to(
            geocode(facts_df, places_lookup)
        ).withColumns(columns_with_defaults)
        if placeholders_df.isEmpty():
            return {UPDATE_FACTS: enriched_df}
        return {UPDATE_FACTS: enriched_df, FUEL_DETAILS: placeholders_df}

    return build_valid_updates_writer(
        updates, store, "update_facts", process_batch, "suburb"
    )


def stream_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each file as it arrives, without waiting for the catalogue.

    The archived files are replayed in three deliveries, restarting the stream after each. Returns
    ``landed_records``; every file's outcome is stored in ``landed_outcomes``.
    """
    store = Store(spark, output_dir)
    landing_dir = f"{store.root}/landing"
    files_df = read_input(spark, data_dir, "landed_files")
    delivery_col = assign_delivery_number(files_df, "landed_at", DEFAULT_DELIVERY_COUNT)
    for delivery_number in range(DEFAULT_DELIVERY_COUNT):
        land_files(files_df.filter(delivery_col == delivery_number), landing_dir)
        store = Store(spark, store.root)
        run_available_now(spark, build_landed_files_writer(landing_dir, store))
    return store.read(LANDED_RECORDS)


def stream_clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw reports incrementally as they arrive.

    Returns ``clean_reports``, which matches a batch run over the whole table regardless of
    micro-batch boundaries.
    """
    store = backfill(read_reports(spark, data_dir), clean_reports_writer, output_dir)
    return store.read(CLEAN_REPORTS)


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich live price updates as they arrive.

    Returns ``update_facts``: deduplicated valid updates with coordinates and sales. Months and fuel
    codes missing from the sales sheet are added to ``fuel_details`` as placeholders.
    """
    places_lookup = read_places(spark, data_dir)
    members_df = read_sales_members(spark, data_dir)

    def build_writer(updates: DataFrame, store: Store) -> DataStreamWriter:
        return build_update_facts_writer(updates, store, places_lookup, members_df)

    return backfill(read_updates(spark, data_dir), build_writer, output_dir).read(
        UPDATE_FACTS
    )
