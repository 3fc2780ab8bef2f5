"""Incrementally load new files into the star schema without rewriting existing facts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, year, zeroifnull

from forecourt.functions.text import strip_text
from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import (
    build_pushdown_filter,
    drop_duplicate_rows,
    fingerprint,
    strip_strings,
)
from forecourt.plans.cleaning import clean_prices, file_month, read_reports
from forecourt.plans.geo import geocode_distinct_addresses, read_places
from forecourt.plans.sales import FUEL_DETAILS, SALES_KEY, read_sales_members
from forecourt.plans.star import (
    ADDRESS_SUBURBS,
    FACT_ID,
    FUEL_DATA,
    GEO_MAPPING,
    LAST_IDS,
    LOADED_FILES,
    ORPHAN_SALES_KEYS,
    prepare_load,
    stage_facts,
)
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store

# The initial load covers files up to and including this year, plus those with no month in the name.
INITIAL_LOAD_YEAR = 2024


def find_new_files(raw: DataFrame, store: Store) -> DataFrame:
    """Return the distinct, untrimmed ``source_file`` values that have not been loaded yet."""
    files = drop_duplicate_rows(raw.select("source_file"))
    loaded_files = store.read(LOADED_FILES).select(col("source_file").alias("loaded"))
    return files.join(
        loaded_files, strip_text("source_file").eqNullSafe(col("loaded")), "anti"
    )


def filter_reports_by_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Filter raw reports to a materialized set of ``source_file`` names, using predicate pushdown.

    Joining on a fingerprint of the name allows several times as many names to be broadcast. If the
    join requires a shuffle, the result is materialized so that it stays cheap to reread.
    """
    candidates = raw.filter(build_pushdown_filter(files, "source_file"))
    name_hash = fingerprint(["source_file"]).alias("file")
    file_lookup = Lookup(files.select(name_hash), ["file"])
    reports = file_lookup.join_to(candidates.select("*", name_hash), "semi").drop(
        "file"
    )
    return reports if file_lookup.is_small else materialize(reports)


def append_reports(
    raw: DataFrame,
    members: DataFrame,
    places: Lookup,
    store: Store,
    wanted_files: Column | None = None,
) -> int:
    """Clean and append raw reports from new files, and return the number of facts added.

    ``wanted_files`` is an optional predicate on ``source_file``. Fact IDs stay contiguous, and the
    resulting dimensions match those of a full load. Files are marked as loaded in the same commit
    as their facts, so the call is idempotent.
    """
    with short_lived_scratch(store.spark):
        new_files = materialize(find_new_files(raw, store))
        if wanted_files is not None:
            new_files = new_files.filter(wanted_files)
        if store.notes.get(LAST_IDS) and new_files.isEmpty():
            return 0
        return _append_files(new_files, raw, members, places, store)


def _append_files(
    new_files: DataFrame,
    raw: DataFrame,
    members: DataFrame,
    places: Lookup,
    store: Store,
) -> int:
    """Load the new files in one commit and return the number of facts added.

    Only addresses in these files are geocoded. A new suburb can change the coordinates of an
    existing address.
    """
    last_ids = store.notes.get(LAST_IDS, [])
    load_no = len(last_ids) + 1
    max_fact_id = max(last_ids, default=0)
    staged = stage_facts(clean_prices(filter_reports_by_files(raw, new_files)))
    retained_members = store.read(FUEL_DETAILS).join(members, list(SALES_KEY), "anti")
    affected_addresses = staged.per_address.select("address").distinct()
    existing_pairs = store.read(ADDRESS_SUBURBS).join(
        affected_addresses, "address", "semi"
    )
    star, control_tables = prepare_load(
        staged,
        members.unionByName(retained_members),
        geocode_distinct_addresses(
            existing_pairs.unionByName(staged.per_address.drop("fact_rows")), places
        ),
        load_no,
        first_id=max_fact_id + 1,
    )
    unchanged_geo = store.read(GEO_MAPPING).join(star.geo, "address", "anti")
    # Mark every file as loaded, even if none of its reports passed cleaning.
    processed_files = strip_strings(new_files).distinct()
    control_tables[LOADED_FILES] = processed_files.withColumn("load_no", lit(load_no))
    store.commit(
        replace={
            FUEL_DETAILS: star.sales,
            GEO_MAPPING: star.geo.unionByName(unchanged_geo),
        },
        add={FUEL_DATA: star.facts, **control_tables},
        notes={LAST_IDS: [*last_ids, max_fact_id + staged.row_count]},
    )
    return staged.row_count


def summarize_loads(store: Store) -> DataFrame:
    """Compute the fact count, mean price and new placeholder count per load and month.

    Each row also includes the fact ID range of the entire load.
    """
    last_ids = store.notes.get(LAST_IDS) or [0]
    load_no = coalesce(
        *[
            when(col(FACT_ID) <= last_id, number)
            for number, last_id in enumerate(last_ids, start=1)
        ]
    )
    placeholder_counts = (
        store.read(ORPHAN_SALES_KEYS)
        .groupBy("load_no", "fuel_date")
        .agg(count("fuelcode").alias("new_placeholders"))
    )
    load_window = Window.partitionBy("load_no")
    return (
        store.read(FUEL_DATA)
        .groupBy(load_no.alias("load_no"), "fuel_date")
        .agg(
            count("*").alias("fact_count"),
            avg("price").alias("avg_price"),
            F.min(FACT_ID).alias("first_id"),
            F.max(FACT_ID).alias("last_id"),
        )
        .join(placeholder_counts, ["load_no", "fuel_date"], "left")
        .select(
            "load_no",
            "fuel_date",
            "fact_count",
            "avg_price",
            zeroifnull("new_placeholders").alias("new_placeholders"),
            F.min("first_id").over(load_window).alias("first_id"),
            F.max("last_id").over(load_window).alias("last_id"),
        )
    )


def append_new_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new monthly files to the star schema without a full reload.

    Loads files through ``INITIAL_LOAD_YEAR``, then the rest, then reruns the load to verify
    idempotency. Returns one row per load and month, with its fact count, new placeholder count and
    the load's ID range.
    """
    store = Store(spark, output_dir)
    members = read_sales_members(spark, data_dir)
    places = read_places(spark, data_dir)
    append = partial(
        append_reports, read_reports(spark, data_dir), members, places, store
    )
    file_year = year(file_month(col("source_file")))

    append(wanted_files=zeroifnull(file_year) <= INITIAL_LOAD_YEAR)
    append()
    if append():
        raise RuntimeError("files that were already loaded were loaded again")
    return summarize_loads(store)
