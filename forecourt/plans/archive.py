"""Archive old months from the live star schema into three matching archive tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from forecourt.operators.rows import union_by_name
from forecourt.plans.sales import FUEL_DETAILS, SALES_KEY
from forecourt.plans.star import (
    FUEL_DATA,
    GEO_MAPPING,
    Star,
    load_reports,
    require_valid_star,
)
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store

DEFAULT_CUTOFF = date(2024, 4, 1)

ARCHIVED_FACTS, ARCHIVED_SALES, ARCHIVED_GEO = ARCHIVE_TABLES = [
    replace(table, name=f"archived_{table.name}")
    for table in (FUEL_DATA, FUEL_DETAILS, GEO_MAPPING)
]


def read_archive(store: Store) -> Star:
    """Read the archive tier of the star schema, which is empty until data has been archived."""
    return Star(*map(store.read, ARCHIVE_TABLES))


def archive_before(store: Store, cutoff: date) -> bool:
    """Archive fact and sales rows dated before ``cutoff`` and return whether any were moved.

    Fact IDs are preserved, and each tier retains the addresses its facts reference. Both tiers are
    validated first, then updated in one atomic commit after the archive is fully written, so every
    fact is always in exactly one tier.
    """
    live = Star.read(store)
    archive = read_archive(store)
    is_old = col("fuel_date") < cutoff
    old_facts = live.facts.filter(is_old)
    old_sales = live.sales.filter(is_old)
    if old_sales.isEmpty() and old_facts.isEmpty():
        return False

    def get_referenced_geo(facts: DataFrame) -> DataFrame:
        return materialize(
            live.geo.join(facts.select("address").distinct(), "address", "semi")
        )

    def build_archive_tier() -> Star:
        sales = _upsert(archive.sales, old_sales, SALES_KEY)
        geo = _upsert(archive.geo, get_referenced_geo(old_facts), ["address"])
        return require_valid_star(Star(archive.facts.union(old_facts), sales, geo))

    def build_live_tier() -> Star:
        facts = live.facts.filter(~is_old)
        return require_valid_star(
            Star(facts, live.sales.filter(~is_old), get_referenced_geo(facts))
        )

    with short_lived_scratch(store.spark):
        new_archive, new_live = run_concurrently(
            store.spark, build_archive_tier, build_live_tier
        )
        store.commit(
            replace={
                ARCHIVED_SALES: new_archive.sales,
                ARCHIVED_GEO: new_archive.geo,
                **new_live.tables(),
            },
            add={ARCHIVED_FACTS: old_facts},
        )
    return True


def _upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return updates.unionByName(existing.join(updates, list(keys), "anti"))


def summarize_tiers(store: Store) -> DataFrame:
    """Return fact and sales counts and mean price per tier and month, plus addresses per tier."""

    def summarize_by_month(tier: str, star: Star) -> DataFrame:
        return (
            union_by_name([star.facts.select("fuel_date", "price"), star.sales])
            .groupBy(lit(tier).alias("tier"), "fuel_date")
            .agg(
                count_if(isnull("fueltype")).alias("fact_count"),
                avg("price").alias("avg_price"),
                count("fueltype").alias("sales_rows"),
            )
            .withColumn("geo_rows", star.geo.select(count("*")).scalar())
        )

    return summarize_by_month("live", Star.read(store)).union(
        summarize_by_month("archive", read_archive(store))
    )


def archive_old_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Archive old months to keep the live star schema small while preserving history.

    Loads the star schema unless it exists in ``output_dir``, archives months before ``cutoff``
    (April 2024 by default), and reruns to verify idempotency. Returns one row per tier and month.
    """
    root = Store(spark, output_dir).root
    if not Store(spark, root).folders(FUEL_DATA):
        load_reports(spark, data_dir, root)
    store = Store(spark, root)
    run_archive = partial(archive_before, store, cutoff)
    if run_archive() and run_archive():
        raise RuntimeError("months that were already archived were archived again")
    return summarize_tiers(store)
