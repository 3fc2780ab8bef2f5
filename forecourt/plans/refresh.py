"""End-to-end pipeline from the catalogue and landed files to export, dimensions and star schema."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, nullif

from forecourt.functions.text import map_values
from forecourt.plans.cleaning import (
    CLEAN_REPORTS,
    DEFAULT_RULES,
    CleaningRules,
    clean_prices,
)
from forecourt.plans.exports import export_clean_to_csv
from forecourt.plans.geo import (
    GEO_DIMENSION,
    add_missing_addresses,
    geocode_distinct_addresses,
    merge_supplied_coordinates,
    read_coordinates_file,
    read_geo_dimension,
    read_places,
)
from forecourt.plans.ingest import (
    PERIOD_TOKENS,
    ingest_monthly,
    build_month_tokens,
    unpack_landed_files,
)
from forecourt.plans.quality import clean_profile, raw_profile
from forecourt.plans.sales import (
    MEASURE_HEADERS,
    SALES_DIMENSION,
    SALES_YEARS,
    read_published_sheet,
    compute_sales_by_fuel,
    to_sales_members,
)
from forecourt.plans.star import LAST_IDS, StagedFacts, Star, prepare_load, to_facts
from forecourt.plans.star_reports import build_price_report
from forecourt.session import run_concurrently
from forecourt.sources.csv_folders import CsvFolders
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshConfig:
    """Input paths, output path and options for a refresh.

    ``data_dir`` contains the catalogue pages, the gazetteer and the sales sheet. Set ``sales_csv``
    to read the published sheet instead, in which case products are named by their published
    headers. Coordinates in ``coordinates_csv`` (address, latitude, longitude) take precedence over
    the gazetteer's.

    Fully written sales and address dimensions in ``output_dir`` are reused, and any missing
    addresses are geocoded for the star schema. Disable ``reuse_dimensions`` when sales figures or
    coordinates have changed. ``source_headings`` writes the export with the source files' headers.
    """

    data_dir: str
    landing_dir: str
    output_dir: str
    sales_csv: str | None = None
    periods: Sequence[str] = PERIOD_TOKENS
    sales_years: Sequence[int] = SALES_YEARS
    rules: CleaningRules = DEFAULT_RULES
    reuse_dimensions: bool = True
    coordinates_csv: str | None = None
    source_headings: bool = False

    def for_months(self, start: date, end: date) -> "RefreshConfig":
        """Return a copy of this config for the months from ``start`` to ``end``, inclusive.

        Updates the link period tokens, the sales years and the years matched in file names. Links
        and file names must then use four-digit years.
        """
        years = range(start.year, end.year + 1)
        periods = []
        for year in years:
            tokens = build_month_tokens(
                str(year), end.month if year == end.year else 12
            )
            skipped_tokens = build_month_tokens(
                str(year), start.month - 1 if year == start.year else 0
            )
            periods += tokens[len(skipped_tokens) :]
        if not periods:
            raise ValueError("the period ends before it begins")
        rules = replace(self.rules, year_marks={str(year): year for year in years})
        return replace(self, periods=periods, sales_years=years, rules=rules)


@dataclass(frozen=True)
class StageResult:
    """The stored output of a completed stage, and whether it was built or reused."""

    name: str
    rows: DataFrame
    built: bool = True

    @property
    def outcome(self) -> str:
        """Return ``built`` or ``reused``."""
        return "built" if self.built else "reused"


def run_refresh_stages(
    spark: SparkSession, config: RefreshConfig
) -> Iterator[StageResult]:
    """Run the refresh, yielding each stage's result once it is written.

    A run can be interrupted at any point. Rerunning with the same configuration produces the same
    tables as an uninterrupted run. The clean table, export and star schema are overwritten only
    after key validation, so a rejected load leaves all three unchanged.
    """
    store = Store(spark, config.output_dir)
    folders = CsvFolders(spark, config.output_dir)
    write_dimension = partial(folders.write_once, force=not config.reuse_dimensions)

    # Decoded files are not kept between runs, so start with the stage that does not need them.
    was_built = write_dimension(
        SALES_DIMENSION, partial(_build_sales_dimension, spark, config)
    )
    sales_df = folders.read(SALES_DIMENSION)
    yield StageResult("sales", sales_df, was_built)

    pages_df = read_input(spark, config.data_dir, "catalog_pages")
    raw_df, places = run_concurrently(
        spark,
        lambda: ingest_monthly(pages_df, config.landing_dir, store, config.periods),
        lambda: read_places(spark, config.data_dir),
    )
    # Materialize so that cleaning, profiling and the preview do not each rejoin records to links.
    raw_df = materialize(raw_df)
    clean_draft = store.draft(CLEAN_REPORTS, clean_prices(raw_df, config.rules))
    staged_facts, profiles = run_concurrently(
        spark,
        lambda: StagedFacts.of(to_facts(clean_draft.rows)),
        lambda: {**raw_profile(raw_df), **clean_profile(clean_draft.rows)},
    )

    def compute_geo_dimension() -> DataFrame:
        geocoded_df = geocode_distinct_addresses(staged_facts.per_address, places)
        if config.coordinates_csv:
            return merge_supplied_coordinates(
                read_coordinates_file(spark, config.coordinates_csv), geocoded_df
            )
        return geocoded_df

    was_built = write_dimension(GEO_DIMENSION, compute_geo_dimension)
    geo_df = read_geo_dimension(folders)
    yield StageResult("geo", geo_df, was_built)

    if not was_built:
        geo_df = add_missing_addresses(geo_df, staged_facts.per_address, places)
    star, metadata_tables = prepare_load(
        staged_facts, to_sales_members(sales_df), geo_df
    )
    tables = {
        CLEAN_REPORTS: clean_draft,
        **profiles,
        **star.tables(),
        **metadata_tables,
    }
    export_df, _ = run_concurrently(
        spark,
        lambda: export_clean_to_csv(clean_draft.rows, folders, config.source_headings),
        lambda: store.commit(
            replace=tables, notes={LAST_IDS: [staged_facts.row_count]}
        ),
    )
    yield StageResult("clean", export_df)
    yield StageResult("star", Star.read(store).facts)


def _build_sales_dimension(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    if not config.sales_csv:
        sheet_df = read_input(spark, config.data_dir, "product_sales")
        return compute_sales_by_fuel(sheet_df, config.sales_years)
    sales_df = compute_sales_by_fuel(
        read_published_sheet(spark, config.sales_csv), config.sales_years
    )
    return sales_df.withColumn("product", map_values(col("product"), MEASURE_HEADERS))


def run_pipeline(spark: SparkSession, config: RefreshConfig) -> list[StageResult]:
    """Run or resume the refresh to completion."""
    stages = []
    with short_lived_scratch(spark):
        for stage in run_refresh_stages(spark, config):
            log.info("stage %s: %s", stage.name, stage.outcome)
            stages.append(stage)
    return stages


def compare_export_with_star(export_df: DataFrame, star: Star) -> DataFrame:
    """Return the fact count, mean price, exported row count and stored coordinates per address.

    CSV does not distinguish empty strings from nulls, so both are grouped into a single row with
    no coordinates.
    """
    address = nullif("address", lit("")).alias("address")
    combined_df = star.facts.select(address, "price", lit(True).alias("is_fact")).union(
        export_df.select(address, lit(None), lit(False))
    )
    counts_df = combined_df.groupBy("address").agg(
        count_if("is_fact").alias("fact_count"),
        avg("price").alias("avg_price"),
        count_if(~col("is_fact")).alias("exported_rows"),
    )
    return counts_df.join(star.geo, "address", "left")


def build_refresh_report(star: Star) -> DataFrame:
    """Build the price report from a stored star schema and add dimension row counts."""
    return build_price_report(star.facts).withColumns(
        {
            "sales_rows": star.sales.select(count("*")).scalar(),
            "geo_rows": star.geo.select(count("*")).scalar(),
            "located_rows": star.geo.select(count("latitude")).scalar(),
        }
    )


def run_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from unpacking the landed files to loading the star schema.

    Returns the fuel ranking computed from the stored facts, with row counts for both dimensions.
    Use ``run_pipeline`` if the files are already in a directory.
    """
    root = Store(spark, output_dir).root
    with short_lived_scratch(spark):
        run_pipeline(
            spark, RefreshConfig(data_dir, unpack_landed_files(spark, data_dir), root)
        )
    return build_refresh_report(Star.read(Store(spark, root)))
