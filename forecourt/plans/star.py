"""Load the star schema: a price fact table with sales and address dimensions.

Facts are staged in scratch storage and counted per foreign key and per file in a single pass. Those
counts drive ID assignment and the building, repair and validation of the dimensions. A load is
written only if it passes every check, and its three tables are committed atomically.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, isnull, lit, when, zeroifnull

from forecourt.operators.keys import (
    check_keys,
    count_bad_ids,
    count_facts,
    find_orphans,
)
from forecourt.operators.lookup import Lookup
from forecourt.operators.profiling import build_summary_rows
from forecourt.operators.ranking import number_stored_rows, with_file_positions
from forecourt.operators.rows import conform_to_schema, collect_metrics, union_by_name
from forecourt.plans.cleaning import clean_price_reports, read_clean_reports
from forecourt.plans.geo import address_suburbs, geocode_distinct_addresses, read_places
from forecourt.plans.sales import (
    FUEL_DETAILS,
    SALES_KEY,
    read_sales_members,
    sales_placeholders,
    with_fuel_date,
)
from forecourt.schemas import STATION_AND_FUEL_SCHEMA
from forecourt.session import run_concurrently
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store, Table

FACT_ID = "station_tracking_id"
FACT_VALUES_SCHEMA = {
    **STATION_AND_FUEL_SCHEMA,
    "fuel_date": "date",
    "priceupdateddate": "date",
    "price": "double",
}

FUEL_DATA = Table(
    "fuel_data",
    {FACT_ID: "bigint", **FACT_VALUES_SCHEMA},
    partition_by=("fuel_date",),
    rebalance=False,
    # Snappy compresses sequential IDs poorly.
    compression="zstd",
)
GEO_MAPPING = Table(
    "geo_mapping",
    {"address": "string", "latitude": "decimal(9,6)", "longitude": "decimal(9,6)"},
)

# Load metadata, persisted so that incremental loads do not have to rescan the fact table.
ORPHAN_SALES_KEYS = Table(
    "orphan_sales_keys",
    {
        "load_no": "int",
        "fuelcode": "string",
        "fuel_date": "date",
        "fact_rows": "bigint",
    },
)
LOADED_FILES = Table("loaded_files", {"load_no": "int", "source_file": "string"})
ADDRESS_SUBURBS = Table(
    "address_suburbs", {"address": "string", "suburb": "string"}, merge=address_suburbs
)

# Key of the store note that lists the last fact ID (high-water mark) of each load.
LAST_IDS = "last_ids"


class ConstraintError(ValueError):
    """Raised when a load violates a star schema constraint. Nothing is written."""


@dataclass(frozen=True)
class Star:
    """The fact table and two dimensions of a committed or candidate star schema."""

    facts: DataFrame
    sales: DataFrame
    geo: DataFrame

    @classmethod
    def read(cls, store: Store) -> "Star":
        """Read the latest committed star schema from a store."""
        return cls(
            store.read(FUEL_DATA), store.read(FUEL_DETAILS), store.read(GEO_MAPPING)
        )

    def tables(self) -> dict[Table, DataFrame]:
        """Map each table definition to its DataFrame."""
        return {FUEL_DATA: self.facts, FUEL_DETAILS: self.sales, GEO_MAPPING: self.geo}

    def joined(self) -> DataFrame:
        """Join every fact to the attributes of both dimensions."""
        joined_df = Lookup(self.geo, ["address"]).join_to(self.facts)
        joined_df = Lookup(self.sales, SALES_KEY).join_to(joined_df)
        return joined_df.select(
            *self.facts.columns, "fueltype", "sales", "latitude", "longitude"
        )


@dataclass(frozen=True)
class StagedFacts:
    """Staged facts, with ``source_file`` but no IDs yet, and their row counts per key.

    An ID is the row's index in its file plus that file's offset. ``misplaced_rows`` counts the
    rows in files whose row indexes are not contiguous from 0, since their IDs could collide.
    """

    rows: DataFrame
    row_count: int
    misplaced_rows: int
    per_file: DataFrame
    per_fuel_month: DataFrame
    per_address: DataFrame
    per_source: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "StagedFacts":
        """Compute row counts for ``to_facts`` output. ``df`` must be a scan of Parquet files."""
        keys = [["_file"], list(SALES_KEY), ["address", "suburb"], ["source_file"]]
        key_index = coalesce(
            *[when(grouping(key[0]) == 0, i) for i, key in enumerate(keys)]
        )
        grouped = with_file_positions(df).groupingSets(keys, *chain.from_iterable(keys))
        agg_exprs = F.count("*").alias("fact_rows"), F.max("_row").alias("last")
        counts_df = materialize(grouped.agg(key_index.alias("key_no"), *agg_exprs))
        fact_count = col("fact_rows")
        totals = collect_metrics(
            counts_df.filter(col("key_no") == 0),
            rows=F.sum(fact_count),
            misplaced=F.sum(when(col("last") + 1 != fact_count, fact_count)),
        )
        per_key_dfs = [
            counts_df.filter(col("key_no") == i).select(*key, fact_count)
            for i, key in enumerate(keys)
        ]
        return cls(df, totals["rows"], totals["misplaced"], *per_key_dfs)

    def numbered(self, first_id: int) -> DataFrame:
        """Return the facts with sequential IDs starting at ``first_id``."""
        file_counts_df = self.per_file.withColumnRenamed("fact_rows", "count")
        return number_stored_rows(self.rows, FACT_ID, first_id, file_counts_df)


def to_facts(clean_df: DataFrame) -> DataFrame:
    """Convert clean reports to fact rows, truncating timestamps to dates and adding the month."""
    dated_df = with_fuel_date(clean_df).withColumn("priceupdateddate", col("price_day"))
    return conform_to_schema(dated_df, {**FACT_VALUES_SCHEMA, "source_file": "string"})


def stage_facts(clean_df: DataFrame) -> StagedFacts:
    """Materialize clean reports as staged facts, ready for validation and loading."""
    return StagedFacts.of(materialize(to_facts(clean_df)))


def check_star_constraints(
    fuel_month_counts_df: DataFrame,
    address_counts_df: DataFrame,
    sales_df: DataFrame,
    geo_df: DataFrame,
) -> DataFrame:
    """Return one row per dimension or foreign key constraint, with its violation count.

    The facts are passed as ``count_facts`` results by sales key and by address. A sales dimension
    row with a null in its key counts as a uniqueness violation.
    """

    def build_check(name: str, row_count: Column, is_violation: Column) -> dict:
        return {
            "check_name": name,
            "checked_rows": zeroifnull(F.sum(row_count)),
            "violations": zeroifnull(F.sum(when(is_violation, row_count))),
        }

    dim_count = col("dimension_rows")
    fact_count = col("fact_rows")
    violation_type = col("problem")
    sales_checks = [
        build_check(
            "sales_key_unique",
            dim_count,
            violation_type.isin("repeated_key", "null_key"),
        ),
        build_check("fact_sales_key", fact_count, violation_type == "missing_key"),
    ]
    geo_checks = [
        build_check("geo_key_unique", dim_count, violation_type == "repeated_key"),
        build_check("geo_key_filled", dim_count, violation_type == "null_key"),
        build_check("fact_geo_key", fact_count, violation_type == "missing_key"),
    ]
    result_dfs = [
        build_summary_rows(
            check_keys(fuel_month_counts_df, sales_df, SALES_KEY), sales_checks
        ),
        build_summary_rows(
            check_keys(address_counts_df, geo_df, ["address"]), geo_checks
        ),
        build_summary_rows(
            sales_df, [build_check("sales_type_filled", lit(1), isnull("fueltype"))]
        ),
    ]
    return union_by_name(result_dfs).withColumn("passed", col("violations") == 0)


def require_valid_star(star: Star) -> Star:
    """Return ``star`` if its constraints hold and fact IDs are unique, or raise ``ConstraintError``."""
    count_dfs = [count_facts(star.facts, key) for key in (SALES_KEY, ["address"])]
    checks_df = check_star_constraints(*count_dfs, star.sales, star.geo)
    _require_checks_passed(checks_df, count_bad_ids(star.facts, FACT_ID))
    return star


def _require_checks_passed(checks_df: DataFrame, invalid_id_count: int) -> None:
    violations = {row.check_name: row.violations for row in checks_df.collect()}
    violations["fact_key_unique"] = invalid_id_count
    if failures := [
        f"{name} ({count} rows)" for name, count in sorted(violations.items()) if count
    ]:
        raise ConstraintError(f"load refused: {', '.join(failures)}")


def prepare_load(
    staged: StagedFacts,
    sales_df: DataFrame,
    geo_df: DataFrame,
    load_no: int = 1,
    first_id: int = 1,
) -> tuple[Star, dict[Table, DataFrame]]:
    """Assign fact IDs, repair the sales dimension and validate the load without committing it.

    Fact keys missing from the sales dimension get a placeholder row; any other violation raises
    ``ConstraintError``. Returns the star schema and this load's rows for the metadata tables.
    """

    def add_sales_placeholders() -> tuple[DataFrame, DataFrame]:
        typed_df = materialize(conform_to_schema(sales_df, FUEL_DETAILS.schema))
        missing_keys_df = materialize(
            find_orphans(staged.per_fuel_month, typed_df, SALES_KEY)
        )
        return (
            typed_df.unionByName(sales_placeholders(missing_keys_df)),
            missing_keys_df,
        )

    facts_df, (sales_dim_df, orphans_df), geo_dim_df = run_concurrently(
        staged.rows.sparkSession,
        lambda: staged.numbered(first_id),
        add_sales_placeholders,
        lambda: materialize(conform_to_schema(geo_df, GEO_MAPPING.schema)),
    )
    checks_df = check_star_constraints(
        staged.per_fuel_month, staged.per_address, sales_dim_df, geo_dim_df
    )
    _require_checks_passed(checks_df, staged.misplaced_rows)
    load_no_col = lit(load_no).alias("load_no")
    return Star(facts_df, sales_dim_df, geo_dim_df), {
        ORPHAN_SALES_KEYS: orphans_df.select(load_no_col, "*"),
        LOADED_FILES: staged.per_source.select(load_no_col, "*"),
        ADDRESS_SUBURBS: address_suburbs(staged.per_address),
    }


def load_star(
    staged: StagedFacts, sales_df: DataFrame, geo_df: DataFrame, store: Store
) -> Star:
    """Overwrite the stored star schema and read it back. A rejected load leaves it unchanged."""
    star, metadata_tables = prepare_load(staged, sales_df, geo_df)
    store.commit(
        replace={**star.tables(), **metadata_tables},
        notes={LAST_IDS: [staged.row_count]},
    )
    return Star.read(store)


def load_reports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> Star:
    """Clean the price reports in an input folder and load the fact table and both dimensions."""
    store = Store(spark, output_dir)
    with short_lived_scratch(spark):
        staged, sales_df, places = run_concurrently(
            spark,
            lambda: stage_facts(clean_price_reports(spark, folder)),
            lambda: read_sales_members(spark, folder),
            lambda: read_places(spark, folder),
        )
        return load_star(
            staged,
            sales_df,
            geocode_distinct_addresses(staged.per_address, places),
            store,
        )


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the star schema that analysts query, if all key constraints hold.

    Returns one row per stored fact with its sales figure and coordinates. Fact IDs start at 1 and
    follow no particular order. A violation raises ``ConstraintError`` and changes nothing.
    """
    return load_reports(spark, data_dir, output_dir).joined()


def validate_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the reports against the dimensions as supplied, and load them if they pass.

    Returns one row per constraint, with its violation count. No placeholders are added. The star
    schema is overwritten only if every check passes; a rejected load is never staged.
    """
    sales_df = read_sales_members(spark, data_dir)
    coordinates_df = read_input(spark, data_dir, "address_coords")
    keys_df = with_fuel_date(
        read_clean_reports(spark, data_dir, "address", "fuelcode", "price_day")
    )
    counts_df = materialize(count_facts(keys_df, ["address", *SALES_KEY]))
    checks_df = materialize(
        check_star_constraints(counts_df, counts_df, sales_df, coordinates_df)
    )
    if checks_df.filter(~col("passed")).isEmpty():
        staged = stage_facts(clean_price_reports(spark, data_dir))
        load_star(staged, sales_df, coordinates_df, Store(spark, output_dir))
    return checks_df
