"""Build the address dimension by geocoding stations against a gazetteer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from forecourt.functions.sphere import has_valid_coordinates, to_cartesian
from forecourt.functions.text import parse_number
from forecourt.operators.keys import check_keys, count_facts
from forecourt.operators.lookup import Lookup, lookup_with_fallback
from forecourt.operators.rows import drop_duplicate_rows, require_fields
from forecourt.operators.spelling import find_fuzzy_matches
from forecourt.plans.cleaning import read_clean_reports, read_usable
from forecourt.schemas import COORDINATES_SCHEMA
from forecourt.sources.csv_folders import CsvFolders, CsvTable
from forecourt.sources.inputs import read_input
from forecourt.sources.landing import read_by_position
from forecourt.sources.scratch import materialize, short_lived_scratch
from forecourt.sources.store import Store, Table

MAX_EDIT_DISTANCE = 4

GEO_DIMENSION = CsvTable(
    "geo_dimension",
    {"address": "string", **COORDINATES_SCHEMA, "match_level": "string"},
)
KNOWN_COORDINATES = Table(
    "known_coordinates",
    {"address": "string", **COORDINATES_SCHEMA, "merge_action": "string"},
)


def usable_places(gazetteer: DataFrame) -> Lookup:
    """Build an exact-match lookup of the gazetteer entries with valid coordinates."""
    return Lookup(
        gazetteer.filter(has_valid_coordinates()).select("place", *COORDINATES_SCHEMA),
        ["place"],
    )


def read_places(spark: SparkSession, folder: str) -> Lookup:
    """Read an input folder's gazetteer as a ``usable_places`` lookup."""
    return usable_places(read_input(spark, folder, "gazetteer"))


def geocode(df: DataFrame, places: Lookup) -> DataFrame:
    """Add coordinates and ``match_level``, matching on address and falling back to suburb."""
    return lookup_with_fallback(df, places, ["address", "suburb"], "match_level")


def address_suburbs(reports: DataFrame) -> DataFrame:
    """Return the distinct address and suburb pairs, to avoid repeated lookups."""
    return drop_duplicate_rows(
        require_fields(reports, ["address"]).select("address", "suburb")
    )


def geocode_distinct_addresses(reports: DataFrame, places: Lookup) -> DataFrame:
    """Geocode the reported addresses, returning one row per address.

    Uses the exact match if there is one, then the first matching suburb in sort order. Unmatched
    addresses have null coordinates.
    """
    geocoded = geocode(address_suburbs(reports), places)
    sort_key = struct(isnull("latitude"), "suburb")
    best_match = min_by(struct(*COORDINATES_SCHEMA, "match_level"), sort_key).alias(
        "best"
    )
    return geocoded.groupBy("address").agg(best_match).select("address", "best.*")


def join_exact_coordinates(stations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Inner-join stations to the gazetteer on exact address, adding a Cartesian ``point``."""
    point = to_cartesian(col("latitude"), col("longitude")).alias("point")
    points = gazetteer.filter(has_valid_coordinates()).select(
        col("place").alias("address"), point
    )
    return stations.join(points, "address")


def read_geo_dimension(folders: CsvFolders) -> DataFrame:
    """Read the stored address dimension.

    Addresses are never null, so an empty address field in the CSV is restored to an empty string.
    """
    return folders.read(GEO_DIMENSION).fillna({"address": ""})


def read_coordinates_file(spark: SparkSession, path: str) -> DataFrame:
    """Read address, latitude and longitude from the first three columns of a CSV or workbook."""
    df = read_by_position(spark, path, ["address", *COORDINATES_SCHEMA])
    return df.withColumns(
        {name: parse_number(col(name)) for name in COORDINATES_SCHEMA}
    )


def deduplicate_coordinates(coordinates: DataFrame) -> DataFrame:
    """Return the minimum valid coordinate pair per address, or nulls if it has none."""
    min_coordinates = F.min(
        when(has_valid_coordinates(), struct(*COORDINATES_SCHEMA))
    ).alias("position")
    by_address = require_fields(coordinates, ["address"]).groupBy("address")
    return by_address.agg(min_coordinates).select("address", "position.*")


def merge_coordinates(existing: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Insert new addresses and fill in missing coordinates, never overwriting existing ones."""

    def nest_coordinates(df: DataFrame, alias: str) -> DataFrame:
        return df.select("address", struct(*COORDINATES_SCHEMA).alias(alias))

    is_already_resolved = isnotnull("known.latitude")
    action = (
        when(is_already_resolved, "kept")
        .when(isnull("known"), "inserted")
        .when(isnotnull("located.latitude"), "updated")
        .otherwise("unresolved")
    )
    return (
        nest_coordinates(existing, "known")
        .join(nest_coordinates(geocoded, "located"), "address", "full")
        .withColumn(
            "position",
            when(is_already_resolved, col("known")).otherwise(col("located")),
        )
        .select("address", "position.*", action.alias("merge_action"))
    )


def merge_supplied_coordinates(
    coordinates: DataFrame, geocoded: DataFrame
) -> DataFrame:
    """Build an address dimension from supplied and geocoded coordinates.

    Supplied coordinates retained by ``merge_coordinates`` get the match level ``supplied``.
    """
    geocoded = materialize(geocoded)
    merged = merge_coordinates(deduplicate_coordinates(coordinates), geocoded)
    supplied_level = when(col("merge_action") == "kept", "supplied")
    return (
        merged.join(geocoded.select("address", "match_level"), "address", "left")
        .withColumn("match_level", coalesce(supplied_level, "match_level", lit("none")))
        .drop("merge_action")
    )


def add_missing_addresses(
    geo_dimension: DataFrame, reports: DataFrame, places: Lookup
) -> DataFrame:
    """Geocode and append the addresses in ``reports`` that are missing from the dimension."""
    missing = address_suburbs(reports).join(geo_dimension, "address", "anti")
    return geo_dimension.unionByName(geocode_distinct_addresses(missing, places))


def compute_coverage_by_postcode(clean_df: DataFrame, places: Lookup) -> DataFrame:
    """Count addresses and reports per postcode and match level, with each level's report share."""
    reports = require_fields(clean_df, ["address"])
    counts = materialize(count_facts(reports, ["address", "suburb", "postcode"]))
    match_levels = materialize(
        geocode_distinct_addresses(counts, places).drop(*COORDINATES_SCHEMA)
    )
    postcode_total = F.sum("fact_count").over(Window.partitionBy("postcode"))
    return (
        Lookup(match_levels, ["address"])
        .join_to(counts)
        .groupBy("postcode", "match_level")
        .agg(
            count_distinct("address").alias("address_count"),
            F.sum("fact_rows").alias("fact_count"),
        )
        .withColumn("fact_share", col("fact_count") / postcode_total)
    )


def suggest_address_matches(reports: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find the closest fuzzy match in the same locality for each address with no exact match.

    The locality (the text after the last comma) is the blocking key. It is identical within a
    block and adds nothing to the edit distance, so only the street parts are compared.
    """
    places = gazetteer.filter(has_valid_coordinates())
    addresses = drop_duplicate_rows(
        require_fields(reports, ["address"]).select("address")
    )
    unmatched = addresses.join(places, addresses.address == places.place, "anti")
    street, locality = _split_street_and_locality(col("address"))
    unmatched = materialize(
        unmatched.select("address", street.alias("text"), locality.alias("block"))
    )
    street, locality = _split_street_and_locality(col("place"))
    candidates = places.select(
        street.alias("spelling"),
        locality.alias("block"),
        struct("place", *COORDINATES_SCHEMA).alias("entry"),
    )
    matches = find_fuzzy_matches(
        require_fields(unmatched, ["block"]),
        require_fields(candidates, ["block"]),
        MAX_EDIT_DISTANCE,
    )
    return unmatched.join(matches, ["block", "text"], "left").select(
        "address", "entry.place", "edit_distance", "entry.latitude", "entry.longitude"
    )


def _split_street_and_locality(address: Column) -> tuple[Column, Column]:
    text = lower(address)
    locality = when(text.contains(","), substring_index(text, ",", -1))
    return regexp_replace(text, r",[^,]*+\z", ""), locality


def build_geo_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode station addresses and write them to the ``geo_dimension`` CSV folder.

    Returns one row per address, with a ``match_level`` of ``address``, ``suburb`` or ``none``. If
    a complete output folder already exists, it is read instead of being rebuilt.
    """
    folders = CsvFolders(spark, output_dir)
    folders.write_once(
        GEO_DIMENSION,
        lambda: geocode_distinct_addresses(
            read_usable(spark, data_dir), read_places(spark, data_dir)
        ),
    )
    return read_geo_dimension(folders)


def extend_geo_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the supplied coordinates with geocoded addresses, preserving existing coordinates.

    Returns one row per address in either source, with a ``merge_action`` of ``kept``, ``updated``,
    ``inserted`` or ``unresolved``.
    """
    store = Store(spark, output_dir)
    supplied = deduplicate_coordinates(read_input(spark, data_dir, "address_coords"))
    store.initialize(
        KNOWN_COORDINATES, lambda: supplied.withColumn("merge_action", lit(None))
    )
    with short_lived_scratch(spark):
        geocoded = geocode_distinct_addresses(
            read_usable(spark, data_dir), read_places(spark, data_dir)
        )
        merged = merge_coordinates(store.read(KNOWN_COORDINATES), geocoded)
        store.commit(replace={KNOWN_COORDINATES: merged})
    return store.read(KNOWN_COORDINATES)


def geo_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key violations that prevent using the supplied coordinates as a dimension.

    Returns one row per address key that is null or duplicated in the coordinates, or that appears
    in the reports but is missing from the coordinates.
    """
    facts = require_fields(read_clean_reports(spark, data_dir, "address"), ["address"])
    coordinates = read_input(spark, data_dir, "address_coords")
    key_checks = check_keys(count_facts(facts, ["address"]), coordinates, ["address"])
    violations = require_fields(key_checks, ["problem"])
    return violations.select("problem", "address", "dimension_rows", "fact_rows")


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geocoding coverage to identify postcodes where maps would be unreliable.

    Returns one row per postcode and match level, with its address count, report count and share of
    the postcode's reports.
    """
    clean_df = read_clean_reports(spark, data_dir, "address", "suburb", "postcode")
    return compute_coverage_by_postcode(clean_df, read_places(spark, data_dir))


def suggest_gazetteer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for addresses that are likely misspelled.

    Returns one row per address with no exact match, with the closest place in the same locality.
    The place is null if no candidate is within ``MAX_EDIT_DISTANCE`` edits.
    """
    gazetteer = read_input(spark, data_dir, "gazetteer")
    return suggest_address_matches(read_usable(spark, data_dir), gazetteer)
