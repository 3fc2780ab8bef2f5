"""Tests for star schema loading, constraint validation and incremental updates."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from forecourt.plans import archive, increments, star
from forecourt.plans.cleaning import clean_prices, read_reports
from forecourt.plans.geo import read_places
from forecourt.plans.sales import read_sales_members
from forecourt.plans.star import FACT_ID, ConstraintError, Star
from forecourt.plans.star_reports import run_star_sql
from forecourt.sources.store import Store
from tests.building import make_df, make_input_df, report, write_inputs
from tests.comparing import assert_same_table, get_physical_plan, collect_sorted_rows

ADDRESS = report()["address"]
DIMENSION_MEMBER = ("U91", date(2024, 2, 1), "regular", 1.0)


def assert_same_star(actual: Star, expected: Star) -> None:
    assert_same_table(actual.facts.drop(FACT_ID), expected.facts.drop(FACT_ID))
    assert_same_table(actual.sales, expected.sales)
    assert_same_table(actual.geo, expected.geo)
    assert collect_sorted_rows(actual.facts, FACT_ID) == [
        (n + 1,) for n in range(expected.facts.count())
    ]


@pytest.fixture(scope="module")
def full_load(spark, awkward_dir):
    return star.load_reports(spark, awkward_dir)


@pytest.fixture(scope="module")
def one_fact(spark):
    return star.stage_facts(
        clean_prices(make_input_df(spark, "price_reports", [report()]))
    )


def load(staged_df, members, addresses, store) -> Star:
    member_schema = "fuelcode string, fuel_date date, fueltype string, sales double"
    geo_rows = [(address, 1.0, 2.0) for address in addresses]
    geo_df = make_df(
        store.spark, "address string, latitude double, longitude double", geo_rows
    )
    return star.load_star(
        staged_df, make_df(store.spark, member_schema, members), geo_df, store
    )


@pytest.mark.parametrize(
    ("members", "addresses", "broken"),
    [
        ([DIMENSION_MEMBER, DIMENSION_MEMBER], [ADDRESS], "sales_key_unique"),
        (
            [DIMENSION_MEMBER, (None, *DIMENSION_MEMBER[1:])],
            [ADDRESS],
            "sales_key_unique",
        ),
        ([(*DIMENSION_MEMBER[:2], None, 1.0)], [ADDRESS], "sales_type_filled"),
        ([DIMENSION_MEMBER], [ADDRESS, ADDRESS], "geo_key_unique"),
        ([DIMENSION_MEMBER], [ADDRESS, None], "geo_key_filled"),
        ([DIMENSION_MEMBER], [ADDRESS.upper()], "fact_geo_key"),
    ],
)
def test_constraint_violation_is_reported_and_nothing_is_written(
    spark, one_fact, tmp_path, members, addresses, broken
):
    with pytest.raises(ConstraintError, match=rf"refused: {broken} \(\d rows\)$"):
        load(one_fact, members, addresses, Store(spark, str(tmp_path)))
    assert not any(tmp_path.iterdir())


def test_only_valid_load_replaces_previous_load(
    spark, awkward_dir, one_fact, full_load
):
    store = Store(spark)
    initial_load = load(one_fact, [DIMENSION_MEMBER], [ADDRESS], store)
    assert (False,) in collect_sorted_rows(
        star.validate_star_load(spark, awkward_dir, store.root), "passed"
    )
    assert_same_star(Star.read(Store(spark, store.root)), initial_load)
    assert_same_star(star.load_reports(spark, awkward_dir, store.root), full_load)


def test_publishes_load_that_passes_validation(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        price_reports=[report(), report(fuelcode=None, address=None)],
        product_sales=[{"sales_month": "Feb 2024"}],
        address_coords=[{"address": ADDRESS}],
    )
    validation_df = star.validate_star_load(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(validation_df, "passed") == [(True,)] * 6
    assert Star.read(Store(spark, str(tmp_path / "out"))).facts.count() == 2


def test_incremental_loads_match_full_load_without_rewriting_facts(
    spark, awkward_dir, full_load
):
    store = Store(spark)
    input_dfs = [
        reader(spark, awkward_dir)
        for reader in (read_reports, read_sales_members, read_places)
    ]
    assert increments.append_reports(
        *input_dfs, store, col("source_file").contains("25")
    )
    initial_files = Star.read(store).facts.inputFiles()
    assert increments.append_reports(*input_dfs, store)
    assert not increments.append_reports(*input_dfs, store)

    assert store.version == 2
    assert set(initial_files) < set(Star.read(store).facts.inputFiles())
    assert_same_star(Star.read(store), full_load)


def test_sql_queries_stored_tables_with_partition_pruning(spark, full_load):
    statement = """
        SELECT DISTINCT fueltype, label
        FROM fuel_data JOIN fuel_details USING (fuelcode, fuel_date) JOIN labels USING (fuelcode)
        WHERE fuel_date = '2024-02-01' AND address IN (SELECT address FROM geo_mapping)
    """
    labels_df = make_df(
        spark, "fuelcode string, label string", [("U91", "a"), ("E85", "b")]
    )
    result_df = run_star_sql(full_load, statement, labels=labels_df)
    assert collect_sorted_rows(result_df) == [("UNKNOWN", "b"), ("regular", "a")]
    partition_filters = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "2024-02-01" in partition_filters[0]


def test_incremental_load_pushes_down_source_file_filter(spark, awkward_dir):
    files_df = make_df(spark, "source_file string", [("new-jan2025.csv",)])
    plan = get_physical_plan(
        increments.filter_reports_by_files(read_reports(spark, awkward_dir), files_df)
    )
    assert "EqualTo(source_file,new-jan2025.csv)" in plan


def test_completed_load_cleans_up_scratch_tables(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    assert star.load_reports(session, awkward_dir, str(tmp_path / "star")).facts.count()
    assert not list(tmp_path.glob("scratch/*/*"))


def test_incremental_archiving_preserves_facts_and_referential_integrity(
    spark, tmp_path
):
    address_by_date = {
        "2024-01-31": "old",
        "2024-02-01": "both",
        "2024-02-02": None,
        "2024-03-01": "both",
    }
    reports = [
        report(priceupdateddate=day, address=address)
        for day, address in address_by_date.items()
    ]
    data_dir = write_inputs(tmp_path / "in", price_reports=reports)
    output_dir = str(tmp_path / "out")
    initial_load = star.load_reports(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    archive_results = [
        archive.archive_before(store, date(2024, month, 1)) for month in (2, 3, 3)
    ]
    assert archive_results == [True, True, False]

    live_star = Star.read(store)
    archived_star = archive.read_archive(store)
    assert_same_table(live_star.facts.union(archived_star.facts), initial_load.facts)
    assert_same_table(live_star.sales.union(archived_star.sales), initial_load.sales)
    assert collect_sorted_rows(live_star.facts, "fuel_date") == [(date(2024, 3, 1),)]
    assert collect_sorted_rows(live_star.geo, "address") == [("both",)]
    assert collect_sorted_rows(archived_star.geo, "address") == [("both",), ("old",)]
