"""Tests for refreshing the star schema from the catalog and landed files, including restarts."""

from dataclasses import replace
from datetime import date

import pytest

from forecourt.plans import ingest
from forecourt.plans.cleaning import CLEAN_REPORTS
from forecourt.plans.exports import CLEAN_EXPORT
from forecourt.plans.reconciliation import monthly_delivery_status
from forecourt.plans.refresh import (
    RefreshConfig,
    compare_export_with_star,
    run_refresh_stages,
    run_full_refresh,
    run_pipeline,
)
from forecourt.plans.sales import PUBLISHED_HEADERS
from forecourt.plans.star import ConstraintError, Star
from forecourt.sources.csv_folders import CsvFolders
from forecourt.sources.store import Store
from tests.building import (
    HEADER,
    make_landed_file,
    page,
    place,
    make_text_cell,
    workbook,
    write_inputs,
)
from tests.comparing import collect_sorted_rows, count_scanned_rows

JANUARY_CSV = f"""{HEADER}
Hilltop,"1 High St, Ashby",Ashby,5321,Acme,U91,2024-01-05,180
Hilltop,"1 High St, Ashby",Ashby,5321,Acme,P98,,200
Lakeside,2 Low Rd,Nowhere,5322,Bolt,U91,2024-01-06 10:00:00,170
Lakeside,2 Low Rd,Nowhere,5322,Bolt,U91,2024-01-07,1700
"""
FEBRUARY_WORKBOOK = workbook(
    {
        1: make_text_cell("A1", "Price") + make_text_cell("B1", "ServiceStationName"),
        2: '<c r="A2"><v>99.5</v></c>' + make_text_cell("B2", "Depot"),
    }
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write inputs where January has duplicate and mirror links, March is corrupt and April is missing."""
    links = [
        "a/jan2024.csv",
        "b/jan2024.csv",
        "feb2024.xlsx",
        "mar2024.xls",
        "apr2024.csv",
    ]
    other_links = ["may2025.csv", "jun2025.csv", "jul-2024/prices.csv"]
    return write_inputs(
        tmp_path_factory.mktemp("delivery"),
        catalog_pages=[page(1, *links), page(2, links[0], *other_links)],
        landed_files=[
            make_landed_file("jan2024.csv", JANUARY_CSV),
            make_landed_file("feb2024.xlsx", FEBRUARY_WORKBOOK),
            make_landed_file("mar2024.xls", JANUARY_CSV),
            make_landed_file("may2025.csv", JANUARY_CSV),
            make_landed_file("stray-jan2024.csv", JANUARY_CSV),
        ],
        product_sales=[{"sales_month": "Jan 2024", "regular": "10"}],
        gazetteer=[place("Ashby", -33.0, 151.0)],
    )


def test_ingest_loads_rows_per_link_and_reports_pending_and_failed_files(
    spark, data_dir, tmp_path
):
    raw_df = ingest.ingest_monthly_files(spark, data_dir, str(tmp_path))
    expected_counts = [("a/jan2024.csv", 8), ("b/jan2024.csv", 4), ("feb2024.xlsx", 1)]
    assert collect_sorted_rows(raw_df.groupBy("source_file").count()) == expected_counts
    assert ("Depot", *[None] * 6, "99.5", "feb2024.xlsx") in collect_sorted_rows(raw_df)

    store = Store(spark, str(tmp_path))
    pending_files = collect_sorted_rows(store.read(ingest.PENDING_LINKS), "file_name")
    assert pending_files == [("apr2024.csv",), ("prices.csv",)]
    failed_df = store.read(ingest.FILE_OUTCOMES).filter("reason IS NOT NULL")
    assert collect_sorted_rows(failed_df, "file_name") == [("mar2024.xls",)]


def test_delivery_status_reports_incomplete_months(spark, data_dir):
    assert collect_sorted_rows(monthly_delivery_status(spark, data_dir)) == [
        (date(2024, 1, 1), 1, 0, 0, 0, 1, 4),
        (date(2024, 2, 1), 1, 0, 0, 0, 0, 1),
        (date(2024, 3, 1), 0, 1, 0, 0, 0, 0),
        (date(2024, 4, 1), 0, 0, 1, 0, 0, 0),
        (date(2024, 7, 1), 0, 0, 1, 0, 0, 0),
        (date(2025, 5, 1), 0, 0, 0, 1, 0, 0),
    ]


def test_full_refresh_writes_outputs_and_returns_summary(spark, data_dir, tmp_path):
    assert collect_sorted_rows(run_full_refresh(spark, data_dir, str(tmp_path))) == [
        (1, "P98", 200.0, 2, 7, 7, 2, 1),
        (2, "U91", 175.0, 4, 7, 7, 2, 1),
        (3, None, 99.5, 1, 7, 7, 2, 1),
    ]
    committed_outputs = {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")}
    assert committed_outputs == {"clean_export", "sales_dimension", "geo_dimension"}


def test_empty_input_writes_empty_star_schema(spark, empty_dir, tmp_path):
    assert run_full_refresh(spark, empty_dir, str(tmp_path)).isEmpty()
    store = Store(spark, str(tmp_path))
    assert all(store.folders(table) for table in Star.read(store).tables())


def test_restart_reuses_only_complete_dimensions(spark, data_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    (landing_dir / "jan2024.csv").write_text(JANUARY_CSV)
    config = RefreshConfig(data_dir, str(landing_dir), str(output_dir))

    def run_and_list_reused_stages(config: RefreshConfig) -> list[str]:
        return [stage.name for stage in run_pipeline(spark, config) if not stage.built]

    def get_sales_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in output_dir.glob("sales_dimension/*")
        }

    next(stage for stage in run_refresh_stages(spark, config) if stage.name == "sales")
    initial_mtimes = get_sales_file_mtimes()
    # Simulate a partial file left by an interrupted write.
    (output_dir / "geo_dimension").mkdir()
    (output_dir / "geo_dimension" / "part-00000.csv").write_text('address\n"1 Hi')
    assert run_and_list_reused_stages(config) == ["sales"]
    assert run_and_list_reused_stages(config) == ["sales", "geo"]
    assert get_sales_file_mtimes() == initial_mtimes

    (landing_dir / "apr2024.csv").write_text(
        f"{HEADER}\nNew,3 New St,Ashby,5321,Acme,U91,,150"
    )
    stages = {stage.name: stage for stage in run_pipeline(spark, config)}
    assert not stages["geo"].built and stages["geo"].rows.count() == 2
    comparison_df = compare_export_with_star(
        stages["clean"].rows, Star.read(Store(spark, str(output_dir)))
    )
    assert collect_sorted_rows(comparison_df) == [
        ("1 High St, Ashby", 4, 190.0, 4, -33, 151),
        ("2 Low Rd", 2, 170.0, 2, None, None),
        ("3 New St", 1, 150.0, 1, -33, 151),
    ]
    assert run_and_list_reused_stages(replace(config, reuse_dimensions=False)) == []
    assert Star.read(Store(spark, str(output_dir))).facts.count() == 7


def test_constraint_violation_leaves_export_clean_table_and_star_unchanged(
    spark, data_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    sales_path = tmp_path / "sales.txt"
    landing_dir.mkdir()
    (landing_dir / "jan2024.csv").write_text(JANUARY_CSV)
    config = RefreshConfig(data_dir, str(landing_dir), output_dir)
    run_pipeline(spark, config)

    (landing_dir / "feb2024.xlsx").write_bytes(FEBRUARY_WORKBOOK)
    sales_path.write_text(",".join(PUBLISHED_HEADERS) + "\nJan 2024,2,,,,,," * 2)
    with pytest.raises(ConstraintError, match="sales_key_unique"):
        run_pipeline(
            spark, replace(config, sales_csv=str(sales_path), reuse_dimensions=False)
        )
    store = Store(spark, output_dir)
    export_df = CsvFolders(spark, output_dir).read(CLEAN_EXPORT)
    tables = export_df, store.read(CLEAN_REPORTS), Star.read(store).facts
    assert [table.count() for table in tables] == [6, 6, 6]


def test_for_months_sets_link_periods_sales_years_and_file_years():
    config = RefreshConfig("in", "landing", "out").for_months(
        date(2022, 12, 1), date(2023, 1, 1)
    )
    assert config.periods == ["december2022", "dec2022", "january2023", "jan2023"]
    assert (
        list(config.sales_years)
        == list(config.rules.year_marks.values())
        == [2022, 2023]
    )


def test_sales_stage_completes_before_any_file_is_decoded(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingest, "read_files", lambda *_: pytest.fail("files were decoded")
    )
    config = RefreshConfig(
        data_dir, ingest.unpack_landed_files(spark, data_dir), str(tmp_path)
    )
    assert next(run_refresh_stages(spark, config)).name == "sales"


def test_decoded_records_are_read_once_for_outcomes_and_once_for_rows(
    spark, tmp_path, either_join
):
    files = [
        make_landed_file("jan2024.csv", "price\n" + "180\n" * 2000),
        make_landed_file("mar2024.xls", JANUARY_CSV),
    ]
    catalog_page = page(1, "jan2024.csv", "mar2024.xls")
    input_dir = write_inputs(
        tmp_path / "in", catalog_pages=[catalog_page], landed_files=files
    )
    rows_scanned = count_scanned_rows(
        spark, lambda: ingest.ingest_monthly_files(spark, input_dir, str(tmp_path))
    )
    assert rows_scanned // 2000 == 2
    assert Store(spark, str(tmp_path)).read(ingest.RAW_REPORTS).count() == 2000


def test_files_without_records_produce_outcomes_but_no_rows(
    spark, tmp_path, either_join
):
    files = [
        make_landed_file("jan2024.csv", f"{HEADER}\n"),
        make_landed_file("feb2024.csv", ""),
    ]
    catalog_page = page(1, "jan2024.csv", "jan2024.csv", "feb2024.csv")
    input_dir = write_inputs(
        tmp_path / "in", catalog_pages=[catalog_page], landed_files=files
    )
    assert ingest.ingest_monthly_files(spark, input_dir, str(tmp_path)).isEmpty()
    outcomes_df = Store(spark, str(tmp_path)).read(ingest.FILE_OUTCOMES)
    assert collect_sorted_rows(outcomes_df, "status", "record_count") == [
        ("failed", None),
        ("loaded", 0),
    ]
