"""Tests for shuffles and sorts in raw report jobs, using small tasks to force group splitting."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import plain_sql
from forecourt.jobs import find_jobs
from forecourt.plans.cleaning import read_clean_reports, read_reports
from forecourt.plans.increments import filter_reports_by_files
from forecourt.plans.quality import sample_by_fuel_and_month
from forecourt.session import session_settings
from forecourt.sources.landing import describe_landed
from forecourt.sources.scratch import materialize
from tests.building import report, write_inputs
from tests.comparing import assert_same_table, get_physical_plan, run_reference_sql


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory) -> str:
    """Write reports skewed by file and station, with a heavily duplicated row and invalid rows."""
    reports = [
        report(source_file=f" {n % 3}-may-2025.csv", price=f"17{n % 4}")
        for n in range(20)
    ]
    reports += [
        report(address=f"{n % 4} Low St", price=f"16{n % 5}") for n in range(22)
    ]
    reports += [report(price=f"{160 + n % 20}") for n in range(40)] + [report()] * 50
    reports += [
        report(brand=None),
        report(suburb=None),
        report(address=None, postcode=None),
    ]
    reports += [report(price="179.9c"), report(priceupdateddate=None)] * 2
    return write_inputs(tmp_path_factory.mktemp("reports"), price_reports=reports)


@pytest.fixture
def plans_of(spark, reports_dir, monkeypatch):
    """Provide a job runner that returns the physical plans of the job's writes and result.

    The result is also checked against the job's reference SQL, if it has any.
    """
    monkeypatch.setattr("forecourt.operators.rows.ROWS_PER_TASK", 40)
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def run_job(job_name: str) -> str:
        result_df = find_jobs()[job_name](spark, reports_dir)
        plans.append(get_physical_plan(result_df))
        if job_name in plain_sql.list_statement_names():
            comparable_df = result_df.drop(*plain_sql.get_omitted_columns(job_name))
            assert_same_table(comparable_df, run_reference_sql(job_name, reports_dir))
        return "".join(plans)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return run_job


def count_shuffles_by_column(column: str, plans: str) -> int:
    return len(re.findall(rf"hashpartitioning\([^)]*\b{column}#", plans))


def test_cleaning_stream_does_not_shuffle_by_fingerprint(plans_of):
    plans = plans_of("stream_clean_reports")
    assert count_shuffles_by_column("_place", plans)
    assert "hashpartitioning(fingerprint" not in plans
    assert "SortMergeJoin" not in plans


def test_complete_reports_bypass_imputation_joins(plans_of):
    plans = plans_of("fill_station_details")
    assert count_shuffles_by_column("_place", plans)
    assert "Union" in plans.rpartition("== Physical Plan ==")[2]


def test_facts_are_written_to_month_partitions_without_sorting(
    spark, plans_of, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str, **options) -> None:
        if options.get("partitionBy"):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert count_shuffles_by_column("_place", plans_of("load_star_schema"))
    assert writer_limits and all(writer_limits)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "name",
    [
        "archive_old_months",
        "station_directory",
        "adhoc_star_sql",
        "monthly_price_and_volume",
        "replay_quarantined_reports",
        "quarantine_rejected_reports",
        "export_clean_csv",
        "cleaning_stage_audit",
        "date_quality_counts",
        "export_preview_csv",
        "file_quality_scorecard",
        "clean_price_reports",
    ],
)
def test_deduplication_partitions_by_locality_key(plans_of, name):
    assert count_shuffles_by_column("_place", plans_of(name))


def test_stratified_sample_is_independent_of_prefilter_margin(
    spark, reports_dir, monkeypatch
):
    reports_df = read_clean_reports(
        spark, reports_dir, "fingerprint", "fuelcode", "price_day", "price"
    )
    samples = []
    for margin in (1000, 4, 0):
        monkeypatch.setattr("forecourt.plans.quality._STRATUM_MARGIN", margin)
        samples.append(
            sorted(sample_by_fuel_and_month(reports_df, 3, seed=42).collect())
        )
    assert len(samples[0]) == 3
    assert samples[0] == samples[1] == samples[2]


def test_duplicate_clean_reports_are_found_in_one_shuffle(plans_of):
    final_plan = plans_of("surviving_duplicates").rpartition("== Physical Plan ==")[2]
    assert (
        final_plan.count("hashpartitioning")
        == count_shuffles_by_column("_place", final_plan)
        == 1
    )


@pytest.mark.parametrize("limit", ["100", "-1"])
def test_filter_reports_by_files_does_not_shuffle(spark, reports_dir, limit):
    raw_df = read_reports(spark, reports_dir)
    files_df = materialize(
        raw_df.filter("source_file > ' 1'").select("source_file").distinct()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = filter_reports_by_files(raw_df, files_df)
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert_same_table(filtered_df, raw_df.filter("source_file > ' 1'"))


def test_refresh_joins_records_to_links_once(spark, plans_of, reports_dir, monkeypatch):
    raw_df = read_reports(spark, reports_dir)
    monkeypatch.setattr("forecourt.plans.refresh.ingest_monthly", lambda *_: raw_df)
    assert plans_of("run_full_refresh").count("price_reports.parquet") == 1


def test_describe_landed_caps_tasks_at_default_parallelism(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    ids_df = spark.range(100, numPartitions=5 * parallelism)
    listing_df = ids_df.selectExpr("id || '.csv' AS stored_name", "id AS byte_count")
    metadata_df = describe_landed(listing_df, str(tmp_path))
    assert metadata_df.count() == 100
    assert len(metadata_df.inputFiles()) <= parallelism


def test_facts_are_loaded_and_archived_without_a_shuffle_by_month(plans_of):
    assert "REBALANCE" not in plans_of("archive_old_months")


class TestManyDistinctReports:
    @pytest.fixture
    def reports_dir(self, tmp_path) -> str:
        """Write over ROWS_PER_TASK reports per core, with duplicates, a hot key and invalid rows."""
        reports = [
            report(
                source_file=f"{n % 3}-may25.csv",
                address=f"{n % 7} St",
                price=f"{99 + n / 4}",
            )
            for n in range(400)
        ]
        reports += (
            reports[:10] + [report()] * 50 + [report(brand=None), report(suburb=None)]
        )
        reports += [
            report(price="179.9c"),
            report(priceupdateddate=None),
            report(address=None),
        ] * 2
        return write_inputs(tmp_path, price_reports=reports)

    @pytest.mark.parametrize(
        "name",
        [
            "station_directory",
            "quarantine_rejected_reports",
            "export_clean_csv",
            "export_preview_csv",
            "clean_price_reports",
        ],
    )
    def test_duplicate_detection_shuffles_only_hashes(self, plans_of, name):
        assert re.search(r"Exchange\nInput \[2\]: \[_hash#\w+, _place#", plans_of(name))


def test_fuel_codes_are_aggregated_into_families_before_shuffle(plans_of):
    final_plan = plans_of("adhoc_star_sql").rpartition("== Physical Plan ==")[2]
    assert count_shuffles_by_column(
        "address", final_plan
    ) and not count_shuffles_by_column("fuelcode", final_plan)


def test_monthly_report_facts_use_zstd_compression(spark, reports_dir, tmp_path):
    result_df = find_jobs()["monthly_price_and_volume"](
        spark, reports_dir, str(tmp_path)
    )
    assert_same_table(
        result_df, run_reference_sql("monthly_price_and_volume", reports_dir)
    )
    assert {file.suffixes[-2] for file in tmp_path.glob("fuel_data/*/*/*.parquet")} == {
        ".zstd"
    }
