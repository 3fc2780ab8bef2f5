"""Tests for the cleaning stream's scan counts, output and deduplication state."""

import pytest
from pyarrow import parquet

from forecourt.plans.cleaning import CLEAN_REPORTS, clean_prices
from forecourt.schemas import RAW_REPORT_SCHEMA
from forecourt.sources.store import Store
from forecourt.streaming.feeds import read_feed
from forecourt.streaming.intake import SEEN_REPORT_FINGERPRINTS, clean_reports_writer
from forecourt.streaming.sinks import run_available_now
from tests.building import make_input_df, report
from tests.comparing import assert_same_table, count_scanned_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that cleans reports as one micro-batch and returns the scanned row count."""
    feed_dir = str(tmp_path / "feed")

    def run_batch(reports: list[dict]) -> int:
        make_input_df(spark, "price_reports", reports).coalesce(1).write.mode(
            "append"
        ).parquet(feed_dir)
        writer = clean_reports_writer(
            read_feed(spark, feed_dir, RAW_REPORT_SCHEMA), store
        )
        return count_scanned_rows(spark, lambda: run_available_now(spark, writer))

    return run_batch


def test_scans_batch_twice_and_clean_rows_once_and_skips_other_files_fingerprints(
    store, deliver
):
    for batch_id in range(2):
        reports = [
            report(source_file=f"{n % 3}-{batch_id}.csv", address=f"{n} St")
            for n in range(600)
        ]
        assert 3 * 600 <= deliver(reports) < 3.1 * 600
    assert (
        store.read(CLEAN_REPORTS).count()
        == store.read(SEEN_REPORT_FINGERPRINTS).count()
        == 1200
    )


def test_deduplicates_edge_case_and_repeated_reports_across_compaction(
    spark, store, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("forecourt.operators.rows.ROWS_PER_TASK", 40)
    monkeypatch.setattr("forecourt.operators.rows._MAX_LISTED_VALUES", 3)
    monkeypatch.setattr("forecourt.sources.store.MAX_UNMERGED_PARTS", 3)
    edge_cases = [
        report(source_file=name) for name in (None, "", " a.csv", "a.csv", "z.csv")
    ]
    edge_cases += [
        {},
        report(price=None),
        report(address=None),
        report(priceupdateddate=None),
    ]
    valid_reports = [report(address=f"{n} St") for n in range(30)]
    batches = [
        edge_cases + valid_reports[:20],
        [],
        [edge_cases[0], valid_reports[0]],
        edge_cases * 2 + valid_reports + [report()] * 30,
    ]
    for reports in batches:
        deliver(reports)
    expected_df = clean_prices(make_input_df(spark, "price_reports", batches[-1]))
    assert_same_table(store.read(CLEAN_REPORTS), expected_df)
    assert store.read(SEEN_REPORT_FINGERPRINTS).count() == expected_df.count()
    compacted_files = tmp_path.glob("output/clean_reports/*-packed/*.parquet")
    assert {tuple(parquet.read_schema(file).names) for file in compacted_files} == {
        tuple(expected_df.columns)
    }
