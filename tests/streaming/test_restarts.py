"""Tests for exactly-once streaming results across batch boundaries, crashes and restarts."""

import pytest

from forecourt.plans import ingest
from forecourt.plans.cleaning import CLEAN_REPORTS, clean_price_reports, read_reports
from forecourt.plans.feed import read_updates
from forecourt.plans.sales import FUEL_DETAILS, read_sales_members
from forecourt.schemas import PRICE_UPDATE_SCHEMA
from forecourt.sources.store import Store
from forecourt.streaming import intake, live_prices, windows
from forecourt.streaming.feeds import SEEN_UPDATES, backfill, read_feed
from forecourt.streaming.sinks import run_available_now, start
from tests.building import (
    make_input_df,
    make_text_cell,
    make_update,
    modify_workbook_part,
    workbook,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql

UPDATE_STREAMS = {
    "stream_current_prices": (
        live_prices.current_prices_writer,
        lambda store: store.read(live_prices.CURRENT_PRICES),
    ),
    "stream_price_jump_alerts": (
        live_prices.jump_alerts_writer,
        lambda store: store.read(live_prices.JUMP_ALERTS),
    ),
    "stream_weekly_brand_prices": (
        windows.weekly_prices_writer,
        lambda store: store.read(windows.WEEKLY_BRAND_PRICES),
    ),
    "stream_hourly_prices_with_late": (
        windows.hourly_prices_writer,
        windows.read_hourly_prices,
    ),
    "stream_update_sessions": (windows.sessions_writer, windows.read_sessions),
}


@pytest.fixture
def backfill_with_crashes(monkeypatch, tmp_path):
    """Return a four-batch backfill runner that crashes once just before and once just after a commit.

    The final run requests fewer batches, which must not drop any of those already staged.
    """
    original_commit = Store.commit
    crash_points = ["before", "after"]

    def commit_or_crash(store: Store, **kwargs) -> None:
        crash_point = (
            crash_points.pop(0) if crash_points and store.version == 1 else None
        )
        if crash_point != "before":
            original_commit(store, **kwargs)
        if crash_point:
            raise OSError("power cut")

    def run_backfill(history_df, writer) -> Store:
        while crash_points:
            with pytest.raises(Exception, match="power cut"):
                backfill(history_df, writer, str(tmp_path), deliveries=4)
        return backfill(history_df, writer, str(tmp_path), deliveries=2)

    monkeypatch.setattr(Store, "commit", commit_or_crash)
    return run_backfill


@pytest.mark.parametrize("name", UPDATE_STREAMS)
def test_updates_are_processed_exactly_once(
    spark, awkward_dir, backfill_with_crashes, name
):
    writer, read_result = UPDATE_STREAMS[name]
    store = backfill_with_crashes(read_updates(spark, awkward_dir), writer)
    assert store.version == 4
    assert_same_table(read_result(store), run_reference_sql(name, awkward_dir))


def test_streaming_cleaning_matches_batch_cleaning(
    spark, awkward_dir, backfill_with_crashes
):
    store = backfill_with_crashes(
        read_reports(spark, awkward_dir), intake.clean_reports_writer
    )
    assert_same_table(
        store.read(CLEAN_REPORTS), clean_price_reports(spark, awkward_dir)
    )


def test_stale_update_does_not_trigger_alert_or_replace_current_price(spark):
    noon = make_update(0, "2025-03-01 12:00", None)["published_at"]
    updates = [
        make_update(1, "2025-03-01 09:00", 160.1),
        make_update(2, "2025-03-01 11:00", 175.1),
        make_update(3, "2025-03-01 10:00", 100.0, published_at=noon),
        make_update(4, "2025-03-01 13:00", 170.0),
        make_update(5, "2025-03-01 14:00", 150.0),
    ]
    history_df = make_input_df(spark, "price_updates", updates * 2)
    alerts_df = backfill(history_df, live_prices.jump_alerts_writer).read(
        live_prices.JUMP_ALERTS
    )
    assert collect_sorted_rows(alerts_df, "update_id", "previous_price") == [
        (2, 160.1),
        (5, 170.0),
    ]


def test_late_updates_are_written_to_side_table(spark, awkward_dir, tmp_path):
    hourly_df = windows.stream_hourly_prices_with_late(
        spark, awkward_dir, str(tmp_path)
    )
    late_ids = collect_sorted_rows(
        Store(spark, str(tmp_path)).read(windows.LATE_UPDATES), "update_id"
    )
    assert (
        0
        < len(late_ids)
        == len(set(late_ids))
        == hourly_df.groupBy().sum("late_count").first()[0]
    )


def test_missing_sales_keys_are_inserted_once(spark, awkward_dir, tmp_path):
    facts_df = intake.stream_enrich_updates(spark, awkward_dir, str(tmp_path))
    expected_df = read_sales_members(spark, awkward_dir).union(
        facts_df.select(*FUEL_DETAILS.schema)
    )
    assert_same_table(
        Store(spark, str(tmp_path)).read(FUEL_DETAILS), expected_df.distinct()
    )


def test_streaming_file_ingestion_matches_batch_readers(spark, sample_dir, tmp_path):
    records_df = intake.stream_landed_files(spark, sample_dir, str(tmp_path))
    workbook_df = ingest.read_workbook_files(spark, sample_dir).drop("row_no")
    assert_same_table(
        records_df, ingest.read_csv_files(spark, sample_dir).union(workbook_df)
    )
    outcomes_df = Store(spark, str(tmp_path)).read(intake.LANDED_OUTCOMES)
    assert_same_table(outcomes_df, ingest.landed_file_report(spark, sample_dir))


def test_landed_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for new_files in (
        {"a b%20.csv": "price\n1\n1", "empty.csv": ""},
        {},
        {"é.csv": "price\n2"},
    ):
        for name, content in new_files.items():
            (landing_dir / name).write_text(content)
        store = Store(spark, str(tmp_path / "output"))
        run_available_now(
            spark, intake.build_landed_files_writer(str(landing_dir), store)
        )
    records = collect_sorted_rows(
        store.read(intake.LANDED_RECORDS), "file_name", "price"
    )
    assert records == [("a b%20.csv", "1"), ("a b%20.csv", "1"), ("é.csv", "2")]
    statuses = collect_sorted_rows(store.read(intake.LANDED_OUTCOMES), "status")
    assert statuses == [("failed",), ("loaded",), ("loaded",)]


def test_late_update_merges_two_sessions_in_running_stream(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    store = Store(spark, str(tmp_path / "output"))
    feed_dir.mkdir()
    initial_updates = [
        make_update(1, "2025-03-01 09:00", 99.0),
        make_update(2, "2025-03-01 10:00", 99.0),
    ]
    late_update = make_update(3, "2025-03-01 09:30", 99.0)
    query = start(
        spark,
        windows.sessions_writer(
            read_feed(spark, str(feed_dir), PRICE_UPDATE_SCHEMA), store
        ),
    )
    try:
        for batch, expected_counts in (
            (initial_updates, [(1,), (1,)]),
            ([late_update, *initial_updates], [(3,)]),
        ):
            make_input_df(spark, "price_updates", batch).write.mode("append").parquet(
                str(feed_dir)
            )
            query.processAllAvailable()
            assert (
                collect_sorted_rows(windows.read_sessions(store), "update_count")
                == expected_counts
            )
        assert collect_sorted_rows(store.read(SEEN_UPDATES), "update_id") == [
            (1,),
            (2,),
            (3,),
        ]
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, tmp_path):
    store = Store(spark)
    store.commit(notes={"sessions_batch": 0})
    with pytest.raises(RuntimeError, match="would be added again"):
        windows.sessions_writer(
            read_feed(spark, str(tmp_path), PRICE_UPDATE_SCHEMA), store
        )


def test_compacts_parts_and_deduplicates_updates_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.store.MAX_UNMERGED_PARTS", 2)
    feed_dir = tmp_path / "feed"
    store = Store(spark, str(tmp_path / "output"))
    updates = [
        make_update(day, f"2025-03-0{day} 09:00", 100.0 + day) for day in range(1, 7)
    ]
    for batch_no in range(1, 7):
        batch_df = make_input_df(
            spark, "price_updates", [updates[0], updates[batch_no - 1]]
        )
        batch_df.coalesce(1).write.mode("append").parquet(str(feed_dir))
        stream_df = read_feed(spark, str(feed_dir), PRICE_UPDATE_SCHEMA)
        run_available_now(spark, windows.hourly_prices_writer(stream_df, store))
    hourly_rows = collect_sorted_rows(
        windows.read_hourly_prices(store), "on_time_count", "avg_price"
    )
    assert hourly_rows == [(1, 100.0 + day) for day in range(1, 7)]
    tables = (SEEN_UPDATES, windows.LATE_UPDATES, windows.HOURLY_TOTALS)
    assert [len(store.folders(table)) for table in tables] == [2, 2, 2]


def test_stream_handles_corrupt_workbook_and_hidden_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_workbook = workbook(
        {1: make_text_cell("A1", "Price"), 2: make_text_cell("A2", "1")}
    )
    # Simulate corruption by removing the first sheet's relationship ID.
    corrupt_workbook = modify_workbook_part(
        valid_workbook, "xl/workbook.xml", lambda xml: xml.replace(' r:id="r2"', "")
    )
    for name, content in {
        "a.xlsx": valid_workbook,
        "b.xlsx": corrupt_workbook,
        "_c.csv": b"price\n2",
    }.items():
        (landing_dir / name).write_bytes(content)
    for _ in range(2):
        store = Store(spark, str(tmp_path / "output"))
        run_available_now(
            spark, intake.build_landed_files_writer(str(landing_dir), store)
        )
    assert collect_sorted_rows(store.read(intake.LANDED_RECORDS), "price") == [
        ("1",),
        ("2",),
    ]
    statuses = collect_sorted_rows(
        store.read(intake.LANDED_OUTCOMES), "file_name", "status"
    )
    assert statuses == [
        ("_c.csv", "loaded"),
        ("a.xlsx", "loaded"),
        ("b.xlsx", "failed"),
    ]
