"""Tests for replaying quarantined reports."""

from datetime import datetime

from forecourt.plans.audit import REJECTED_REPORTS
from forecourt.plans.cleaning import CLEAN_REPORTS
from forecourt.plans.replay import replay_quarantined_reports
from forecourt.sources.store import Store
from tests.building import report, write_inputs
from tests.comparing import sort_rows, collect_sorted_rows

DAY = "2024-02-03"

# (raw date, raw price, rejection reason after replay, recovered timestamp, recovered price)
REPLAY_CASES = [
    ("03/04/2024 7:05", "180", None, datetime(2024, 4, 3, 7, 5), 180.0),
    (" 45292.75 ", "180", None, datetime(2024, 1, 1, 18), 180.0),
    ("45292.999999", " $1.799", None, datetime(2024, 1, 2), 179.9),
    (DAY, "300c", None, datetime(2024, 2, 3), 300.0),
    (DAY, "$3.001", "bad_price", None, None),
    (DAY, "1.799", "bad_price", None, None),
    (DAY, "180 c", "bad_price", None, None),
    ("30/02/2024", "180c", "bad_date", None, None),
    ("3/4/2024", "180", "bad_date", None, None),
]


def test_replay_recovers_alternate_formats_without_duplicating_or_losing_rows(
    spark, tmp_path
):
    reports = [
        report(priceupdateddate=date, price=price) for date, price, *_ in REPLAY_CASES
    ]
    data_dir = write_inputs(
        tmp_path / "in", price_reports=[*reports, reports[0], report()]
    )
    result_df = replay_quarantined_reports(spark, data_dir, str(tmp_path / "out"))
    columns = ("raw_date", "raw_price", "new_reason", "stated_at", "price")
    assert collect_sorted_rows(result_df, *columns) == sort_rows(REPLAY_CASES)

    store = Store(spark, str(tmp_path / "out"))
    assert store.read(CLEAN_REPORTS).count() == 5
    reason_counts = collect_sorted_rows(
        store.read(REJECTED_REPORTS).groupBy("reason").count()
    )
    assert reason_counts == [("bad_date", 2), ("bad_price", 3), ("repeated_row", 1)]
