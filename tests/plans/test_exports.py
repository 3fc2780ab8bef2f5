"""Tests for the preview export's scan count, using small tasks to simulate large tables."""

import pytest

from forecourt.plans.exports import export_preview_csv
from tests.building import report, write_inputs
from tests.comparing import assert_same_table, count_scanned_rows, run_reference_sql


@pytest.mark.parametrize(
    ("distinct", "copies", "passes"),
    [(300, 1, 2), (1000, 1, 4), (300, 4, 3)],
    ids=["small", "large", "mostly repeats"],
)
def test_preview_export_avoids_count_only_scans(
    spark, tmp_path, monkeypatch, distinct, copies, passes
):
    monkeypatch.setattr("forecourt.operators.rows.ROWS_PER_TASK", 40)
    reports = [
        report(source_file=f"{n}.csv", address=f"{n} St") for n in range(distinct)
    ] * copies
    reports += [report(address=None), report(address=""), report(price=None), {}] * 2
    input_dir = write_inputs(tmp_path, price_reports=reports)
    previews = []
    rows_scanned = count_scanned_rows(
        spark, lambda: previews.append(export_preview_csv(spark, input_dir))
    )
    # The total also includes one read of the export and a few small intermediate tables.
    assert (rows_scanned - distinct) // len(reports) == passes
    assert_same_table(previews[0], run_reference_sql("export_preview_csv", input_dir))
