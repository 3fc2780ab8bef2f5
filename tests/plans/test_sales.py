"""Tests for the national sales dimension and area sales revisions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from forecourt.plans import area_sales, sales
from forecourt.sources.inputs import read_input
from forecourt.sources.store import Store
from tests.building import make_df, make_input_df
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql


def make_regular_sales_df(spark, sales_by_month: dict):
    rows = [
        {"sales_month": month, "regular": value}
        for month, value in sales_by_month.items()
    ]
    return sales.compute_sales_by_fuel(make_input_df(spark, "product_sales", rows))


def test_imputes_missing_sales_with_mean_of_selected_years_only(spark):
    sales_by_month = {
        "Dec 2023": "9",
        "Jan 2024": "1,000",
        "FEB 2024": "n.a.",
        "Jan 2025": "3000",
    }
    sales_df = make_regular_sales_df(spark, sales_by_month | {"Note": "5"})
    assert sales_df.count() == 3 * 7
    assert collect_sorted_rows(sales_df.filter("sales_value IS NOT NULL")) == [
        ("01-2024", "regular", 1000.0, "U91"),
        ("01-2025", "regular", 3000.0, "U91"),
        ("02-2024", "regular", 2000.0, "U91"),
    ]


def test_sales_round_half_up_to_two_decimals(spark):
    sales_df = make_regular_sales_df(
        spark, {"Jan 2024": "1.00", "Feb 2024": "1.01", "Mar 2024": None}
    )
    members_df = sales.to_sales_members(sales_df).filter("fuelcode = 'U91'")
    assert collect_sorted_rows(members_df, "sales") == [
        (Decimal("1.00"),),
        *[(Decimal("1.01"),)] * 2,
    ]


@pytest.mark.parametrize(
    ("figures", "message"),
    [
        ({"Jan 2024": "1e9"}, "too large"),
        ({"Jan 2024": "1", "JAN 2024": "2"}, "repeated sales key"),
    ],
)
def test_sales_dimension_rejects_overflow_and_duplicate_keys(spark, figures, message):
    with pytest.raises(Exception, match=message):
        sales.require_unique_members(
            sales.to_sales_members(make_regular_sales_df(spark, figures))
        )


def test_add_placeholder_members_is_idempotent(spark):
    month = date(2024, 1, 1)
    members_df = sales.to_sales_members(make_regular_sales_df(spark, {"Jan 2024": "1"}))
    fact_rows = [(code, month) for code in ("U91", "E85", "E85", None)]
    facts_df = make_df(spark, "fuelcode string, fuel_date date", fact_rows)
    repaired_df = sales.add_placeholder_members(members_df, facts_df)
    assert collect_sorted_rows(repaired_df.exceptAll(members_df)) == [
        ("E85", month, "UNKNOWN", 0)
    ]
    assert_same_table(sales.add_placeholder_members(repaired_df, facts_df), repaired_df)


def test_complete_dimension_is_not_rebuilt(spark, awkward_dir, empty_dir, tmp_path):
    expected = sales.build_sales_dimension(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(
        sales.build_sales_dimension(spark, empty_dir, str(tmp_path)), expected
    )


def test_published_sheet_columns_are_mapped_by_header(spark, tmp_path):
    headers = ["Other (ML)", *reversed(sales.PUBLISHED_HEADERS)]
    path = tmp_path / "sales sheet.txt"
    path.write_text(",".join(headers) + '\r\n0,1,2,3,n.p.,5,6,"1,007.5",Jan 2024\r\n')
    sales_df = sales.compute_sales_by_fuel(sales.read_published_sheet(spark, str(path)))
    expected = {
        "LPG": 1,
        "E10": 2,
        "DL": 3,
        "PDL": None,
        "P98": 5,
        "P95": 6,
        "U91": 1007.5,
    }
    assert dict(collect_sorted_rows(sales_df, "fuelcode", "sales_value")) == expected


def test_upsert_editions_is_order_independent_and_idempotent(spark, awkward_dir):
    editions_df = read_input(spark, awkward_dir, "area_sales")
    store = Store(spark)
    for bucket in (2, 0, 2, 1):
        area_sales.upsert_editions(
            editions_df.filter(pmod(F.hash(*editions_df.columns), 3) == bucket), store
        )
    expected = run_reference_sql("upsert_sales_revisions", awkward_dir)
    assert_same_table(area_sales.read_figures(store), expected)


def test_published_measures_include_header_and_fuel_code(spark, tmp_path):
    header_line = ",".join(["Total (ML)", *sales.PUBLISHED_HEADERS])
    (tmp_path / "sheet.txt").write_text(
        f'{header_line}\n"1,301.5",Jan 2011,n.p.\n9,Notes,9\n'
    )
    figures_df = sales.extract_published_figures(
        sales.read_published_sheet(spark, f"{tmp_path}/sheet.txt")
    )
    assert figures_df.count() == 18
    assert collect_sorted_rows(
        figures_df.filter("product IN ('regular', 'grand_total')")
    ) == [
        (date(2011, 1, 1), "Regular (<95 RON) (ML)", "regular", "U91", None),
        (date(2011, 1, 1), "Total (ML)", "grand_total", None, 1301.5),
    ]
