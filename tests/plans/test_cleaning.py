"""Tests for the cleaning rules and the auditing of rejected rows."""

from datetime import date, datetime

import pytest

from forecourt.plans import audit
from forecourt.plans.cleaning import (
    CLEAN_REPORTS,
    CleaningRules,
    clean_columns,
    clean_prices,
    read_reports,
)
from forecourt.schemas import CLEAN_REPORT_SCHEMA
from forecourt.sources.store import Store
from tests.building import make_df, make_input_df, report
from tests.comparing import assert_same_table, collect_sorted_rows


def clean_reports(spark, reports, rules=CleaningRules()):
    return clean_prices(make_input_df(spark, "price_reports", reports), rules)


def test_drops_only_exact_duplicates(spark):
    reports = [
        report(),
        report(),
        report(brand=" Acme\xa0"),
        report(source_file="reissue.csv"),
    ]
    assert (
        collect_sorted_rows(clean_reports(spark, reports), "brand") == [("Acme",)] * 3
    )


def test_drops_unparseable_and_out_of_range_prices(spark):
    prices = ["49.9", "50", " 3e2 ", "300.1", "1,79.9", "175d", "NaN", "", None]
    clean_df = clean_reports(spark, [report(price=price) for price in prices])
    assert collect_sorted_rows(clean_df, "price") == [(50.0,), (179.9,), (300.0,)]


def test_imputes_missing_dates_but_not_unparseable_dates(spark):
    reports = [
        report(priceupdateddate=text)
        for text in (None, " ", "--", "junk", "2024-03-09")
    ]
    reports.append(report(priceupdateddate=None, source_file="latest.csv"))
    clean_df = clean_reports(spark, reports).filter(
        "date(priceupdateddate) = price_day"
    )
    assert collect_sorted_rows(clean_df, "price_day", "stated_at") == [
        (date(2024, 2, 1), None),
        (date(2024, 2, 1), None),
        (date(2024, 3, 9), datetime(2024, 3, 9)),
    ]


def test_keeps_blank_station_names_and_drops_nulls(spark):
    clean_df = clean_reports(
        spark, [report(servicestationname=name) for name in (" ", None)]
    )
    assert collect_sorted_rows(clean_df, "servicestationname") == [("",)]


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        max_price=400, date_formats=("dd/MM/yyyy",), year_marks={"26": 2026}
    )
    reports = [
        report(price="350", priceupdateddate="01/02/2024"),
        report(priceupdateddate=None, source_file="p-may-26.csv"),
    ]
    days = collect_sorted_rows(clean_reports(spark, reports, rules), "price_day")
    assert days == [(date(2024, 2, 1),), (date(2026, 5, 1),)]


def test_only_station_date_and_price_columns_are_required(spark):
    schema = "ServiceStationName string, PriceUpdatedDate date, Price double"
    minimal_df = make_df(spark, schema, [("Hilltop", date(2024, 1, 2), 99.5)])
    assert dict(clean_prices(minimal_df).dtypes) == CLEAN_REPORT_SCHEMA
    assert collect_sorted_rows(clean_prices(minimal_df), "address", "price") == [
        (None, 99.5)
    ]
    with pytest.raises(ValueError, match="missing required columns: price"):
        clean_prices(minimal_df.drop("Price"))


def test_fingerprint_deduplication_matches_full_row_deduplication(spark, awkward_dir):
    raw_df = read_reports(spark, awkward_dir)
    assert_same_table(
        clean_columns(raw_df.repartition(3), list(CLEAN_REPORT_SCHEMA)),
        clean_prices(raw_df),
    )


def test_quarantine_accounts_for_every_raw_row(spark, awkward_dir):
    raw_df = read_reports(spark, awkward_dir)
    store = Store(spark)
    audit.quarantine_invalid_reports(raw_df, store)
    clean_df = store.read(CLEAN_REPORTS)
    rejected_df = store.read(audit.REJECTED_REPORTS)
    assert_same_table(clean_df, clean_prices(raw_df))
    assert clean_df.count() + rejected_df.count() == raw_df.count()
    assert rejected_df.select("reason").distinct().count() == 6


def test_audit_reports_row_counts_per_stage(spark):
    reports = [
        *[{"source_file": "a.csv"}] * 2,
        *[report()] * 3,
        report(price="1", priceupdateddate=None),
        report(priceupdateddate="", source_file="latest.csv"),
        report(priceupdateddate="junk"),
        report(servicestationname=None),
    ]
    assert collect_sorted_rows(
        audit.audit_cleaning_stages(make_input_df(spark, "price_reports", reports))
    ) == [
        (1, "drop_empty", 9, 7, 1),
        (2, "drop_repeats", 7, 5, 1),
        (3, "price_range", 5, 4, 0),
        (4, "fill_dates", 4, 4, 1),
        (5, "parse_dates", 4, 4, 2),
        (6, "require_fields", 4, 1, 0),
    ]
