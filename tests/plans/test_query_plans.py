"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from forecourt.operators.proximity import RadiusSearch
from forecourt.operators.rows import build_pushdown_filter
from forecourt.plans import (
    area_sales,
    audit,
    cleaning,
    competition,
    geo,
    ingest,
    price_history,
    price_trends,
    quality,
)
from forecourt.session import session_settings
from tests.comparing import get_physical_plan, count_scanned_rows


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (cleaning.read_usable, 0),
        (ingest.extract_catalog_links, 0),
        (area_sales.melt_area_sales, 0),
        (cleaning.clean_price_reports, 1),
        (quality.bad_date_rows, 1),
        (audit.cleaning_stage_audit, 2),
        (area_sales.area_sales_year_on_year, 3),
        (price_trends.price_cycle_turns, 3),
    ],
)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward_dir, job, most_shuffles
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert plan.count("ReadSchema") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_cleaning_parses_each_price_once(spark, awkward_dir):
    assert (
        get_physical_plan(cleaning.clean_price_reports(spark, awkward_dir)).count(
            "extract_all"
        )
        == 1
    )


def test_selecting_address_prunes_brand_column(spark, awkward_dir):
    assert "brand" not in get_physical_plan(
        cleaning.read_usable(spark, awkward_dir).select("address")
    )


def test_price_range_filter_is_pushed_down_to_feed_scan(spark, awkward_dir):
    plan = get_physical_plan(price_history.reporting_gaps(spark, awkward_dir))
    assert "GreaterThanOrEqual(price,50.0)" in plan
    assert "servicestationname" not in plan


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        (geo.build_geo_dimension, cleaning, "read_reports"),
        (geo.extend_geo_dimension, cleaning, "read_reports"),
        (ingest.monthly_file_manifest, ingest, "extract_links"),
        (competition.nearby_competitor_prices, RadiusSearch, "cells_in_reach"),
    ],
)
def test_non_broadcast_lookup_evaluates_input_once(
    spark, awkward_dir, monkeypatch, job, owner, step
):
    rows_evaluated = spark.sparkContext.accumulator(0)
    row_counts = []
    original_step = getattr(owner, step)
    counting_udf = udf(
        lambda: rows_evaluated.add(1) or True, "boolean"
    ).asNondeterministic()

    def spy_step(*args) -> DataFrame:
        df = original_step(*args)
        row_counts.append(df.count())
        return df.filter(counting_udf())

    monkeypatch.setattr(owner, step, spy_step)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(spark, awkward_dir).collect()
    assert rows_evaluated.value and [rows_evaluated.value] == row_counts


@pytest.mark.parametrize(("count", "passed"), [(0, 0), (3, 3), (1500, 2999)])
def test_pushdown_filter_uses_in_list_for_few_keys_and_range_for_many(
    spark, count, passed
):
    keys_df = spark.range(10, 10 + 2 * count, 2)
    assert (
        spark.range(5000).filter(build_pushdown_filter(keys_df, "id")).count() == passed
    )


def test_pushdown_filter_scans_large_key_set_once(spark):
    assert (
        count_scanned_rows(
            spark, lambda: build_pushdown_filter(spark.range(1500), "id")
        )
        == 1500
    )
