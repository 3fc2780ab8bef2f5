"""Tests for sampling and approximate aggregations, checked against exact results."""

from collections import Counter

import pytest

from forecourt.plans import quality, sketches
from forecourt.plans.cleaning import clean_price_reports, read_reports
from forecourt.sources.store import Store
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "draw", [quality.sample_clean_reports, quality.stratified_report_sample]
)
def test_sample_is_subset_of_clean_rows_and_independent_of_input_order(
    spark, awkward_dir, tmp_path, draw
):
    sample_df = draw(spark, awkward_dir)
    clean_df = clean_price_reports(spark, awkward_dir)
    common_columns = [name for name in sample_df.columns if name in clean_df.columns]
    assert (
        Counter()
        < Counter(collect_sorted_rows(sample_df, *common_columns))
        <= Counter(collect_sorted_rows(clean_df, *common_columns))
    )

    shuffled_df = (
        read_reports(spark, awkward_dir).repartition(5).sortWithinPartitions("price")
    )
    shuffled_df.write.parquet(str(tmp_path / "price_reports.parquet"))
    assert_same_table(draw(spark, str(tmp_path)), sample_df)


def test_stratified_sample_takes_up_to_twenty_rows_per_stratum(spark, data_dir):
    facts_pdf = run_reference_sql("monthly_facts", data_dir).to_pandas()
    expected = [
        (*stratum, index + 1, size)
        for stratum, size in facts_pdf.groupby(["fuelcode", "fuel_date"]).size().items()
        for index in range(min(size, 20))
    ]
    sample_df = quality.stratified_report_sample(spark, data_dir)
    assert (
        collect_sorted_rows(
            sample_df, "fuelcode", "fuel_date", "sample_no", "stratum_rows"
        )
        == expected
    )


def test_profiling_stores_raw_preview_and_clean_column_types(
    spark, awkward_dir, tmp_path
):
    quality.profile_raw_reports(spark, awkward_dir, str(tmp_path))
    quality.profile_clean_reports(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert store.read(quality.RAW_PREVIEW).count() == 10
    column_types = dict(
        collect_sorted_rows(
            store.read(quality.CLEAN_COLUMNS), "column_name", "data_type"
        )
    )
    assert (len(column_types), column_types["postcode"], column_types["price"]) == (
        9,
        "int",
        "double",
    )


def test_approx_quartiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_by_fuel = (
        run_reference_sql("clean_price_reports", data_dir)
        .to_pandas()
        .groupby("fuelcode")
        .price
    )
    estimates = sketches.approx_price_quartiles(spark, data_dir).collect()
    assert len(estimates) == prices_by_fuel.ngroups
    for fuelcode, count, min_price, *quartiles, max_price in estimates:
        prices = prices_by_fuel.get_group(fuelcode)
        assert (count, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in prices.values
            assert (prices < quartile).sum() <= (probability + 0.005) * count + 1
            assert (prices <= quartile).sum() >= (probability - 0.005) * count - 1


def test_approx_active_stations_counts_distinct_stations_per_period(spark, data_dir):
    addresses_by_fuel_period = {}
    for row in run_reference_sql("clean_price_reports", data_dir).to_pylist():
        if row["fuelcode"] is not None and row["address"] is not None:
            for period in (
                f"{row['price_day']:%Y-%m}",
                f"{row['price_day']:%Y}",
                "all",
            ):
                addresses_by_fuel_period.setdefault(
                    (row["fuelcode"], period), []
                ).append(row["address"])
    assert collect_sorted_rows(sketches.approx_active_stations(spark, data_dir)) == [
        (*key, len(addresses), pytest.approx(len(set(addresses)), rel=0.05))
        for key, addresses in sorted(addresses_by_fuel_period.items())
    ]


def test_approx_cardinalities_and_frequent_values_are_within_tolerance(spark, data_dir):
    raw_pdf = read_reports(spark, data_dir).toArrow().to_pandas()
    assert collect_sorted_rows(
        sketches.approx_column_cardinalities(spark, data_dir)
    ) == [
        (name, raw_pdf[name].count(), pytest.approx(raw_pdf[name].nunique(), rel=0.05))
        for name in sorted(raw_pdf)
    ]
    exact_freqs = raw_pdf.melt().value_counts() / len(raw_pdf)
    frequent_values = sketches.approx_frequent_values(spark, data_dir).collect()
    approx_freqs = {
        (column, value): count / len(raw_pdf)
        for column, value, count in frequent_values
    }
    assert (
        set(exact_freqs[exact_freqs >= 0.02].index)
        <= approx_freqs.keys()
        <= set(exact_freqs[exact_freqs >= 0.01].index)
    )
    assert all(
        abs(freq - exact_freqs[key]) <= 0.005 for key, freq in approx_freqs.items()
    )
