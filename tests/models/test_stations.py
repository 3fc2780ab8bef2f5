"""Tests for station clustering and feed anomaly detection against known ground truth."""

from datetime import datetime, timedelta
from math import dist
from random import Random

import pytest

from forecourt.models.feed_health import rank_feeds, compute_health_metrics
from forecourt.models.segments import cluster_station_pricing, segment_stations
from tests.building import make_df, make_input_df, make_update
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql

PROFILE_SCHEMA = "address string, avg_price double, std_price double"


def test_segments_match_separated_clusters_regardless_of_row_order(spark):
    points = [(f"{n}", 150.0 + 20 * (n % 4) + n / 100, 5.0 + n % 3) for n in range(80)]
    segments_df = segment_stations(make_df(spark, PROFILE_SCHEMA, points))
    assert dict(collect_sorted_rows(segments_df, "address", "segment")) == {
        f"{n}": n % 4 for n in range(80)
    }
    assert_same_table(
        segment_stations(make_df(spark, PROFILE_SCHEMA, points[::-1])), segments_df
    )


@pytest.mark.parametrize("stations", [1, 2])
def test_identical_stations_form_one_segment(spark, stations):
    points = [(f"{n}", 170.0, 0.0) for n in range(stations)]
    segments_df = segment_stations(make_df(spark, PROFILE_SCHEMA, points))
    assert (
        collect_sorted_rows(segments_df, "segment", "centre_price")
        == [(0, 170.0)] * stations
    )


def test_sample_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    segments = (
        cluster_station_pricing(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("address")
    )
    clean_reports = run_reference_sql("clean_price_reports", sample_dir).to_pandas()
    prices = (
        clean_reports.query("fuelcode == 'U91' and address != ''")
        .groupby("address")
        .price
    )
    assert segments.std_price.to_dict() == pytest.approx(
        prices.std()[prices.size() >= 10].to_dict()
    )

    points = segments[["avg_price", "std_price"]].to_numpy()
    centroids = segments[["centre_price", "centre_std"]].to_numpy()
    for point, assigned_centroid in zip(points, centroids):
        assert dist(point, assigned_centroid) == min(
            dist(point, centroid) for centroid in centroids
        )
    assert ((points - centroids) ** 2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_injected_faults_rank_first_with_expected_symptom(spark):
    rng, updates = Random(1), []

    def add_station_updates(
        address: str, days=60, per_day=1, delay=timedelta(0), **overrides
    ):
        for step in range(days * per_day):
            event_time = datetime(2025, 2, 1) + timedelta(days=step / per_day)
            valid_update = make_update(
                len(updates), str(event_time), rng.uniform(170, 190), address=address
            )
            updates.append(
                valid_update | {"published_at": event_time + delay} | overrides
            )

    for i in range(40):
        add_station_updates(f"healthy {i}", per_day=rng.choice([1, 2]))
    add_station_updates("updates_per_day", per_day=30)
    add_station_updates("silent_days", days=5)
    add_station_updates("wrong_clock_share", delay=timedelta(hours=-3))
    add_station_updates("late_share", delay=timedelta(days=2))
    add_station_updates("incomplete_share", brand=None)
    add_station_updates("impossible_price_share", price=1799.0)
    add_station_updates("off_market_share", price=60.0)

    ranked_df = rank_feeds(
        compute_health_metrics(make_input_df(spark, "price_updates", updates))
    )
    anomalies = collect_sorted_rows(
        ranked_df.where("is_suspect"), "fault_rank", "address", "main_symptom"
    )
    assert [rank for rank, _, _ in anomalies] == [1, 2, 3, 4, 5, 6, 7]
    assert all(address == symptom for _, address, symptom in anomalies)
    assert ranked_df.count() == 47
