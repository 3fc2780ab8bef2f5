"""Tests for address geocoding and tables maintained by upserts."""

from math import nan

import pytest

from forecourt.plans import geo
from forecourt.plans.feed import merge_current_prices
from tests.building import make_df, make_input_df, place
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql
from tests.operators.test_spelling import edit_distance


def test_geocoding_falls_back_to_first_matching_suburb(spark):
    places = [
        place("exact", 0.0, 0.0),
        place("half", 1.0, nan),
        place("Ashby", 95.0, 2.0),
        place("Birchip", 3.0, 3.0),
        place("Colac", 4.0, 4.0),
    ]
    address_rows = [("exact", "Colac"), ("EXACT", "colac"), (None, "Colac")]
    address_rows += [
        ("half", suburb) for suburb in (None, "Colac", "Colac", "Ashby", "Birchip")
    ]
    geocoded_df = geo.geocode_distinct_addresses(
        make_df(spark, "address string, suburb string", address_rows),
        geo.usable_places(make_input_df(spark, "gazetteer", places)),
    )
    assert collect_sorted_rows(geocoded_df) == [
        ("EXACT", None, None, "none"),
        ("exact", 0.0, 0.0, "address"),
        ("half", 3.0, 3.0, "suburb"),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_gazetteer_suggestions_match_brute_force_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    places = [
        tuple(row.values())
        for row in run_reference_sql("usable_places", data_dir).to_pylist()
    ]

    def extract_locality(text: str) -> tuple:
        return text.lower().rpartition(",")[1:]

    def find_best_match(address: str) -> tuple:
        candidates = [
            (edit_distance(address.lower(), name.lower()), name, coordinates)
            for name, *coordinates in places
            if "," in address and extract_locality(name) == extract_locality(address)
        ]
        distance, name, coordinates = min(candidates, default=(5, None, None))
        return (
            (address, name, distance, *coordinates)
            if distance <= 4
            else (address, *[None] * 4)
        )

    geocoded_rows = run_reference_sql("build_geo_dimension", data_dir).to_pylist()
    unmatched_addresses = sorted(
        row["address"] for row in geocoded_rows if row["match_level"] != "address"
    )
    expected = [find_best_match(address) for address in unmatched_addresses]
    assert any(name for _, name, *_ in expected)
    assert (
        collect_sorted_rows(geo.suggest_gazetteer_matches(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("merge", [geo.extend_geo_dimension, merge_current_prices])
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, merge):
    first_df, second_df = (merge(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    audit_columns = ("merge_action", "old_price")
    assert_same_table(second_df.drop(*audit_columns), first_df.drop(*audit_columns))
    assert second_df.filter("merge_action IN ('inserted', 'updated')").isEmpty()
