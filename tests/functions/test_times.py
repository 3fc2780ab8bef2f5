"""Tests for date and timestamp functions.

02:30 on 6 October 2024 falls in a daylight saving gap and does not exist in the session time zone.
"""

from datetime import date, datetime

from pyspark.sql.functions import col, lit, struct, xxhash64

from forecourt.functions.times import (
    hour_start,
    jitter_time,
    parse_month_from_filename,
    parse_month,
    parse_timestamp,
    seconds_between,
)
from tests.comparing import evaluate


def test_parse_timestamp_accepts_only_valid_iso_values(spark):
    invalid_inputs = [
        *(
            "",
            "--",
            "2023-02-29",
            "2024-1-5",
            "05/01/2024",
            "0000-01-01",
            "2024-01-05\n",
            None,
        ),
        *(
            "2024-01-05 24:00:00",
            "2024-01-05 10:00:60",
            "2024-01-05 10:00",
            "2024-01-05T10:00:00Z",
        ),
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-05T23:59:59": datetime(2024, 1, 5, 23, 59, 59),
        "2024-10-06 02:30:00": datetime(2024, 10, 6, 2, 30),
    }
    assert evaluate(spark, parse_timestamp(col("text")), expected) == expected


def test_parse_timestamp_tries_fallback_formats_in_order(spark):
    parsed = parse_timestamp(col("text"), ["dd/MM/yyyy", "MM/dd/yyyy"])
    expected = {
        "01/02/2024": datetime(2024, 2, 1),
        "01/13/2024": datetime(2024, 1, 13),
        "2024-03-04": datetime(2024, 3, 4),
        "13/13/2024": None,
        "01/02/2024 and more": None,
    }
    assert evaluate(spark, parsed, expected) == expected


def test_parse_month_is_strict_but_case_insensitive(spark):
    invalid_inputs = [
        "Jan-24",
        " Jan 2024",
        "Jan 2024\n",
        "June 2024",
        "Abc 2024",
        "Jan 0000",
        None,
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "Jan 2024": date(2024, 1, 1),
        "sEP 1850": date(1850, 9, 1),
        "DEC 0001": date(1, 12, 1),
    }
    assert evaluate(spark, parse_month(col("text")), expected) == expected


def test_parse_month_from_filename_returns_earliest_matching_month(spark):
    expected = {
        "p-feb-2024": date(2024, 2, 1),
        "P_MAR25": date(2025, 3, 1),
        "summary-dec2024": date(2024, 3, 1),
        "dec\n/2025/J-a_N/20-24": date(2024, 1, 1),
        "😀oct😀25": date(2025, 10, 1),
        "p-jan2023": None,
        "p-2024": None,
        None: None,
    }
    month = parse_month_from_filename(col("text"), {"2024": 2024, "25": 2025})
    assert evaluate(spark, month, expected) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamp = col("text").cast("timestamp_ntz")
    midnight = lit("2024-10-06").cast("timestamp_ntz")
    results = struct(hour_start(timestamp), seconds_between(midnight, timestamp))
    expected = {
        "2024-10-06 02:30:00": (datetime(2024, 10, 6, 2), 9000.0),
        "2024-10-07 00:00:00.5": (datetime(2024, 10, 7), 86_400.5),
    }
    assert evaluate(spark, results, expected) == expected


def test_jitter_time_is_uniformly_distributed_over_the_day(spark):
    timestamp = jitter_time(lit(date(2024, 10, 6)), xxhash64("id"))
    hourly_counts = spark.range(24_000).groupBy(hour_start(timestamp)).count().collect()
    assert {hour for hour, _ in hourly_counts} == {
        datetime(2024, 10, 6, hour) for hour in range(24)
    }
    assert all(850 < count < 1150 for _, count in hourly_counts)
