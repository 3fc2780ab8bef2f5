"""Tests for string cleaning and number parsing."""

import math
import re
from itertools import product

from pyspark.sql.functions import array, col

from forecourt.functions.text import (
    WHITE_SPACE,
    drop_separators,
    map_values,
    parse_number,
    parse_integer,
    strip_text,
    url_basename,
)
from tests.comparing import evaluate

TEXT = "text"


def test_strip_text_matches_python_strip(spark):
    affixes = [
        "",
        "a",
        "~",
        "é",
        "😀",
        "\x00",
        "\x7f",
        "\u200b",
        "\ufeff",
        *WHITE_SPACE,
    ]
    texts = [
        prefix + middle + suffix
        for prefix, middle, suffix in product(affixes, ["", "x y"], affixes)
    ]
    assert evaluate(spark, strip_text(TEXT), texts) == {
        text: text.strip() for text in texts
    }
    assert evaluate(spark, strip_text(TEXT), [None]) == {None: None}


def test_parse_number_accepts_only_finite_decimals(spark):
    def reference_parse(text: str) -> float | None:
        cleaned = text.strip().replace(",", "")
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned
        )
        return float(cleaned) if is_decimal and math.isfinite(float(cleaned)) else None

    texts = [
        "".join(chars) for n in range(5) for chars in product("19.,-+e \xa0d", repeat=n)
    ]
    texts += [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
        "1.7e308",
        "1f",
        "0x1p3",
        "١٢",
        "1_0",
    ]
    texts += [f"{space}1,301.10{space}" for space in WHITE_SPACE]
    assert evaluate(spark, parse_number(col(TEXT)), texts) == {
        t: reference_parse(t) for t in texts
    }


def test_parse_integer_accepts_trailing_point_zero(spark):
    valid_cases = {
        "2609": 2609,
        "2609.0": 2609,
        "0": 0,
        "0042": 42,
        "999999999": 999_999_999,
    }
    expected = valid_cases | dict.fromkeys(
        ["", "-1", "+1", "1.5", "1.00", "1" * 10, "12\n", None]
    )
    assert evaluate(spark, parse_integer(col(TEXT)), expected) == expected


def test_extracts_url_basename_and_drops_separators(spark):
    url = col(TEXT)
    results = array(url_basename(url), drop_separators(url))
    expected = {
        "a/b/P%20_JAN-24.CSV": ["P%20_JAN-24.CSV", "a/b/P%20JAN24.CSV"],
        "csv": ["csv", "csv"],
    }
    assert evaluate(spark, results, expected) == expected


def test_unmapped_values_become_null(spark):
    expected = {"regular": "U91", "Regular": None, None: None}
    assert (
        evaluate(spark, map_values(col(TEXT), {"regular": "U91"}), expected) == expected
    )
