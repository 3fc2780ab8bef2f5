"""String cleaning and numeric parsing functions."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    expr,
    get,
    lit,
    nanvl,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    try_element_at,
    when,
)

# All characters Python treats as whitespace. The highest is U+3000, the ideographic space.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_PADDING_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NUMBER_PATTERN = rf"^{_PADDING_PATTERN}([-+,.]*+\d[-+,.0-9eE]*+){_PADDING_PATTERN}\z"
_AMOUNT_PATTERN = r"(\d++(?:\.\d++)?+)"
_INTEGER_PATTERN = r"^\d{1,9}(?:\.0)?\z"


def strip_text(column_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces.

    Most values begin and end with a visible ASCII character. Checking those two bytes first is
    about five times faster than trimming every value.
    """
    text = f"`{column_name}`"
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def drop_separators(text: Column) -> Column:
    """Remove every ``-`` and ``_`` so that ``jan-2024`` and ``jan_2024`` compare equal."""
    return replace(replace(text, lit("-")), lit("_"))


def url_basename(url: Column) -> Column:
    """Return the substring after the last ``/``, without URL-decoding it."""
    return substring_index(url, "/", -1)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null if invalid.

    Surrounding whitespace and comma thousands separators are ignored. The regex is needed because
    a plain cast also accepts ``NaN``, ``inf`` and ``12d``.
    """
    numeric_text = get(regexp_extract_all(text, lit(_NUMBER_PATTERN)), 0)
    number = replace(numeric_text, lit(",")).try_cast("double")
    # Modulo infinity preserves finite values and maps overflow to NaN, avoiding a second parse.
    return nanvl(number % math.inf, lit(None))


def parse_cents(text: Column) -> Column:
    """Parse an amount with a unit, like ``179.9c`` or ``$1.799``, to cents, or null if invalid."""
    cents = regexp_extract(
        text, rf"^{_PADDING_PATTERN}{_AMOUNT_PATTERN}c{_PADDING_PATTERN}\z", 1
    )
    dollars = regexp_extract(
        text, rf"^{_PADDING_PATTERN}\${_AMOUNT_PATTERN}{_PADDING_PATTERN}\z", 1
    )
    # Appending an exponent avoids the floating-point rounding error of multiplying by 100.
    return coalesce(
        cents.try_cast("double"), concat(dollars, lit("e2")).try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse up to nine digits with an optional spreadsheet-style ``.0``, or return null."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def map_values(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null for missing keys."""
    entries = [lit(item) for item in chain.from_iterable(mapping.items())]
    return try_element_at(create_map(*entries), key)
