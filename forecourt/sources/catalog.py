"""Extract links to data files from a portal's catalogue pages."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
)

from forecourt.functions.text import drop_separators, url_basename
from forecourt.operators.lookup import Lookup

# The quantifiers are possessive, so a page of any length is scanned once, without backtracking.
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_ATTRIBUTE_VALUE}"
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_COMMENT = r"<!--(?:-?>|.*?(?:-->|\z))"
_SCRIPT_OR_STYLE = rf"<(script|style)(?=[\s/>]){_REST_OF_TAG}>.*?(?:</\1(?=[\s/>])|\z)"
_ANCHOR = rf"<a(?=[\s/])(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+(href{_ATTRIBUTE_VALUE}){_REST_OF_TAG}>"
_OTHER_TAG = rf"<[a-z][^\s/>]*+{_REST_OF_TAG}"

# Consume comments, scripts, styles and other tags so that anchors inside them are skipped.
# Group 2 captures the href attribute.
_MARKUP = rf"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|{_ANCHOR}|{_OTHER_TAG}"
_HREF_VALUE = r"""(?is)^href(?:\s*+=\s*+)?+(["']?)(.*)\1\z"""


def extract_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per anchor in ``html``: ``page_id``, ``link_no`` (document order) and ``href``.

    Anchors in comments, scripts and styles are ignored. ``&amp;`` is unescaped to ``&``; links are
    otherwise unchanged.
    """
    href_attributes = array_remove(regexp_extract_all("html", lit(_MARKUP), 2), "")
    href = replace(regexp_extract("attribute", _HREF_VALUE, 2), lit("&amp;"), lit("&"))
    return pages_df.select(
        "page_id", posexplode(href_attributes).alias("place", "attribute")
    ).select("page_id", (col("place") + 1).alias("link_no"), href.alias("href"))


def is_period_link(
    href: Column, extensions: Iterable[str], period_tokens: Iterable[str]
) -> Column:
    """Test whether a link has one of the extensions and contains a period token like ``jan2024``.

    Matching is case-insensitive and ignores ``-`` and ``_`` within a period.
    """
    has_extension = href.rlike(rf"\.{_build_alternation_regex(extensions)}\z")
    return has_extension & drop_separators(href).rlike(
        _build_alternation_regex(period_tokens)
    )


def filter_period_links(
    links_df: DataFrame, extensions: Iterable[str], period_tokens: Iterable[str]
) -> DataFrame:
    """Keep the rows whose ``href`` satisfies ``is_period_link``."""
    return links_df.filter(is_period_link(col("href"), extensions, period_tokens))


def _build_alternation_regex(literals: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, literals)) or '(?!)'})"


def resolve_landed(
    links_df: DataFrame, landed_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add each link's ``file_name`` and ``status``: ``cached`` if it has landed, else ``pending``.

    ``extra_cols`` names additional columns to include from ``landed_df``.
    """
    files_df = landed_df.select("file_name", lit("cached").alias("status"), *extra_cols)
    keyed_links_df = links_df.withColumn("file_name", url_basename(col("href")))
    joined_df = Lookup(files_df, ["file_name"]).join_to(keyed_links_df, costly=True)
    return joined_df.select(*links_df.columns, *files_df.columns).fillna(
        {"status": "pending"}
    )
