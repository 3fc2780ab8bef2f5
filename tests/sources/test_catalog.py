"""Tests for extracting monthly file links from catalog pages."""

from html.parser import HTMLParser

from pyarrow import parquet

from forecourt.plans.ingest import extract_catalog_links, build_file_manifest
from forecourt.sources.catalog import extract_links
from tests.building import make_df, make_input_df, page
from tests.comparing import collect_sorted_rows

LINK_EXTRACTION_CASES = {
    """<A HREF = 'x' id=1><a\nhref=y><a href="x">""": ["x", "y", "x"],
    """<a title="a > b" href=" c>d ">""": [" c>d "],
    """<a href=""><a href><a name=top><a href=a/b/>""": ["", "", "a/b/"],
    """<a href="?a=1&amp;b=2&lt;&amp;amp;">""": ["?a=1&b=2&lt;&amp;"],
    """<a href="it's"><a href='"q"'><a href=1 href=2>""": ["it's", '"q"', "1"],
    """<a data-href="no" hreflang=no title="href=no"><abbr href=no><link href=no>""": [],
    """<!-- <a href=no> --><script>'<a href=no>'</SCRIPT><style><a href=no></style>""": [],
    """<img alt="<a href=no> <!--"><a href="<!-- yes -->">""": ["<!-- yes -->"],
    """<!-- <script> --><a href=1><script>"<!--"</script><a href=2><!-- <a href=no>""": [
        "1",
        "2",
    ],
    "1 < 2 <p>" * 100_000 + "<a " + "x=y " * 50_000 + "href=far>": ["far"],
    None: [],
}


def test_extracts_only_anchor_links_in_document_order(spark):
    pages_df = make_df(
        spark, "page_id bigint, html string", enumerate(LINK_EXTRACTION_CASES)
    )
    assert collect_sorted_rows(extract_links(pages_df)) == [
        (page_id, link_no, href)
        for page_id, links in enumerate(LINK_EXTRACTION_CASES.values())
        for link_no, href in enumerate(links, start=1)
    ]


def test_sample_catalog_links_match_html_parser(spark, sample_dir):
    class AnchorParser(HTMLParser):
        def __init__(self, html: str):
            super().__init__()
            self.links = []
            self.feed(html.replace("&amp;", "&").replace("&", "&amp;"))

        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                self.links.append(dict(attrs)["href"] or "")

    expected = [
        (row["page_id"], link_no, href)
        for row in parquet.read_table(f"{sample_dir}/catalog_pages.parquet").to_pylist()
        for link_no, href in enumerate(AnchorParser(row["html"] or "").links, start=1)
    ]
    assert collect_sorted_rows(extract_catalog_links(spark, sample_dir)) == sorted(
        expected
    )


def test_manifest_lists_target_months_with_landing_status(spark, either_join):
    included_links = [
        "x/Prices_JAN-2024.XLSX",
        "p-mar25.csv",
        "p-mar25.csv",
        "september_2024/p.xls",
    ]
    excluded_links = [
        "p-jan24.csv",
        "p-sept2024.csv",
        "p-apr2025.csv",
        "p-jan2024.csv?x=1",
        "jan2024.pdf",
    ]
    pages_df = make_input_df(
        spark, "catalog_pages", [page(1, *included_links, *excluded_links)]
    )
    landed_df = make_df(
        spark, "file_name string", [("p-mar25.csv",), ("prices_jan-2024.xlsx",)]
    )
    assert collect_sorted_rows(build_file_manifest(pages_df, landed_df)) == [
        (1, 1, "x/Prices_JAN-2024.XLSX", "Prices_JAN-2024.XLSX", "pending"),
        (1, 2, "p-mar25.csv", "p-mar25.csv", "cached"),
        (1, 3, "p-mar25.csv", "p-mar25.csv", "cached"),
        (1, 4, "september_2024/p.xls", "p.xls", "pending"),
    ]
