"""Tests for reading a landing folder. All corrupt files are synthetic test data."""

import io
import re
from random import Random
from zipfile import ZipFile

import pytest

from forecourt.sources.landing import (
    SPLIT_BYTES,
    land_files,
    list_landed,
    read_by_position,
    read_files,
)
from tests.building import (
    make_input_df,
    make_landed_file,
    make_text_cell,
    modify_workbook_part,
    workbook,
)
from tests.comparing import sort_rows, collect_sorted_rows

COLUMNS = ["brand", "price"]
HEADER_CELLS = make_text_cell("A1", "BRAND") + make_text_cell("C1", "Price")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands files from a name-to-content mapping and reads them back.

    The landing folder name deliberately contains special characters.
    """

    def land_and_read(files: dict, split_bytes: int = SPLIT_BYTES):
        landing_dir = str(tmp_path / "landing 100%")
        rows = [make_landed_file(name, content) for name, content in files.items()]
        land_files(make_input_df(spark, "landed_files", rows), landing_dir)
        return read_files(
            list_landed(spark, landing_dir), landing_dir, COLUMNS, split_bytes
        )

    return land_and_read


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 7, 1])
def test_csv_columns_are_matched_by_name(deliver, piece_bytes):
    files = {
        "a.csv": '\ufeff"Price",x,BRAND,,price\r\n1,2,"p ""q"",\r\n\nr",4,5\r\n\r\n 6 \r\n',
        "b.TXT": '\nbrand\nn/a\n"NULL"\nNa\n""\nback\\\nback\\',
        "c.csv": "Brand,Price",
    }
    result = deliver(files, piece_bytes)
    assert collect_sorted_rows(result.records, "file_name", *COLUMNS) == sort_rows(
        [
            ("a.csv", 'p "q",\r\n\nr', "1"),
            ("a.csv", None, " 6 "),
            *[
                ("b.TXT", brand, None)
                for brand in (None, None, "Na", None, "back\\", "back\\")
            ],
        ]
    )
    assert collect_sorted_rows(result.outcomes.drop("byte_count")) == [
        ("a.csv", "loaded", 2, "", 2, None),
        ("b.TXT", "loaded", 6, "price", 0, None),
        ("c.csv", "loaded", 0, "", 0, None),
    ]


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 16])
def test_invalid_file_reports_failure_reason_and_loads_no_rows(deliver, piece_bytes):
    good = "brand,price\n" + "Acme,1\n" * 9
    invalid_files = {
        "empty.csv": "",
        "latin.csv": f"{good}é,2".encode("latin-1"),
        "title.csv": f"Monthly prices\n{good}",
        "unclosed.csv": f'{good}"Acme,2\n{good}',
        "wide.csv": f"{good}Acme,2,\n",
        "cut.xlsx": workbook({1: HEADER_CELLS})[:-40],
        "page.xlsx": "<html>Not found</html>",
        "title.xlsx": workbook({2: make_text_cell("A2", "Brand")}),
        "legacy.xls": good,
        "no extension": good,
    }
    result = deliver({"good.csv": good, **invalid_files}, piece_bytes)
    assert collect_sorted_rows(result.records, "file_name") == [("good.csv",)] * 9
    failed_df = result.outcomes.filter("status = 'failed' AND reason <> ''")
    assert collect_sorted_rows(failed_df, "file_name", "record_count") == sorted(
        (name, None) for name in invalid_files
    )


def test_corrupt_workbooks_do_not_fail_job(deliver):
    rng = Random(1)
    valid_workbook = workbook({1: HEADER_CELLS, 2: make_text_cell("A2", "Acme")})
    files = {}
    for index in range(1500):
        content = bytearray(valid_workbook)
        content[rng.randrange(len(content))] = rng.choice([0, 12, 14, 127, 255])
        files[f"{index}.xlsx"] = bytes(content[rng.choice([0, 0, 0, 99]) :])
    result = deliver(files)
    assert result.outcomes.count() == len(files)
    assert collect_sorted_rows(result.records.select("brand").distinct()) == [("Acme",)]


def test_workbook_cells_are_read_as_strings(deliver):
    shared_strings = [
        "<t> Acme </t>",
        "<r><t>Bo</t></r><r><t>lt</t></r><rPh><t>x</t></rPh>",
        "<t>N/A</t>",
    ]
    cells_by_row = {
        1: HEADER_CELLS,
        2: '<c r="A2" t="s"><v>0</v></c><c r="C2" s="3"><v>189.90000000000001</v></c>',
        3: '<c r="A3" t="s"><v>1</v></c><c/><c><v>5.321E3</v></c>',
        4: '<c r="A4" s="1"/>' + make_text_cell("C4", ""),
        6: '<c r="A6" t="s"><v>2</v></c>',
        7: '<c r="A7" s="1"><v>45292.9999999</v></c><c r="C7" s="2"><v>45351.5</v></c>',
        8: make_text_cell("A8", "a_x000D_&amp;b")
        + '<c r="C8" t="str"><f>1+1</f><v>two</v></c>',
        9: make_text_cell("AB9", "far out"),
    }
    workbook_1904 = workbook(
        {1: HEADER_CELLS, 2: '<c r="C2" s="1"><v>43830.25</v></c>'}, from_1904=True
    )
    result = deliver(
        {"a.XLSX": workbook(cells_by_row, shared_strings), "b.xlsx": workbook_1904}
    )
    assert collect_sorted_rows(result.records) == [
        ("a.XLSX", 2, " Acme ", "189.9"),
        ("a.XLSX", 3, "Bolt", "5321"),
        ("a.XLSX", 6, None, None),
        ("a.XLSX", 7, "2024-01-02 00:00:00", "2024-02-29 12:00:00"),
        ("a.XLSX", 8, "a\r&b", "two"),
        ("a.XLSX", 9, None, None),
        ("b.xlsx", 2, None, "2024-01-01 06:00:00"),
    ]


def test_special_file_names_round_trip_without_path_traversal(deliver, tmp_path):
    names = [
        "../up.csv",
        "_a.csv",
        ".b.csv",
        "a b%20[1]*:.csv",
        "~41.csv",
        "é😀\n.csv",
        "x.gz.csv",
    ]
    names += ["é" * 200 + ".csv", "~~.csv"]
    result = deliver(dict.fromkeys(names, "brand\nAcme"))
    assert collect_sorted_rows(result.records, "file_name") == sorted(
        (name,) for name in names
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing 100%"]


def test_corrupt_xml_in_valid_zip_does_not_fail_job(deliver):
    valid_workbook = workbook(
        {1: HEADER_CELLS, 2: '<c r="A2" t="s"><v>0</v></c>'}, ["<t>Acme</t>"]
    )
    files = {"good.xlsx": valid_workbook}
    for part in (archive := ZipFile(io.BytesIO(valid_workbook))).namelist():
        xml = archive.read(part).decode()
        for pattern in (r' [\w:]+="[^"]*"', r"<[^>]*>", r'(?<==")[^"]+'):
            for match in re.finditer(pattern, xml):
                corrupt_xml = xml[: match.start()] + xml[match.end() :]
                files[f"{len(files)}.xlsx"] = modify_workbook_part(
                    valid_workbook, part, lambda _, x=corrupt_xml: x
                )
    result = deliver(files)
    status_by_file = dict(collect_sorted_rows(result.outcomes, "file_name", "status"))
    assert status_by_file.keys() == files.keys() and "failed" in status_by_file.values()
    assert collect_sorted_rows(
        result.records.filter("file_name = 'good.xlsx'"), "brand"
    ) == [("Acme",)]


def test_plain_folder_loads_all_files_with_original_names(spark, tmp_path):
    names = ["_jan2024.csv", ".feb2024.csv", "prices~2024-jan2024.csv", "~~a.csv"]
    for name in names:
        (tmp_path / name).write_text(f"{'x' * 140_000},brand\n1,Acme")
    result = read_files(list_landed(spark, str(tmp_path)), str(tmp_path), COLUMNS)
    assert collect_sorted_rows(result.records, "file_name", "brand") == sorted(
        (n, "Acme") for n in names
    )


def test_read_by_position_ignores_header_names_and_rejects_missing_columns(
    spark, tmp_path
):
    (tmp_path / "whole.csv").write_text(
        'Price,Brand,Note\r\n"a\r\nb",n/a,x\r\n', newline=""
    )
    (tmp_path / "narrow.csv").write_text("Price\n1")
    assert collect_sorted_rows(
        read_by_position(spark, f"{tmp_path}/whole.csv", COLUMNS)
    ) == [("a\r\nb", None)]
    with pytest.raises(ValueError, match="no column for price"):
        read_by_position(spark, f"{tmp_path}/narrow.csv", COLUMNS)
