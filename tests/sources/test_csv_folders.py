"""Tests for writing CSV folders and reading them with this library and other tools."""

import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from forecourt.sources.csv_folders import CsvFolders, CsvTable
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows

NOTES = CsvTable("notes", {"text": "string", "time": "timestamp_ntz"})
NUMBERS = CsvTable("numbers", {"id": "int"})
TEXTS = [
    *(
        '"',
        '""',
        '"a',
        'a "b", c',
        "a\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\n\nb",
        " a ",
    ),
    *(
        "#a",
        "N/A",
        "null",
        "text",
        "é😀",
        "\ufeffa",
        "\x00a",
        "a\x00",
        "a\u2028b",
        "x" * 100_000,
    ),
]


def test_values_round_trip(spark, tmp_path):
    rows = [(text, datetime(2024, 10, 6, 2, 30)) for text in TEXTS] + [
        ("old", datetime(1, 1, 1))
    ]
    folders = CsvFolders(spark, str(tmp_path))
    folders.replace(
        NOTES, make_df(spark, "text string, time timestamp_ntz", [*rows, ("", None)])
    )
    assert collect_sorted_rows(folders.read(NOTES)) == sort_rows([*rows, (None, None)])

    records = []
    for path in tmp_path.glob("notes/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (record["text"], record["time"]) for record in csv.DictReader(file)
            ]
    assert sorted(records) == sorted(
        [("", ""), *((text, str(time)) for text, time in rows)]
    )


def test_replace_overwrites_on_success_and_keeps_previous_data_on_failure(spark):
    folders = CsvFolders(spark)
    folders.replace(NUMBERS, spark.range(9))
    folders.replace(NUMBERS, spark.range(1))
    with pytest.raises(Exception, match="disk on fire"):
        folders.replace(
            NUMBERS, spark.range(1).select(raise_error("disk on fire").alias("id"))
        )
    assert collect_sorted_rows(folders.read(NUMBERS)) == [(0,)]


def test_write_once_reuses_complete_output_and_rewrites_partial_output(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "part-00000.csv").write_text("id\n99\n")
    folders = CsvFolders(spark, str(tmp_path))
    assert folders.write_once(NUMBERS, lambda: spark.range(1))
    assert not folders.write_once(NUMBERS, lambda: pytest.fail("built again"))
    assert collect_sorted_rows(folders.read(NUMBERS)) == [(0,)]
    assert folders.write_once(NUMBERS, lambda: spark.range(0), force=True)
    assert folders.read(NUMBERS).isEmpty()


def test_replace_deletes_only_output_written_by_current_run(spark, tmp_path):
    for _ in range(2):
        CsvFolders(spark, str(tmp_path)).replace(NUMBERS, spark.range(0, 1, 1, 1))
    assert len(list(tmp_path.rglob("*.csv"))) == 1
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    CsvFolders(spark, str(tmp_path)).replace(NUMBERS, spark.range(1))
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/notes.txt")] == [
        "mine"
    ]


def test_rows_per_file_splits_output_into_files_with_headers(spark, tmp_path):
    folders = CsvFolders(spark, str(tmp_path))
    folders.replace(NUMBERS, spark.range(0, 300_000, 1, 1))
    assert len(list(tmp_path.glob("numbers/*.csv"))) == 1
    folders.replace(
        CsvTable("numbers", NUMBERS.schema, rows_per_file=2), spark.range(0, 5, 1, 1)
    )
    file_contents = sorted(path.read_text() for path in tmp_path.glob("numbers/*.csv"))
    assert file_contents == ["id\n0\n1\n", "id\n2\n3\n", "id\n4\n"]
    assert collect_sorted_rows(folders.read(NUMBERS)) == [(n,) for n in range(5)]
