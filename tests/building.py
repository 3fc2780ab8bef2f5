"""Builders for small test inputs. All stations, places and addresses in the tests are fictional."""

import io
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import INPUT_TABLES, Schema

HEADER = (
    "ServiceStationName,Address,Suburb,Postcode,Brand,FuelCode,PriceUpdatedDate,Price"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, price double"``."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    table = _make_arrow_table(
        schema, [dict(zip(schema, row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(table, schema_ddl)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    schema = INPUT_TABLES[table_name]
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in schema.items()
    )
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema_ddl)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        parquet.write_table(
            _make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    fields = {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def report(**overrides: str | None) -> dict:
    """Build a raw price report from valid defaults and any ``overrides``."""
    return {
        "servicestationname": "Hilltop",
        "address": "1 High St, Ashby",
        "suburb": "Ashby",
        "postcode": "5321",
        "brand": "Acme",
        "fuelcode": "U91",
        "priceupdateddate": "2024-02-03 04:05:06",
        "price": "180.5",
        "source_file": "https://portal.example/prices-feb-2024.csv",
    } | overrides


def make_update(
    update_id: int, event_time: str, price: float | None, **overrides
) -> dict:
    """Build a live price update whose publication time defaults to its event time."""
    timestamp = datetime.fromisoformat(event_time)
    update_fields = {
        "update_id": update_id,
        "published_at": timestamp,
        "priceupdateddate": timestamp,
    }
    return report() | update_fields | {"postcode": 5321, "price": price} | overrides


def place(name: str, latitude: float | None, longitude: float | None) -> dict:
    """Build a gazetteer entry."""
    return {"place": name, "latitude": latitude, "longitude": longitude}


def make_landed_file(file_name: str, content: str | bytes, day: int = 1) -> dict:
    """Build a ``landed_files`` row."""
    file_bytes = content.encode() if isinstance(content, str) else content
    return {
        "file_name": file_name,
        "landed_at": datetime(2025, 4, day),
        "file_bytes": file_bytes,
    }


def page(page_id: int, *links: str) -> dict:
    """Build a catalogue page with one anchor per link."""
    html = "".join(f'<a href="{link}">file</a>' for link in links)
    return {"page_id": page_id, "url": "https://portal.example/", "html": html}


def make_text_cell(cell_ref: str, text: str) -> str:
    """Build the XML for a worksheet cell containing an inline string."""
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def workbook(
    rows: Mapping[int, str], shared_strings: Iterable[str] = (), from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook whose first sheet holds ``rows``, a map of row number to cell XML.

    The first sheet is stored as ``sheet2.xml``. Style 1 is a built-in date format, 2 a custom date
    format and 3 a custom number format.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(*relationships: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships, start=1)
        )
        return f"<Relationships>{entries}</Relationships>"

    def build_sheet_xml(cells_by_row: Mapping[int, str]) -> str:
        body = "".join(
            f'<row r="{row_number}">{markup}</row>'
            for row_number, markup in cells_by_row.items()
        )
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{from_1904:d}"/><sheets>'
            '<sheet name="Prices" r:id="r2"/><sheet name="Notes" r:id="r1"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; cents&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            {1: make_text_cell("A1", "Price"), 2: make_text_cell("A2", "no")}
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, markup in parts.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def modify_workbook_part(
    content: bytes, part_name: str, transform: Callable[[str], str]
) -> bytes:
    """Apply ``transform`` to the XML of one workbook part. The result is still a valid ZIP file."""
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as source, ZipFile(buffer, "w") as archive:
        for name in source.namelist():
            markup = source.read(name).decode()
            archive.writestr(name, transform(markup) if name == part_name else markup)
    return buffer.getvalue()
