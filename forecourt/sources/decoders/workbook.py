"""Stream the first sheet of an ``.xlsx`` workbook as text rows, without loading the whole sheet."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

# Built-in number formats for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_sheet_rows(file: BinaryIO) -> Iterator[tuple[int, list[str]]]:
    """Yield the row number and cells of each non-empty row. Missing cells become empty strings.

    Any decoding failure raises ``ValueError``. ``OSError`` and ``MemoryError`` do not indicate a
    corrupt file, so they propagate unchanged.
    """
    try:
        with ZipFile(file) as archive:
            for part in archive.infolist():
                if (
                    part.compress_type not in (ZIP_STORED, ZIP_DEFLATED)
                    or part.header_offset < 0
                ):
                    raise BadZipFile(f"{part.filename!r} cannot be unpacked")
            yield from _Workbook(archive).rows()
    except (OSError, MemoryError):
        raise
    except Exception as error:
        raise ValueError(f"not a readable workbook: {error!r}") from error


class _Workbook:
    def __init__(self, archive: ZipFile):
        self._archive = archive
        main_part = self._related("")["officeDocument"]
        workbook = self._parse(main_part)
        parts = self._related(main_part)
        self._namespace = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.find("{*}sheets/{*}sheet").attrib
        (sheet_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._sheet = parts[sheet_id]
        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared = [self._rich_text(item) for item in shared_strings]

    def rows(self) -> Iterator[tuple[int, list[str]]]:
        row_no = 0
        for row in self._stream(self._sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells: list[str] = []
            for cell in row.findall(f"{self._namespace}c"):
                if cell_ref := cell.get("r"):
                    cells += [""] * (_parse_column_index(cell_ref) - len(cells))
                cells.append(self._cell_text(cell))
            if any(cells):
                yield row_no, cells

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[Element]:
        tag = self._namespace + tag
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _related(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
            is_date[int(custom_format.get("numFmtId"))] = any(
                letter in code for letter in "ymdhs"
            )
        return {
            str(index)
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(f"{self._namespace}r")]
        return _unescape(
            "".join(run.findtext(f"{self._namespace}t", "") for run in runs)
        )

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._namespace}is")))
        value = cell.findtext(f"{self._namespace}v")
        if not value:
            return ""
        match cell_type:
            case "s":
                return self._shared[int(value)]
            case "n" if cell.get("s", "0") in self._date_styles:
                return self._date_text(float(value))
            case "n":
                return _format_number(float(value))
            case "d":
                return _format_timestamp(
                    datetime.fromisoformat(value).replace(tzinfo=None)
                )
            case "b":
                return str(value == "1")
            case _:
                return _unescape(value)

    def _date_text(self, days: float) -> str:
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 30 + (days < 60))
        )
        try:
            return _format_timestamp(epoch + timedelta(days=days))
        except OverflowError:
            return _format_number(days)


def _parse_column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if index > 16_384:
        raise ValueError(f"cell {cell_ref} lies outside a sheet")
    return index - 1


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(number: float) -> str:
    return format(Decimal(repr(number + 0.0)), "f").removesuffix(".0")


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + timedelta(seconds=0.5)).isoformat(" ", "seconds")
