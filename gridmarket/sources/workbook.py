"""Read the first sheet of an .xlsx workbook as string columns, inside a Spark task."""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from itertools import batched, chain
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

_ROWS_PER_BATCH = 10_000

# Built-in date and time number formats defined by ECMA-376.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def read_first_sheet(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    """Yield batches of the rows below the header. Dates are ISO strings; blank cells are null."""
    with zipfile.ZipFile(stream) as archive:
        rows = filter(None, _Workbook(archive).rows())
        header = next(rows, None)
        if not header:
            raise ValueError("the first sheet is empty")
        for records in chain([()], batched(rows, _ROWS_PER_BATCH)):
            columns = [
                pa.array([row.get(index) for row in records], pa.string())
                for index in header
            ]
            yield pa.record_batch(columns, names=list(header.values()))


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._archive = archive
        workbook = self._part("xl/workbook.xml")
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        rel_id = next(
            value for key, value in first_sheet.items() if key.endswith("}id")
        )
        relationships = {
            rel.get("Id"): rel for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        self._sheet = posixpath.join("/xl", relationships[rel_id].get("Target")).lstrip(
            "/"
        )

        self._strings = [
            _extract_text(item) for item in self._part("xl/sharedStrings.xml")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))
        is_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        self._day_zero = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    def _part(self, name: str) -> Element:
        exists = name in self._archive.namelist()
        return (
            ElementTree.fromstring(self._archive.read(name))
            if exists
            else Element("absent")
        )

    def rows(self) -> Iterator[dict[int, str]]:
        """Yield each row's non-empty cells, keyed by column number."""
        with self._archive.open(self._sheet) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    yield dict(self._cells(element))
                    element.clear()

    def _cells(self, row: Element) -> Iterator[tuple[int, str]]:
        column = 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if text := self._value(cell):
                yield column, text

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        namespace = cell.tag.removesuffix("c")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            timestamp = self._day_zero + timedelta(
                seconds=round(float(raw_value) * 86_400, 3)
            )
            return str(timestamp.date() if timestamp.time() == time.min else timestamp)
        return raw_value


def _column_number(cell_ref: str) -> int:
    """Return a cell reference's column number: 1 for 'A7', 27 for 'AA7' and 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    text = "".join(
        part.text or "" for run in runs for part in run if part.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[int]:
    """Return the indices of the cell styles that format a number as a date or time."""
    custom_format_ids = {
        int(number_format.get("numFmtId"))
        for number_format in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "[ymdhs]", _FORMAT_LITERAL.sub("", number_format.get("formatCode")).lower()
        )
    }
    return {
        index
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in _DATE_FORMAT_IDS | custom_format_ids
    }
