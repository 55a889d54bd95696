"""XLSX reader. Spark has no XLSX source, so each task streams the XML of its workbooks.

Cells are returned as strings in formats that ``functions.casts`` parses; casting is left to Spark.
XLSX limits a sheet to 1,048,576 rows, which bounds a task's work per file.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache, partial
from lzma import LZMAError
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser, parse
from zipfile import BadZipFile, ZipFile

from cartload.errors import UnreadableFileError
from cartload.sources.scan import FileFormat, Record

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_XML_CHUNK_BYTES = 16 << 10
_TIMESTAMP_CACHE_SIZE = 4096

_PACKAGE_ERRORS = (BadZipFile, zlib.error, LZMAError, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ParseError, LookupError, ValueError, OverflowError)


@dataclass(frozen=True)
class Workbook(FileFormat):
    """Reads one sheet of a workbook, selected by name or zero-based tab index.

    A workbook without that sheet is treated as unreadable, unless the sheet is ``optional``.
    """

    sheet: int | str = 0
    optional: bool = False

    # A workbook decompresses to about ten times its size.
    task_bytes = 4 << 20

    def records(self, stream: BinaryIO) -> Iterator[Record]:
        """Yield the sheet's non-empty rows, starting with the header."""
        # Read the whole file up front so that I/O errors are not mistaken for corrupt content.
        content = io.BytesIO(stream.read())
        try:
            yield from self._rows(_Book(ZipFile(content)))
        except _PACKAGE_ERRORS + _CONTENT_ERRORS as error:
            raise UnreadableFileError(f"not readable as a workbook: {error}") from error

    def _rows(self, book: "_Book") -> Iterator[Record]:
        if self.sheet not in book.sheets:
            if self.optional:
                return
            raise ValueError(f"there is no sheet {self.sheet!r}")
        rows = book.rows(self.sheet)
        header = next(rows, None)
        if header is None:
            raise ValueError("there is no header")
        yield header
        yield from rows


class _Book:
    """An open workbook, with the shared strings and date settings needed to decode its cells."""

    def __init__(self, package: ZipFile):
        self._package = package
        workbook_part = self._links("")["officeDocument"]
        rels = self._links(workbook_part)
        root = self._xml(workbook_part)

        self.sheets: dict[int | str, str] = {}
        for index, sheet in enumerate(root.iterfind("{*}sheets/{*}sheet")):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[index] = self.sheets[attributes["name"]] = rels[
                attributes["id"]
            ]

        settings = root.find("{*}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        self._moment = lru_cache(_TIMESTAMP_CACHE_SIZE)(partial(_moment, from_1904))
        self._date_styles = (
            _date_styles(self._xml(rels["styles"])) if "styles" in rels else ()
        )
        shared_strings = (
            self._children(rels["sharedStrings"], "*")
            if "sharedStrings" in rels
            else ()
        )
        self._strings = [_extract_text(item) for item in shared_strings]

    def rows(self, sheet: int | str) -> Iterator[Record]:
        row_number = 0
        column_indices = _ColumnIndexCache()
        for row in self._children(self.sheets[sheet], "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            cells: list[str | None] = []
            for cell in row:
                attributes = cell.attrib
                skipped = column_indices[
                    attributes.get("r", "").rstrip("0123456789")
                ] - len(cells)
                if skipped > 0:
                    cells += [None] * skipped
                cells.append(self._value(cell, attributes))
            if any(cells):
                yield row_number, cells

    def _value(self, cell: Element, attributes: dict[str, str]) -> str | None:
        raw_value = None
        # Fast path: most cells contain only a value, and iterating over an element is slow.
        if len(cell) == 1 and (only_child := cell[0]).tag.endswith("}v"):
            raw_value = only_child.text
        else:
            for child in cell:
                if child.tag.endswith("}v"):
                    raw_value = child.text
                elif child.tag.endswith("}is"):
                    return _extract_text(child)
        cell_type = attributes.get("t", "n")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n":
            if attributes.get("s", "0") in self._date_styles:
                return self._moment(raw_value)
            return (
                raw_value
                if raw_value.lstrip("-").isdigit()
                else f"{Decimal(repr(float(raw_value))):f}"
            )
        return self._strings[int(raw_value)] if cell_type == "s" else raw_value

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels

    def _xml(self, part: str) -> Element:
        with self._package.open(part) as stream:
            return parse(stream).getroot()

    def _children(self, part: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path``, keeping only a few in memory."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._package.open(part) as stream:
            while chunk := stream.read(_XML_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    # The last child may still be incomplete.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{path}/*")


class _ColumnIndexCache(dict):
    """Maps column letters to zero-based indices, computing each on first access."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{0,3}", letters):
            raise ValueError(f"{letters!r} is not a column")
        digits = (ord(letter) - ord("A") + 1 for letter in reversed(letters))
        self[letters] = sum(digit * 26**power for power, digit in enumerate(digits)) - 1
        return self[letters]


def _moment(from_1904: bool, saved: str) -> str | None:
    days = float(saved)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 + (days < 60))
    try:
        return (epoch + timedelta(milliseconds=round(days * 86_400_000))).isoformat()
    except (OverflowError, ValueError):
        return None


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    if len(item) == 1 and (only_child := item[0]).tag.endswith("}t"):
        text = only_child.text or ""
    else:
        parts = [item, *(child for child in item if child.tag.endswith("}r"))]
        nodes = (node for part in parts for node in part if node.tag.endswith("}t"))
        text = "".join(node.text or "" for node in nodes)
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time number format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL.sub("", custom_format.attrib["formatCode"])
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[ymdhs]", code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }
