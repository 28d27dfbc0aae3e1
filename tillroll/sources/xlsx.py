"""Parse the cells of a workbook's active sheet as strings (Office Open XML, ECMA-376).

This is the per-file parser for :mod:`tillroll.sources.workbooks`; Spark has no native XLSX reader.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Sheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Non-placeholder tokens in a custom format: quoted text, escapes, padding, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_CHUNK_BYTES = 64 << 10
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class ActiveSheet:
    """Reader for a workbook's active sheet and the package parts needed to decode its cells."""

    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        workbook = self._parse(workbook_path)
        rels = self._links(workbook_path)

        view = workbook.find("{*}bookViews/{*}workbookView")
        sheet = workbook.findall("{*}sheets/{*}sheet")[
            int(_get_attribute(view, "activeTab", "0"))
        ]
        rel_ids = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ]
        self._path = rels[rel_ids[0]]
        self._from_1904 = _get_attribute(
            workbook.find("{*}workbookPr"), "date1904", "0"
        ) in ("1", "true")
        self._strings = list(
            map(_extract_text, self._stream(rels.get("sharedStrings"), "*", "si"))
        )
        self._date_styles = self._read_date_styles(rels.get("styles"))

    def rows(self) -> Iterator[list[str | None]]:
        """Yield rows up to the last non-empty one, omitting trailing empty cells."""
        row_no = last_yielded_row_no = 0
        for row in self._stream(self._path, "*/{*}sheetData", "row"):
            row_no = int(row.get("r", row_no + 1))
            if not last_yielded_row_no < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} is out of order or outside the sheet")
            if cells := self._cells(row):
                yield from ([] for _ in range(row_no - last_yielded_row_no - 1))
                yield cells
                last_yielded_row_no = row_no

    def _cells(self, row: Element) -> list[str | None]:
        namespace = row.tag.removesuffix("row")
        cells: list[str | None] = []
        column_no = 0
        for cell in row.findall(f"{namespace}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if value := self._value(cell, namespace):
                cells.extend([None] * (column_no - len(cells)))
                cells[column_no - 1] = value
        return cells

    def _value(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _extract_text(item) for item in cell.findall(f"{namespace}is")
            )
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return _format_timestamp(datetime.fromisoformat(raw_value))
        if cell_type != "n":
            return _unescape(raw_value)
        if cell.get("s", "0") in self._date_styles:
            return _date_text(float(raw_value), self._from_1904)
        return _format_number(raw_value)

    def _read_date_styles(self, path: str | None) -> set[str]:
        if path is None:
            return set()
        styles = self._parse(path)
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERAL_PATTERN.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date[int(custom_format.attrib["numFmtId"])] = any(
                letter in code for letter in "ymdhs"
            )
        formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, xf in formats
            if is_date.get(int(xf.get("numFmtId", 0)))
        }

    def _links(self, part: str) -> dict[str, str]:
        """Map a part's relationship IDs and types to target paths, skipping missing targets."""
        folder, name = posixpath.split(part)
        existing_paths = set(self._package.namelist())
        rels = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            path = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            if path in existing_paths:
                rels[rel.attrib["Id"]] = rels[
                    posixpath.basename(rel.attrib["Type"])
                ] = path
        return rels

    def _parse(self, path: str) -> Element:
        return ElementTree.fromstring(self._package.read(path))

    def _stream(
        self, path: str | None, parent_xpath: str, tag: str
    ) -> Iterator[Element]:
        """Stream an element's matching children from a large XML part, discarding them after use."""
        if path is None:
            return
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._package.open(path) as part:
            while chunk := part.read(_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := document.find(parent_xpath)) is not None:
                    # The last child may not be fully parsed yet.
                    yield from (
                        child for child in parent[:-1] if child.tag.endswith(f"}}{tag}")
                    )
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_xpath}/{{*}}{tag}")


def _get_attribute(element: Element | None, name: str, default: str) -> str:
    return default if element is None else element.get(name, default)


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding any phonetic runs."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    parts = (part.text or "" for run in runs for part in run if part.tag.endswith("}t"))
    return _unescape("".join(parts))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 <= column_no <= MAX_COLUMNS:
        raise ValueError(f"cell {address} is outside the sheet")
    return column_no


def _format_number(raw_value: str) -> str:
    """Return the shortest decimal string that round-trips to the stored number."""
    if raw_value.isdigit():
        return str(int(raw_value))
    float_repr = repr(float(raw_value) + 0.0)
    return (
        f"{Decimal(float_repr):f}"
        if "e" in float_repr
        else float_repr.removesuffix(".0")
    )


def _date_text(days: float, use_1904_epoch: bool) -> str:
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return _format_timestamp(epoch + timedelta(days=days))
    except OverflowError:
        return "#VALUE!"


def _format_timestamp(timestamp: datetime) -> str:
    return (
        (timestamp + timedelta(seconds=0.5))
        .replace(tzinfo=None)
        .isoformat(" ", "seconds")
    )
