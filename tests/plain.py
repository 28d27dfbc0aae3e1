"""Slow, simple Python reference implementations of the jobs' file readers and type casts."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tillroll.schema import SOURCE_COLUMNS, SOURCE_HEADERS

HEADERS = list(SOURCE_HEADERS.values())


def number(text):
    text = (text or "").strip(" ")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return Fraction(Decimal(text))
    return None


def quantity(text):
    value = number(text)
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None


def price(text):
    if (value := number(text)) is None:
        return None
    unscaled = int(abs(value) * 10_000 + Fraction(1, 2))
    return (
        Decimal(unscaled if value >= 0 else -unscaled) / 10_000
        if unscaled < 10**18
        else None
    )


def customer_id(text):
    value = number(text)
    is_valid_id = (
        value is not None and value.denominator == 1 and -(2**63) <= value < 2**63
    )
    return int(value) if is_valid_id else None


def moment(text):
    text = (text or "").strip(" ")
    if iso_match := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII
    ):
        parts = iso_match.groups()
    elif us_match := re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", text, re.ASCII
    ):
        parts = us_match.group(3, 1, 2, 4, 5)
    else:
        return None
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None


def parse_line(fields):
    raw_line = dict(zip(SOURCE_COLUMNS, fields))
    return {
        **raw_line,
        "quantity": quantity(raw_line["quantity"]),
        "invoice_date": moment(raw_line["invoice_date"]),
        "unit_price": price(raw_line["unit_price"]),
        "customer_id": customer_id(raw_line["customer_id"]),
    }


def is_sale(line):
    return (line["quantity"] or 0) > 0 and (line["unit_price"] or 0) > 0


def gross_revenue(lines):
    amounts = [line["quantity"] * line["unit_price"] for line in lines if is_sale(line)]
    return (
        float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
        if amounts
        else None
    )


def csv_records(content):
    lines = re.split(r"\r?\n", content.removeprefix("\ufeff"))
    non_blank_lines = [line for line in lines if line.strip(" ")]
    return [[field or None for field in row] for row in csv.reader(non_blank_lines)]


def missing_headers(records):
    header_names = {(name or "").lower() for name in records[0]} if records else set()
    return [name for name in HEADERS if name.lower() not in header_names]


def source_fields(records):
    """Return the eight source fields of each data record, or [] if a required header is missing."""
    if missing_headers(records):
        return []
    header = [(name or "").lower() for name in records[0]]
    indices = [header.index(name.lower()) for name in HEADERS]
    return [
        tuple(row[i] if i < len(row) else None for i in indices) for row in records[1:]
    ]


def first_workbook(content):
    """Return a ZIP archive's status and the name and bytes of its first workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if name[-5:].upper() == ".XLSX"]
        return (
            ("ok", names[0], archive.read(names[0]))
            if names
            else ("no_workbook", None, None)
        )
    except zipfile.BadZipFile:
        return "unreadable", None, None


def sheet_records(content):
    """Parse the active sheet's rows with regexes, which is sufficient for the test tables."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    workbook = parts["xl/workbook.xml"]
    styles = parts["xl/styles.xml"]
    rel_id = re.findall(r'r:id="(\w+)"', workbook)[
        int(_first_match(r'activeTab="(\d+)"', workbook) or 0)
    ]
    target = _first_match(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    formats = re.findall(r'<xf numFmtId="(\d+)"', _first_match(r"<cellXfs(.*)", styles))
    date_formats = [
        "14",
        "22",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', styles),
    ]
    epoch = (
        datetime(1904, 1, 1) if 'date1904="1"' in workbook else datetime(1899, 12, 30)
    )

    def parse_cell(attributes, body):
        cell_type = _first_match(r' t="(\w+)"', attributes)
        raw_value = _first_match(r"<v>(.*?)</v>", body)
        if cell_type in ("s", "inlineStr"):
            runs = re.findall(
                r"<t[^>]*>([^<]*)</t>",
                shared_strings[int(raw_value)] if cell_type == "s" else body,
            )
            return html.unescape("".join(runs))
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type or not raw_value:
            return html.unescape(raw_value)
        if formats[int(_first_match(r' s="(\d+)"', attributes) or 0)] in date_formats:
            return str(epoch + timedelta(seconds=round(float(raw_value) * 86_400)))
        return f"{Decimal(repr(float(raw_value))).normalize():f}"

    sheet = parts[f"xl/{target.removeprefix('/xl/')}"]
    cell_matches = re.findall(r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet, re.S)
    grid = {}
    for column, row, attributes, body in cell_matches:
        if text := parse_cell(attributes, body):
            grid.setdefault(int(row), {})[ord(column) - ord("A")] = text
    rows = (grid.get(row, {}) for row in range(1, max(grid, default=0) + 1))
    return [[cells.get(i) for i in range(max(cells, default=-1) + 1)] for cells in rows]


def _first_match(pattern, text):
    match = re.search(pattern, text, re.S)
    return match[1] if match else ""
