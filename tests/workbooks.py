"""Builders for synthetic XLSX workbooks and ZIP archives."""

import io
import zipfile
from xml.sax.saxutils import escape

from tests.plain import HEADERS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date format and style 2 a custom one. Style 3 is a number format whose
# literals and color code contain date format characters.
STYLES = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-809]dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="0.00 &quot;pounds&quot;;[Red]\\-0.00\\d"/></numFmts>
<cellStyleXfs><xf numFmtId="22"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(*sheets, active=None, shared=(), from_1904=False):
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    targets = [f"worksheets/sheet{len(sheets) - tab}.xml" for tab in range(len(sheets))]
    tabs = "".join(
        f'<sheet name="Tab {tab}" r:id="r{tab}"/>' for tab in range(len(sheets))
    )
    view = (
        ""
        if active is None
        else f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
    )
    relationships = [("worksheet", target) for target in targets]
    relationships += [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    shared_strings = "".join(f"<si>{item}</si>" for item in shared)
    return build_zip(
        {
            "_rels/.rels": _relationships([("officeDocument", "xl/workbook.xml")]),
            "xl/workbook.xml": (
                f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
                f'<workbookPr date1904="{int(from_1904)}"/>{view}<sheets>{tabs}</sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": _relationships(relationships),
            "xl/styles.xml": STYLES,
            "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
            **{
                f"xl/{target}": (
                    f'<worksheet xmlns="{MAIN_NS}"><sheetData>{xml}</sheetData></worksheet>'
                )
                for target, xml in zip(targets, sheets)
            },
        }
    )


def inline_string_rows(rows):
    """Render rows as worksheet XML with inline strings. None becomes an empty cell."""

    def render_cell(text):
        if text is None:
            return "<c/>"
        return (
            f'<c t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def delivery(invoice_no, n_lines=2):
    """Build a ZIP archive containing a workbook with one valid invoice."""
    lines = [
        [
            invoice_no,
            f"S{n}",
            'A "B",\nC',
            "2",
            "2024-01-10 10:00:00",
            "1.5",
            "7",
            "France",
        ]
        for n in range(n_lines)
    ]
    return build_zip(
        {"lines.xlsx": build_workbook(inline_string_rows([HEADERS, *lines]))}
    )


def _relationships(relationships):
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries}</Relationships>"
