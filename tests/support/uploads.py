"""Build CSV and XLSX files."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Style 1 is a built-in date, 2 a custom timestamp, and 3 a number with a literal "days" suffix.
STYLES = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]yyyy\\-mm\\-dd\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0\\ &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class Cell(str):
    """Raw cell XML to insert after the cell reference, such as ``t="e"><v>#N/A</v>``."""


def csv_file(rows: Sequence[Sequence], bom: bool = False, **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode("utf-8-sig" if bom else "utf-8")


def workbook(
    sheets: Mapping[str, Sequence[Sequence]] | Sequence[Sequence],
    shared: bool = True,
    from_1904: bool = False,
    addresses: bool = True,
) -> bytes:
    """Build an XLSX file with one or more sheets, numbering sheet parts in reverse tab order."""
    sheets = sheets if isinstance(sheets, Mapping) else {"Sheet1": sheets}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings: dict[str, int] = {}

    def render_cell(value) -> str:
        if isinstance(value, Cell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if isinstance(value, datetime):
            return f's="2"><v>{(value.replace(tzinfo=None) - epoch) / timedelta(days=1)!r}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - epoch.date()).days}</v>'
        if isinstance(value, str) and shared:
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        if isinstance(value, str):
            return f't="inlineStr"><is>{_text_element(value)}</is>'
        return ">" if value is None else f"><v>{value!r}</v>"

    def render_row(row_number: int, values: Sequence) -> str:
        if not addresses:
            return (
                "<row>"
                + "".join(f"<c {render_cell(value)}</c>" for value in values)
                + "</row>"
            )
        cells = (
            f'<c r="{_column_letters(column_index)}{row_number}" {render_cell(value)}</c>'
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {}
    sheets_xml = ""
    relationships = [("styles", "styles.xml")]
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        body = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="rId{len(relationships)}"/>'
        relationships.append(("worksheet", part))
    if shared:
        items = "".join(f"<si>{_text_element(value)}</si>" for value in shared_strings)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'
        relationships.append(("sharedStrings", "/xl/sharedStrings.xml"))
    parts["xl/styles.xml"] = STYLES
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _links(relationships)
    parts["_rels/.rels"] = _links([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(ZipInfo(name), xml, ZIP_DEFLATED)
    return buffer.getvalue()


def upload(zone_dir: Path, files: Mapping[str, bytes]) -> None:
    for name, content in files.items():
        (zone_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (zone_dir / name).write_bytes(content)


def read_zone_files(zone_dir: Path, pattern: str = "*") -> dict[str, bytes]:
    paths = (path for path in zone_dir.rglob(pattern) if path.is_file())
    return {path.relative_to(zone_dir).as_posix(): path.read_bytes() for path in paths}


def _text_element(value: str) -> str:
    return '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _links(relationships: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'
