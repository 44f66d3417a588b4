"""A minimal .xlsx writer and a reference reader that is independent of the library's decoder."""

import html
import io
import re
from datetime import date, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import BadZipFile, ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date, 2 a custom date, and 3 a number format with a 'd' in its quoted text.
STYLES_XML = (
    f'<styleSheet xmlns="{MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
CORE_PROPERTIES_XML = (
    '<coreProperties xmlns="urn:core" xmlns:t="http://purl.org/dc/terms/"><t:created>2024-01-02T03:04:05Z</t:created>'
    "<t:modified>2024-02-03T04:05:06Z</t:modified></coreProperties>"
)


class RawCell(str):
    """A cell's attributes and content as XML, such as 't="b"><v>1</v>'."""


def _column_letter(index: int) -> str:
    return (_column_letter(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _links(targets: list[tuple[str, str]]) -> str:
    rels = (
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(rels)}</Relationships>'


def build_workbook(sheets: dict[str, list[list]], options_xml: str = "") -> bytes:
    """Build .xlsx bytes from rows of shared strings, numbers, `RawCell`s and None. Sheet files are numbered in reverse."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        return f'<row r="{row_no}">{"".join(render_cell(f"{_column_letter(i)}{row_no}", v) for i, v in enumerate(values))}</row>'

    sheet_paths = [
        f"worksheets/sheet{sheet_no}.xml" for sheet_no in range(len(sheets), 0, -1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    workbook_rels = [("worksheet", sheet_path) for sheet_path in sheet_paths]
    workbook_rels += [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for sheet_path, rows in zip(sheet_paths, sheets.values(), strict=True):
            rows_xml = "".join(
                render_row(row_no, values)
                for row_no, values in enumerate(rows, 1)
                if values
            )
            archive.writestr(
                f"xl/{sheet_path}",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        package_rels = [
            ("officeDocument", "xl/workbook.xml"),
            ("core-properties", "core.xml"),
        ]
        archive.writestr("_rels/.rels", _links(package_rels))
        archive.writestr("core.xml", CORE_PROPERTIES_XML)
        archive.writestr("xl/_rels/workbook.xml.rels", _links(workbook_rels))
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{options_xml}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()


def reference_read_workbook(
    content: bytes,
) -> list[tuple[str, dict[int, dict[str, str]]]] | None:
    """Return each sheet's name and non-empty cells by row number and column letter, or None if not a ZIP archive.

    Regular expressions are sufficient for the workbooks in the test extracts, where styles 1 and 2 are dates.
    """
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    def parse_cell(attributes: str, xml: str) -> str:
        raw_value = "".join(re.findall("<v>(.*?)</v>", xml, re.S))
        if 't="s"' in attributes:
            return shared_strings[int(raw_value)]
        if 't="b"' in attributes:
            return ["FALSE", "TRUE"][int(raw_value)]
        if re.search(' s="[12]"', attributes):
            return f"{date(1899, 12, 30) + timedelta(int(float(raw_value))):%d/%m/%Y}"
        return "" if 't="e"' in attributes else raw_value + extract_text(xml)

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = []
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        grid = {}
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.S,
        )
        for column, row_no, attributes, xml in cells:
            if cell_value := parse_cell(attributes, xml):
                grid.setdefault(int(row_no), {})[column] = cell_value
        sheets.append((html.unescape(name), grid))
    return sheets


def grid_to_table(
    grid: dict[int, dict[str, str]], null_markers
) -> tuple[list, dict[int, list]]:
    """Split a sheet grid from `reference_read_workbook` into headers and non-empty data rows keyed by row number."""
    letters = [_column_letter(index) for index in range(200)]
    header_row = grid.get(1, {})
    letters = letters[
        : max((letters.index(letter) + 1 for letter in header_row), default=0)
    ]
    data_rows = {
        row_no: [
            None if cells.get(letter) in null_markers else cells.get(letter)
            for letter in letters
        ]
        for row_no, cells in grid.items()
        if row_no > 1
    }
    non_empty_rows = {
        row_no: cells for row_no, cells in data_rows.items() if any(cells)
    }
    return [header_row.get(letter) for letter in letters], non_empty_rows
