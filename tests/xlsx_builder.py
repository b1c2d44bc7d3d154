"""A minimal writer of .xlsx files for tests: one sheet, cells given per row.

Cells are strings (written as shared or inline strings), numbers (written as
numeric cells, from their text) or None (no cell at all).
"""

import io
import zipfile
from xml.sax.saxutils import escape

_CT = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>"""
_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>"""
_WB = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>"""
_WB_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId7" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


class Num(str):
    """A cell written as a number; the text is what the file stores."""


class Styled(Num):
    """A number shown with the cell format ``style``, a position in the file's list of formats."""

    def __new__(cls, text: str, style: int):
        cell = super().__new__(cls, text)
        cell.style = style
        return cell


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build_xlsx(rows: dict[int, list], shared: bool = True, formats: list[int | str] = (), from_1904: bool = False) -> bytes:
    """``rows`` maps a 1-based sheet row to its cells (None leaves a gap).

    ``formats`` lists the cell formats: a built-in number or a format text each.
    """
    strings: list[str] = []
    index: dict[str, int] = {}
    body = []
    for r in sorted(rows):
        cells = []
        for c, v in enumerate(rows[r]):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, Styled):
                cells.append(f'<c r="{ref}" s="{v.style}"><v>{v}</v></c>')
            elif isinstance(v, Num):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("_rels/.rels", _RELS)
        settings = '<workbookPr date1904="1"/>' if from_1904 else ""
        z.writestr("xl/workbook.xml", _WB.replace("<sheets>", settings + "<sheets>"))
        if formats:
            own = "".join(f'<numFmt numFmtId="{200 + i}" formatCode="{escape(f, {chr(34): "&quot;"})}"/>'
                          for i, f in enumerate(formats) if isinstance(f, str))
            cell_formats = "".join(f'<xf numFmtId="{200 + i if isinstance(f, str) else f}"/>' for i, f in enumerate(formats))
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{_NS}"><numFmts>{own}</numFmts><cellXfs>{cell_formats}</cellXfs></styleSheet>')
        z.writestr("xl/_rels/workbook.xml.rels", _WB_RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml",
                       f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><sst xmlns="{_NS}" count="{len(strings)}" uniqueCount="{len(strings)}">{sst}</sst>')
    return buf.getvalue()
