"""Test helpers: cell tables built from small grids, and a minimal `.xlsx`
writer kept independent of the decoder under test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from gridload import schemas

UTC = dt.timezone.utc


def col_letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def value_kind(v) -> tuple[str, str]:
    if isinstance(v, bool):
        return "bool", "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return "number", str(v)
    if isinstance(v, float):
        return "number", str(int(v)) if v.is_integer() else repr(v)
    return "string", str(v)


def cell_rows(file: str, modified: dt.datetime, sheets: dict) -> list[tuple]:
    """Cell-table rows of one upload. `sheets` maps a sheet name to
    (max_row, max_col, {(row, col): value}); None values are blank."""
    rows = [(file, modified, None, 0, 0, "file", None, None, None)]
    for name, (mr, mc, grid) in sheets.items():
        rows.append((file, modified, name, 0, 0, "sheet", None, mr, mc))
        for (r, c), v in sorted(grid.items()):
            if v is None:
                continue
            k, t = value_kind(v)
            rows.append((file, modified, name, r, c, k, t, mr, mc))
    return rows


def cells_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.CELLS)


def grid_from_rows(rows: dict[int, dict[str, object]]) -> dict:
    """{row: {'A': v, ...}} to {(row, col): v}."""
    out = {}
    for r, cols in rows.items():
        for letters, v in cols.items():
            n = 0
            for ch in letters:
                n = n * 26 + ord(ch) - 64
            out[(r, n)] = v
    return out


def encode_xlsx(sheets: dict) -> bytes:
    """A minimal workbook: shared strings for text, numbers, booleans, and a
    dimension per sheet."""
    strings: list[str] = []
    index: dict[str, int] = {}

    def sst(s: str) -> int:
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    parts = {}
    for i, (name, (mr, mc, grid)) in enumerate(sheets.items(), start=1):
        rows_xml = []
        for r in sorted({r for r, _ in grid}):
            cells = []
            for c in sorted(c for rr, c in grid if rr == r):
                v = grid[(r, c)]
                if v is None:
                    continue
                ref = f"{col_letters(c)}{r}"
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="s"><v>{sst(str(v))}</v></c>')
            rows_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<dimension ref="A1:{col_letters(mc)}{mr}"/><sheetData>{"".join(rows_xml)}</sheetData></worksheet>')
    sheet_xml = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                        for i, n in enumerate(sheets, start=1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
        f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    rels += ('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
             'relationships/sharedStrings" Target="sharedStrings.xml"/>')
    parts["xl/workbook.xml"] = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets>{sheet_xml}</sheets></workbook>')
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
        '</Relationships>')
    si = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    parts["xl/sharedStrings.xml"] = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{si}</sst>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()
