"""Reading the first sheet of an xlsx workbook as rows of text cells.

A workbook is a zip archive of XML parts. Only what a report needs is read: the
first sheet named in the workbook, shared strings, inline strings and stored
values. Numbers keep the decimal text written in the sheet (a serial date stays
``45383``), so converting them is left to Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of all ``<t>`` elements under a string item."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise KeyError("first sheet has no relationship target")


def first_sheet_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """``(row_no, cells)`` for every row element of the first sheet.

    Cells run from column A to the row's last non-empty cell; absent cells are
    empty strings. Raises on anything that is not a readable workbook.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    sheet = ET.fromstring(z.read(_first_sheet_part(z)))
    out: list[tuple[int, list[str]]] = []
    data = sheet.find(f"{_MAIN}sheetData")
    if data is None:
        return out
    prev_row = 0
    for row in data.iter(f"{_MAIN}row"):
        r = row.get("r")
        row_no = int(r) if r else prev_row + 1
        prev_row = row_no
        cells: dict[int, str] = {}
        next_col = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                text = _text_of(node) if node is not None else ""
            else:
                v = c.find(f"{_MAIN}v")
                text = v.text or "" if v is not None else ""
                if kind == "s" and text != "":
                    text = shared[int(text)]
            cells[col] = text
        last = max((i for i, t in cells.items() if t != ""), default=-1)
        out.append((row_no, [cells.get(i, "") for i in range(last + 1)]))
    return out
