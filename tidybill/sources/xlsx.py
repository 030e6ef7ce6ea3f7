"""A minimal XLSX sheet reader for executor tasks: zip container, workbook parts, sheet XML.

It imports only the standard library and pyarrow, so the functions can be shipped to
executors by value. Cells are returned as text: shared and inline strings as written,
numeric and other cells as their stored text, missing cells as None.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")

class WorkbookError(Exception):
    """A workbook that cannot be read as a usage export."""


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    """The text of a string item, without its phonetic guides."""
    guides = {t for guide in elem.iter(f"{_NS_MAIN}rPh") for t in guide.iter(f"{_NS_MAIN}t")}
    return "".join(t.text or "" for t in elem.iter(f"{_NS_MAIN}t") if t not in guides)


def _sheet_member(zf: zipfile.ZipFile, sheet_name: str) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for sheet in wb.iter(f"{_NS_MAIN}sheet"):
        if sheet.get("name") == sheet_name:
            rel_id = sheet.get(f"{_NS_REL}id")
            break
    if rel_id is None:
        raise WorkbookError(f"no {sheet_name} sheet")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_NS_PKG}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError(f"{sheet_name} sheet has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS_MAIN}si")]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{_NS_MAIN}is")
        return None if inline is None else _text_of(inline)
    v = cell.find(f"{_NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def decode_workbook(content: bytes, sheet_name: str, wanted: set[str]):
    """Yield (sheet_row, {column: text}) for each data row of the named sheet.

    The first row is the header; only header names in ``wanted`` are kept, and
    sheet_row counts data rows from 1 after the header.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = _sheet_member(zf, sheet_name)
        shared = _shared_strings(zf)
        sheet_xml = zf.read(member)
    except WorkbookError:
        raise
    except Exception as exc:  # a truncated or corrupt container
        raise WorkbookError(f"unreadable: {type(exc).__name__}: {exc}") from exc

    header: dict[int, str] | None = None
    header_row = 0
    last_row = 0
    try:
        for _, elem in ET.iterparse(io.BytesIO(sheet_xml), events=("end",)):
            if elem.tag != f"{_NS_MAIN}row":
                continue
            row_no = int(elem.get("r")) if elem.get("r") else last_row + 1
            last_row = row_no
            cells: dict[int, str | None] = {}
            for pos, cell in enumerate(elem.iter(f"{_NS_MAIN}c")):
                ref = cell.get("r")
                cells[_column_index(ref) if ref else pos] = _cell_value(cell, shared)
            elem.clear()
            if header is None:
                header = {i: name for i, name in cells.items() if name in wanted}
                header_row = row_no
                continue
            yield row_no - header_row, {name: cells.get(i) for i, name in header.items()}
    except Exception as exc:  # broken XML, cell references or string numbers
        raise WorkbookError(f"unreadable: sheet: {type(exc).__name__}: {exc}") from exc


def make_decoder(sheet_name: str, names: list[str], path_col: str, row_col: str, reason_col: str):
    """A mapInArrow function decoding (path, content) batches, one output batch per workbook."""
    schema = pa.schema([pa.field(path_col, pa.string()), pa.field(row_col, pa.int64())]
                       + [pa.field(n, pa.string()) for n in names] + [pa.field(reason_col, pa.string())])
    wanted = set(names)

    def decode_partition(batches):
        for batch in batches:
            paths = batch.column(path_col).to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                out = {n: [] for n in [path_col, row_col, *names, reason_col]}
                try:
                    rows = list(decode_workbook(contents[i].as_py(), sheet_name, wanted))
                except WorkbookError as exc:
                    rows = None
                    reason = str(exc)
                if rows is None:
                    for n in names:
                        out[n].append(None)
                    out[path_col].append(path)
                    out[row_col].append(None)
                    out[reason_col].append(reason)
                else:
                    for row_no, values in rows:
                        out[path_col].append(path)
                        out[row_col].append(row_no)
                        for n in names:
                            out[n].append(values.get(n))
                        out[reason_col].append(None)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return decode_partition
