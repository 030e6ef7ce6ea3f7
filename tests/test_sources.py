"""Sources and sinks: workbook decoding, raw CSV reading and the clean CSV round trip."""

import gzip
import io
import os
import tempfile
import zipfile

from tidybill import schema as S
from tidybill.plans import billing
from tidybill.sources import workbooks as wb
from tidybill.sources.raw import read_usage_parquet, with_reader_nulls

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, kind):
    if value is None:
        return ""
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{value}</v></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def make_workbook(rows, sheets=("Raw_Dataset",), shared=()):
    """An XLSX container; ``rows`` are lists of (value, kind) for the data sheet, header first."""
    sheet_xml = [f"<worksheet {NS}><sheetData>"]
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + i)}{r}", v, k) for i, (v, k) in enumerate(row))
        sheet_xml.append(f'<row r="{r}">{cells}</row>')
    sheet_xml.append("</sheetData></worksheet>")
    entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(sheets)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, name in enumerate(sheets):
            body = "".join(sheet_xml) if name == "Raw_Dataset" else f"<worksheet {NS}><sheetData/></worksheet>"
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
    return buf.getvalue()


def test_decode_workbooks(spark):
    good = make_workbook(
        [[("TS", "t"), ("Account", "t"), ("Extra", "t"), ("Usage", "t")],
         [("2025-01-01 10:00", "t"), ("0", "s"), ("x", "t"), ("12.5", "n")],
         [(None, "t"), (" acct 2 ", "t"), (None, "t"), ("N/A", "t")]],
        sheets=("Notes", "Raw_Dataset"), shared=("ACCT-001",))
    no_sheet = make_workbook([[("TS", "t")]], sheets=("Sheet1",))
    files = spark.createDataFrame(
        [("s3://b/good.xlsx", good), ("s3://b/cut.xlsx", good[: len(good) // 2]), ("s3://b/other.xlsx", no_sheet)],
        "path string, content binary")
    decoded = wb.decode_workbooks(files, tasks=2).cache()
    rows = wb.workbook_rows(decoded).orderBy(wb.ROW).collect()
    assert [(r.path, r.sheet_row, r.TS, r.Account, r.Usage, r.Service) for r in rows] == [
        ("s3://b/good.xlsx", 1, "2025-01-01 10:00", "ACCT-001", "12.5", None),
        ("s3://b/good.xlsx", 2, None, " acct 2 ", None, None),
    ]
    skipped = {r.path: r.reason for r in wb.skipped_workbooks(decoded).collect()}
    assert set(skipped) == {"s3://b/cut.xlsx", "s3://b/other.xlsx"}
    assert skipped["s3://b/other.xlsx"].startswith("no Raw_Dataset")
    assert skipped["s3://b/cut.xlsx"].startswith("unreadable")


def test_workbook_listing_reads_every_readable_file(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "workbook_files.parquet"))
    decoded = wb.decode_workbooks(files).cache()
    n_files = files.count()
    seen = decoded.select("path").distinct().count()
    assert seen == n_files
    assert wb.workbook_rows(decoded).count() > 0


def test_parquet_reader_copy_ids_are_unique(spark, tiny_dir):
    raw = read_usage_parquet(spark, os.path.join(tiny_dir, "usage_raw.parquet"))
    assert raw.select(S.COPY_ID).distinct().count() == raw.count()
    cleaned = billing.cleaned_rows(with_reader_nulls(raw))
    assert cleaned.count() == raw.count()
