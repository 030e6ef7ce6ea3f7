"""Lookups, profiles and parsers at the edges of what they accept."""

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import base_row, raw_frame
from tidybill import schema as S
from tidybill.functions.text import plain_number
from tidybill.functions.times import parse_event_time
from tidybill.operators import dedup, lookup, profile
from tidybill.plans import jobs
from tidybill.sources.xlsx import WorkbookError, decode_workbook


def test_region_alias_given_twice_takes_the_smaller_slug(spark):
    aliases = spark.createDataFrame([("MUMBAI", "b-1"), ("MUMBAI", "a-1"), ("PARIS", "p-1")], "alias string, region string")
    rows = spark.createDataFrame([("mumbai",), ("Oslo",), (None,)], "r string")
    got = {r["r"]: (r["region"], r["matched"]) for r in lookup.resolve_regions(rows, "r", aliases).collect()}
    assert got == {"mumbai": ("a-1", True), "Oslo": ("oslo", False), None: (None, False)}


def test_inactive_master_rows_leave_spend_unallocated(spark):
    master = spark.createDataFrame([("DEPARTMENT", "FIN", "Finance", True), ("DEPARTMENT", "OLD", "Old", False), ("PROJECT", "APOLLO", "Apollo", True)],
                                   "key_kind string, alias string, canonical string, active boolean")
    rows = spark.createDataFrame([("fin", "apollo"), ("old", "apollo"), (None, None)], "d string, p string")
    got = {r["d"]: (r["department"], r["allocation_valid"]) for r in lookup.resolve_allocation(rows, "d", "p", master).collect()}
    assert got["fin"] == ("Finance", True) and got["old"] == ("UNALLOCATED", False) and got[None] == ("UNALLOCATED", False)


def test_shape_counts_every_column(spark):
    got = profile.shape(spark.createDataFrame([(1, 2)], "_a int, b int")).first()
    assert (got["n_columns"], got["column_names"]) == (2, ["_a", "b"])


def test_flag_rates_come_from_one_aggregate(spark):
    rows = spark.createDataFrame([(3, 1), (5, 1)], "n bigint, low bigint")
    counts = [("low", F.sum("low")), ("copy", F.sum("n") - F.count("*"))]
    found = profile.flag_rates(rows, F.sum("n"), counts)
    assert {r["flag"]: (r["true_count"], r["false_count"], r["true_rate"]) for r in found.collect()} == {"low": (2, 6, 0.25), "copy": (6, 2, 0.75)}
    assert "Join" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    assert {tuple(r)[1:] for r in profile.flag_rates(rows.limit(0), F.sum("n"), counts).collect()} == {(0, 0, None)}


def test_numbers_too_large_for_a_double_are_null(spark):
    rows = spark.createDataFrame([("1e400",), ("-1e400",), ("1e300",)], "v string")
    assert [r[0] for r in rows.select(plain_number(F.col("v"))).collect()] == [None, None, 1e300]


@pytest.mark.parametrize("text, read", [("2025-03-04 05:06", True), ("2025-3-4 05:06", False), ("2025-03-04 5:06", False), ("0000-03-04 05:06", False)])
def test_event_times_need_two_digits_and_a_year(spark, text, read):
    rows = spark.createDataFrame([(text,)], "v string")
    assert (rows.select(parse_event_time(F.col("v"))).first()[0] is not None) == read


def _workbook(cell):
    """A made-up workbook of one header and one data cell."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="D" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="s.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>A</t></si><si><t>x</t><rPh><t>guide</t></rPh></si></sst>")
        z.writestr("xl/s.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2">{cell}</row></sheetData></worksheet>')
    return out.getvalue()


def test_any_broken_cell_makes_the_workbook_unreadable():
    assert list(decode_workbook(_workbook('<c r="A2" t="s"><v>1</v></c>'), "D", {"A"})) == [(1, {"A": "x"})]
    for cell in ('<c r="A2" t="s"><v>99</v></c>', '<c r="A2" t="s"><v>z</v></c>', '<c r="22"><v>1</v></c>'):
        with pytest.raises(WorkbookError):
            list(decode_workbook(_workbook(cell), "D", {"A"}))


def test_first_rows_are_limited_before_the_shuffle(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 2)], "k string, n int")
    first = dedup.keep_first(rows, ["k"], ["n"])
    assert sorted(map(tuple, first.collect()), key=str) == [("a", 2), (None, 1)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")


def test_skew_outliers_count_each_line_once(spark, tmp_path):
    rows = [base_row(Account=a, Log_Skew_Seconds=s) for a, s in (("acct_1", "0"), ("ACCT-1", None), ("ACCT-1", "90"), ("Acct 1", "-70"), (None, "5"))]
    frame = raw_frame(spark, rows).drop(S.COPY_ID)
    frame.unionByName(frame.limit(2)).write.parquet(f"{tmp_path}/usage_raw.parquet")
    got = {r[0]: tuple(r[1:]) for r in jobs.skew_outliers_by_account(spark, str(tmp_path)).collect()}
    assert got == {"ACCT-1": (4, 2, 0.5, 10.0), None: (1, 0, 0.0, None)}


def test_first_looks_at_a_small_export(spark, tmp_path):
    rows = [base_row(Loaded_At=datetime(2025, 3, 6, 10), Account=a, Region=r, TS=t)
            for a, r, t in (("ACCT-1", "us-east-1", "2025-03-04 10:00:00"), ("ACCT-1", "us-east-1", "2025-03-04 09:00:00"), ("ACCT-2", None, "junk"))]
    raw_frame(spark, rows).drop(S.COPY_ID).write.parquet(f"{tmp_path}/usage_raw.parquet")

    def run(job, **options):
        return [tuple(r) for r in job(spark, str(tmp_path), **options).collect()]

    found = run(jobs.raw_data_exploration, account_top=1)
    assert sorted(r[1:] for r in found if r[0] == "variants") == [("Account", "ACCT-1", 2), ("Region", "us-east-1", 2), ("Unit", "s", 3)]
    assert [r[2:] for r in found if r[0] == "shape"] == [("rows", 3), ("columns", 28)]
    nulls = {r[1]: r[3] for r in found if r[0] == "nulls"}
    assert len(nulls) == 28 and (nulls["Account"], nulls["Region"], nulls["Pricing_Type"]) == (0, 1, 3)
    assert run(jobs.region_mapping_counts) == [(1, "us-east-1", "us-east-1", 2)]
    assert run(jobs.sku_distinct_mappings) == [(1, "VM-STD-2", "VM-STD-2", "f1.xlsx", 1)]
    assert run(jobs.preview_account_ticket_rows, k=2) == [("f1.xlsx", i, "ACCT-1", "ACCT-1", None, None) for i in (1, 2)]
    assert [r[2:] for r in run(jobs.late_arrival_report)] == [(3, 2, 1, 49.0)]
