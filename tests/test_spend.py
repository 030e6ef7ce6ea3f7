"""Statements, restored rates, usage alerts, re-delivered files and caller options, on small made-up exports."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import base_row, raw_frame
from tidybill import schema as S
from tidybill.functions.measures import clean_cost
from tidybill.functions.privacy import SHARING_RULES, mask_by_rules
from tidybill.operators.lookup import suggest_skus
from tidybill.plans import deliveries, spend


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, name="usage_raw"):
        raw_frame(spark, rows).drop(S.COPY_ID).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_statement_splits_lines_at_the_close_of_the_month(spark, folder):
    march = [(datetime(2025, 4, 2, 23, 59), "1.00"), (datetime(2025, 4, 3), "2.00"), (datetime(2025, 5, 1), "-4.00"), (datetime(2025, 4, 1), "x")]
    rows = [base_row(TS=f"2025-03-04 10:00:0{i}", Loaded_At=at, Cost=cost) for i, (at, cost) in enumerate(march)]
    rows += [base_row(TS="2025-04-01 00:00:00", Loaded_At=datetime(2025, 5, 1)), base_row(TS="junk"), base_row(Account=None)]
    got = rows_of(spend.monthly_account_statement(spark, folder(rows)), "month")
    assert got == [("ACCT-1", date(2025, 3, 1), 2, 2, Decimal("1.00"), Decimal("-2.00"), 1),
                   ("ACCT-1", date(2025, 4, 1), 1, 0, Decimal("1.00"), Decimal("0.00"), 0)]


def test_missing_rates_come_from_the_latest_day_with_one(spark, folder):
    known = [("2025-03-01", "80.0001"), ("2025-03-01", "80.0002"), ("2025-03-01", "-5"), ("2025-03-04", "90")]
    lost = [("2025-02-28", None), ("2025-03-01", "0"), ("2025-03-03", None), ("2025-03-09", None), ("junk", None)]
    rows = [base_row(TS=f"{day} 10:00:{i:02d}" if day != "junk" else day, FX_Rate=rate, Currency="USD", Cost="10.00")
            for i, (day, rate) in enumerate(known + lost)]
    got = rows_of(spend.restore_missing_fx(spark, folder(rows)).select("sheet_row", "rate_date", "fx_used", "cost_inr"), "sheet_row")
    first, later = (date(2025, 3, 1), Decimal("80.0002"), Decimal("800.00")), (date(2025, 3, 4), Decimal("90.0000"), Decimal("900.00"))
    none = (None, None, None)
    assert got == [(3, *first), (5, *none), (6, *first), (7, *first), (8, *later), (9, *none)]


def test_alerts_compare_with_the_thirty_days_before(spark, folder):
    days = [("2025-01-01", 5), ("2025-01-02", 100), ("2025-01-03", 100), ("2025-02-01", 104), ("2025-04-01", 7)]
    rows = [base_row(TS=f"{day} 10:00:00", Usage=str(n)) for day, n in days]
    got = rows_of(spend.rolling_usage_alerts(spark, folder(rows)).select("usage_date", "past_days", "past_mean", "zscore", "is_alert"), "usage_date")
    assert [r[1:] for r in got] == [(0, None, None, False), (1, 5.0, None, False), (2, 52.5, pytest.approx(47.5 / 67.17514421), False),
                                    (2, 100.0, 4.0, True), (0, None, None, False)]


def test_lone_commas_are_read_both_ways(spark, folder):
    costs = ["1,200", "1,200,000", "1.234,56", "12.50", None, ","]
    rows = [base_row(TS=f"2025-03-04 10:00:0{i}", Cost=cost) for i, cost in enumerate(costs)]
    got = rows_of(spend.lone_comma_impact(spark, folder(rows)), "currency_clean")
    assert got == [("INR", 6, 3, Decimal("1248.26"), Decimal("1202447.06"), 2, 1)]
    with pytest.raises(ValueError):
        clean_cost(F.lit("1"), lone_comma="either")


def _file(name, costs, start=0):
    return [base_row(Export_File=name, Sheet_Row=i + 1, TS=f"2025-03-04 10:00:{start + i:02d}", Cost=cost) for i, cost in enumerate(costs)]


def test_files_delivered_again_are_recognised_by_content(spark, folder):
    folder(_file("a", ["1", "2", None]) + _file("b", ["5", "6"], 10))
    again = _file("c", ["1", "2", None]) + _file("c", ["1"]) + _file("d", ["1", "2"]) + _file("e", ["1", "9", ""]) + _file("f", ["7"], 20) + _file("g", ["7"], 20)
    # The empty cell of file e differs from the null cell of file a, so it must not pass the reader markers here.
    frame = raw_frame(spark, again).drop(S.COPY_ID).withColumn("Cost", F.when((F.col(S.FILE) == "e") & (F.col(S.LINE) == 3), "").otherwise(F.col("Cost")))
    path = folder([], "unused")
    frame.write.parquet(f"{path}/usage_redelivered.parquet")
    report = rows_of(deliveries.redelivered_file_report(spark, path), "export_file")
    assert report == [("c", 3, "a", 3, 3, "copy"), ("d", 2, "a", 3, 2, "partial"), ("e", 3, "a", 3, 1, "revised"),
                      ("f", 1, None, None, 0, "new"), ("g", 1, None, None, 0, "new")]
    first, later = spark.read.parquet(f"{path}/usage_raw.parquet"), spark.read.parquet(f"{path}/usage_redelivered.parquet")
    assert rows_of(deliveries.new_files(first, later), S.FILE) == [("d",), ("e",), ("f",)]
    merged = deliveries.merge_redelivered_exports(spark, path)
    assert merged.columns == list(S.CLEAN_COLUMNS)
    assert sorted(r[0] for r in merged.select("Cost_Clean").collect() if r[0]) == [1, 2, 5, 6, 7]


def test_sharing_rules_mask_in_order_and_count(spark):
    # Invented names, addresses and numbers.
    texts = {"Contact Änne Müller-Lüd at änne.m+x@post.example.": ("Contact [name] at [email].", [1, 0, 1]),
             "call +49 151-2345 6789, not 123456789": ("call [number], not 123456789", [0, 1, 0]),
             "standby Ann Lee, FOR  Al Bo": ("standby Ann Lee, FOR [name]", [0, 0, 1]),
             "9" * 50_000: ("[number]", [0, 1, 0]), "": ("", [0, 0, 0]), None: (None, [None] * 3)}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    shared, hits = mask_by_rules(F.col("t"), SHARING_RULES)
    assert {r[0]: (r[1], r[2]) for r in frame.select("t", shared, hits).collect()} == texts


def test_unknown_codes_get_the_closest_sku(spark):
    codes = spark.createDataFrame([("VM STD 2", 3), ("VM-STD-2", 1), ("X", 1)], "sku_norm string, n_rows bigint")
    catalog = spark.createDataFrame([("vm_std.2", "VM-STD-2", "s", "VM", True), ("Y", "B", "s", "VM", False), ("Z", "A", "s", "VM", True)],
                                    "sku_alias string, sku string, service string, resource_kind string, listed boolean")
    assert rows_of(suggest_skus(codes, "sku_norm", catalog), "sku_norm") == [("VM STD 2", 3, "VM-STD-2", 2), ("X", 1, "A", 1)]
    assert rows_of(suggest_skus(codes, "sku_norm", catalog.limit(0)), "sku_norm")[0] == ("VM STD 2", 3, None, None)
