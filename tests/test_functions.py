"""Per-value vectors for every column cleaner, including odd spellings and placeholders."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidybill import session
from tidybill.functions import categories as cat
from tidybill.functions import identifiers as ids
from tidybill.functions import measures as ms
from tidybill.functions import privacy as pv
from tidybill.functions import text as tx
from tidybill.functions import times as tm


def run(spark, fn, values, n_args=1):
    if n_args == 1:
        df = spark.createDataFrame([(v,) for v in values], "a string")
        out = df.select(fn(F.col("a")).alias("r")).collect()
    else:
        df = spark.createDataFrame(values, ", ".join(f"a{i} string" for i in range(n_args)))
        out = df.select(fn(*[F.col(f"a{i}") for i in range(n_args)]).alias("r")).collect()
    return [r.r for r in out]


def check(spark, fn, cases):
    got = run(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_reader_markers(spark):
    check(spark, tx.reader_nulls, [("N/A", None), ("NA", None), ("", None), ("nan", None),
                                   (" NA", " NA"), ("na", "na"), ("  ", "  "), (None, None), ("x", "x")])


def test_account(spark):
    check(spark, ids.clean_account_id, [
        ("ACCT003", "ACCT-003"), (" acct_003 ", "ACCT-003"), ("acct  3", "ACCT--3"), ("na", None),
        ("Na", "NA"), ("Acct 001", "ACCT-001"), ("\tacct001", "ACCT-001"), (None, None), ("NA", None),
        (" acct_7　", "ACCT-7"),
    ])


def test_ticket(spark):
    check(spark, ids.clean_ticket_id, [
        ("tkt-6679", "T-6679"), ("ticket6679", "T-6679"), ("TICKET-6679", "T-6679"), ("Tkt6679", "T-6679"),
        (" tkt-6679 ", "T-6679"), ("tkt_6679", "TKT_6679"), ("T-5", "T-5"), ("N/A", None), ("tkt-007", "T-007"),
    ])


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_timestamps(spark):
    check(spark, tm.parse_event_time, [
        ("2025/03/04 10:00", ts("2025-03-04 10:00:00")),
        ("04-03-2025 10:00", ts("2025-03-04 10:00:00")),
        ("2025-03-04 10:00:00.9", ts("2025-03-04 10:00:00")),
        ("2025-03-04T15:30:00+05:30", ts("2025-03-04 10:00:00")),
        ("2025-03-04 25:05", ts("2025-03-04 01:05:00")),
        ("2025-03-04 34:05", ts("2025-03-04 10:05:00")),
        ("04/03/2025", ts("2025-04-03 00:00:00")),
        ("25/03/2025", ts("2025-03-25 00:00:00")),
        ("2025-03-04T25:05", None), ("2025-03-04 48:00", None), ("2025-02-30 10:00", None),
        ("03-25-2025", None), ("10:00", None), ("2025-03-04 10:00 IST", None),
        ("2025-01-01T00:00:00Z", ts("2025-01-01 00:00:00")),
        ("2025-01-01T00:00:00 UTC", ts("2025-01-01 00:00:00")),
        ("2025-01-01T05:30:00-0100", ts("2025-01-01 06:30:00")),
        (" 2025-01-01 00:00:00 ", ts("2025-01-01 00:00:00")),
        ("TBD", None), ("na", None), ("", None), (None, None), ("2025-01-01 10:61", None),
    ])


def test_sku(spark):
    check(spark, ids.clean_sku, [
        ("vm.std.2", "VM-STD-2"), ("vmstd2", "VM-STD-2"), ("VM_STD_2", "VM-STD-2"), ("db_large", "DB-LARGE"),
        ("vm std 2", "VM STD 2"), ("K8SNODE4", "K8SNODE4"), ("", None), (" ", None), ("N/A", "N/A"), (None, None),
    ])


def test_usage_seconds(spark):
    cases = [(("12,000", "sec"), 12000), (("1.5", "HRS"), 5400), (("4.1", "min"), 245), (("5", "mins"), 5),
             (("abc", "s"), None), ((None, "s"), None), (("inf", "s"), None), (("1_000", "s"), None),
             (("12..5", "s"), None), (("", "s"), None), (("1e2", None), 100), (("-3.9", "s"), -3)]
    got = run(spark, ms.usage_seconds, [c[0] for c in cases], 2)
    assert got == [c[1] for c in cases]


def test_cost(spark):
    check(spark, ms.clean_cost, [
        ("₹1,200.50", Decimal("1200.50")), ("1.234,56", Decimal("1234.56")), ("1234,56", Decimal("1234.56")),
        ("-$5", Decimal("-5.00")), ("1,200", Decimal("1.20")), ("Rs. 1200", Decimal("0.12")),
        ("1e3", Decimal("13.00")), ("1,200,000", None), ("2.675", Decimal("2.68")), ("TBD", None),
        ("--", None), ("na", None), (" 0.01 ", Decimal("0.01")), ("S$-0.17", Decimal("-0.17")),
    ])


def test_currency(spark):
    check(spark, cat.clean_currency, [
        ("us dollar", "USD"), ("CAD$", "USD"), ("S$", "USD"), ("rupees", "INR"), ("€", "EUR"), ("gbp", "GBP"),
        ("£", "£"), (None, "UNKNOWN"), ("Pound Sterling", "POUND STERLING"), ("INR ", "INR"), ("NA", "UNKNOWN"),
    ])


def test_region(spark):
    check(spark, cat.clean_region, [
        ("Asia Pacific  (Mumbai)", "ap-south-1"), ("singapore", "ap-southeast-1"), ("US_WEST_2", "us_west_2"),
        ("Oregon", "oregon"), ("na", None), ("NA", "na"),
    ])


def test_free_tier(spark):
    check(spark, cat.clean_free_tier, [
        ("free-tier", "FREE_TIER"), ("not free", "FREE_TIER"), ("free_credit", "CREDIT"),
        ("Promo Credit", "CREDIT"), ("yes", "NONE"), (None, "NONE"), ("None", "NONE"),
    ])


def test_tag_owner(spark):
    check(spark, cat.clean_tag_owner, [
        ("Grp_Data Eng", "team-data-eng"), ("teamwork", "team-work"), ("TEAM  Infra", "team-infra"),
        ("Alpha", "alpha"), ("Data-Eng", "data-eng"), ("unassigned", "unassigned"), (None, "UNTAGGED"),
    ])


def test_tag_env(spark):
    check(spark, cat.clean_tag_env, [("production", "PROD"), ("qa", "TEST"), ("uat", "UNKNOWN"),
                                     ("sandbox", "UNKNOWN"), ("", "UNTAGGED")])


def test_resource(spark):
    check(spark, ids.clean_resource_id, [
        ("res_vm.001", "RES-VM-001"), ("res-vm-001-a", "INVALID-RES-VM-001-A"),
        ("res-obj-7", "INVALID-RES-OBJ-7"), ("vm-12", "INVALID-VM-12"), (None, None),
    ])
    df = spark.createDataFrame([("RES-VM-1",), ("INVALID-X",), (None,)], "a string")
    assert [r[0] for r in df.select(ids.resource_id_valid(F.col("a"))).collect()] == [True, False, True]


def test_mask(spark):
    check(spark, pv.mask_pii, [
        ("a.b@example.com", "***@***.***"), ("a@mail.example.com", "***@***.***.com"),
        ("call +91 98765 43210", "call +***-***-****"), ("on 2025-01-15", "on ***-***-****"),
        ("raised by Jane Doe", "raised by [MASKED]"), ("Contact Jane Doe", "Contact Jane Doe"),
        (None, None), ("  keep  ", "  keep  "), ("from José Díaz", "from José Díaz"),
    ])


def test_incident(spark):
    check(spark, ids.clean_incident_id, [
        ("Incident-6123", "INC-6123"), ("INCI_6123", "INC-6123"), ("INC6123", "INC-6123"),
        ("inc_6123", "INC_6123"), ("incident 9577", "INCIDENT 9577"), ("INC-1866", "INC-1866"),
    ])


def test_price_version(spark):
    check(spark, ids.clean_price_version, [
        ("v1", "V1"), ("V1.0", "V1"), ("1", "V1"), ("2025q1", "2025-Q1"), ("2025-Q2", "2025-Q2"),
        ("2025", "V2025"), ("v1.5", "V1.5"), (None, "UNKNOWN"), ("latest", "LATEST"),
    ])


def test_fx(spark):
    check(spark, ms.clean_fx_rate, [("83.12346", Decimal("83.1235")), ("83,1", None), (" 90.5521", Decimal("90.5521")),
                                    ("1", Decimal("1.0000")), ("0", Decimal("0.0000")), ("inf", None), ("1e2", Decimal("100.0000"))])


def test_cost_inr(spark):
    df = spark.createDataFrame(
        [(Decimal("10"), "USD", Decimal("83")), (Decimal("10"), "INR", Decimal("83")), (Decimal("10"), "USD", Decimal("0")),
         (Decimal("10"), "UNKNOWN", Decimal("83")), (Decimal("10"), "USD", None), (None, "USD", Decimal("83"))],
        "c decimal(18,2), cur string, fx decimal(12,4)")
    got = [r[0] for r in df.select(ms.cost_to_inr(F.col("c"), F.col("cur"), F.col("fx"))).collect()]
    assert got == [Decimal("830.00"), Decimal("10.00"), Decimal("10.00"), Decimal("10.00"), None, None]


def test_pricing(spark):
    check(spark, cat.clean_pricing_type, [("on-demand", "ON_DEMAND"), ("ri", "RESERVED"), ("spot price", "RESERVED"),
                                          ("preemptible", "SPOT"), ("on demand", "UNKNOWN"), ("savings plan", "UNKNOWN")])


def test_department_project(spark):
    check(spark, cat.clean_department, [("data science", "DATA_SCIENCE"), ("prod", "PRODUCT"), ("security", "UNALLOCATED"),
                                        ("Data-Science", "DATA_SCIENCE"), (None, "UNALLOCATED")])
    check(spark, cat.clean_project, [("alpha", "PROJ-ALPHA"), ("proj_alpha", "PROJ-ALPHA"), ("Proj Alpha", "PROJ-ALPHA"),
                                     ("proj-gamma", "UNALLOCATED"), ("epsilon", "UNALLOCATED")])


def test_sla(spark):
    check(spark, cat.clean_sla_event, [("y", True), ("true", True), ("1", True), ("Yes", True), ("no", False),
                                       ("1.0", False), (None, False)])


def test_numbers_and_skew(spark):
    check(spark, tx.plain_number, [("1e2", 100.0), ("-1.9", -1.9), ("NaN", None), ("inf", None), ("x", None),
                                   ("12,000", None), ("", None)])
    base = dt.datetime(2025, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(base, 90.0), (base, -1.9), (base, 0.7), (base, None), (None, 5.0), (base, 1e300)],
                               "t timestamp, s double")
    got = [r[0] for r in df.select(tm.correct_skew(F.col("t"), F.col("s"))).collect()]
    assert got == [dt.datetime(2025, 1, 1, 9, 58, 30), dt.datetime(2025, 1, 1, 10, 0, 1), base, base, None, base]


@pytest.mark.parametrize("value,expected", [(299, True), (-5, True), (300, False), (None, False)])
def test_idle(spark, value, expected):
    df = spark.createDataFrame([(value,)], "u bigint")
    assert df.select(ms.is_idle(F.col("u"))).first()[0] is expected


def test_trimmed_text_is_cleaned_as_any_text_is(spark):
    texts = spark.createDataFrame([(t,) for t in (None, "", " na ", "\tAcct 12　", " $ usd", "N/A", "re-served_", " 1.5 ")], "t string")
    cleaners = [cat.clean_currency, cat.clean_free_tier, cat.clean_pricing_type, ids.normalise_account, tx.plain_number]
    trimmed = texts.withColumn("s", tx.strip_ws(F.col("t")))
    for row in trimmed.select(*[c(F.col("t")).eqNullSafe(c.trimmed(F.col("s"))) for c in cleaners]).collect():
        assert all(row)


def test_cleaning_makes_methods_that_the_jvm_compiles(spark):
    before = spark.conf.get(session.METHOD_LIMIT)
    try:
        for limit, want in (("65535", "8000"), ("4000", "4000")):
            spark.conf.set(session.METHOD_LIMIT, limit)
            session.compile_in_pieces(spark)
            assert spark.conf.get(session.METHOD_LIMIT) == want
    finally:
        spark.conf.set(session.METHOD_LIMIT, before)
