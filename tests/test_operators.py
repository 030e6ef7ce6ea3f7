"""Table-level behaviour: duplicates, spike scores, the clean table and the quality checks."""

import math
from decimal import Decimal

from tidybill import schema as S
from tidybill.operators import dedup
from tidybill.plans import billing
from tests.helpers import base_row, raw_frame


def flags(spark, rows):
    cleaned = billing.cleaned_rows(raw_frame(spark, rows))
    out = dedup.flag_duplicates(cleaned).orderBy(S.LINE, S.COPY_ID)
    return [r["Duplicate_Flag"] for r in out.collect()]


def test_spelling_variants_are_duplicates(spark):
    rows = [base_row(Account="ACCT001", SKU="vm.std.2", Cost="5"),
            base_row(Account=" acct_001 ", SKU="VMSTD2", TS="2025/03/04 10:00", Cost="7")]
    rows[0]["Account"] = "acct-001"
    assert flags(spark, rows) == [False, True]


def test_unparseable_times_of_one_account_and_sku_collapse(spark):
    rows = [base_row(TS="TBD"), base_row(TS="pending"), base_row(TS="TBD", Account="ACCT-2")]
    assert flags(spark, rows) == [False, True, False]


def test_equal_only_after_skew_correction_is_not_duplicate(spark):
    rows = [base_row(TS="2025-03-04 10:00:00", Log_Skew_Seconds="60"),
            base_row(TS="2025-03-04 09:59:00", Log_Skew_Seconds="0")]
    assert flags(spark, rows) == [False, False]


def test_verbatim_copies_one_kept(spark):
    row = base_row()
    rows = [dict(row, Sheet_Row=1, _copy_id=7), dict(row, Sheet_Row=1, _copy_id=3), base_row(TS="2025-03-05 10:00")]
    cleaned = billing.cleaned_rows(raw_frame(spark, rows))
    out = dedup.flag_duplicates(cleaned).collect()
    assert sorted(r["Duplicate_Flag"] for r in out) == [False, False, True]
    assert dedup.keep_first(cleaned).count() == 2


def test_first_line_wins_whatever_the_physical_order(spark):
    rows = [dict(base_row(Cost="2"), Export_File="b.xlsx", Sheet_Row=1),
            dict(base_row(Cost="1"), Export_File="a.xlsx", Sheet_Row=9)]
    cleaned = billing.cleaned_rows(raw_frame(spark, rows))
    kept = dedup.keep_first(cleaned).collect()
    assert [(r[S.FILE], r["Cost_Clean"]) for r in kept] == [("a.xlsx", Decimal("1.00"))]


def scores(spark, usages, account="ACCT-1"):
    rows = [base_row(Usage=str(u), Account=account, TS=f"2025-03-04 10:{i:02d}") for i, u in enumerate(usages)]
    out = billing.scored_rows(raw_frame(spark, rows)).orderBy(S.LINE).collect()
    return [(r["Usage_ZScore"], r["Anomaly_Flag"]) for r in out]


def test_spike_of_eleven_values_is_flagged(spark):
    z, flag = scores(spark, [100] * 10 + [1000])[-1]
    assert abs(z - 3.015) < 1e-3 and flag is True


def test_spike_of_ten_values_is_not_flagged(spark):
    z, flag = scores(spark, [100] * 9 + [1000])[-1]
    assert abs(z - 2.846) < 1e-3 and flag is False


def test_constant_single_and_null_key_groups(spark):
    assert scores(spark, [5, 5, 5]) == [(0.0, False)] * 3
    assert scores(spark, [5]) == [(None, False)]
    assert scores(spark, [5, 6], account="na") == [(None, False), (None, False)]


def test_clean_table_keeps_spike_scored_before_removal(spark):
    rows = [base_row(Usage="100", TS=f"2025-03-04 10:{i:02d}") for i in range(10)]
    rows.append(base_row(Usage="1000", TS="2025-03-04 11:00"))
    rows.append(base_row(Usage="100", TS="2025-03-04 10:00", Account="acct_1"))  # duplicate of the first
    table = billing.clean_table(raw_frame(spark, rows))
    out = table.collect()
    assert len(out) == 11
    assert table.columns == list(S.CLEAN_COLUMNS)
    assert [r["Usage_Seconds"] for r in out if r["Anomaly_Flag"]] == [1000]
    assert all(r["Duplicate_Flag"] is False for r in out)
    for col in S.NEVER_NULL:
        assert all(r[col] is not None for r in out), col


def test_dedup_outcome_counts(spark):
    rows = [base_row(), base_row(Account="acct_1"), base_row(TS="2025-03-05 10:00")]
    out = billing.dedup_outcome(billing.cleaned_rows(raw_frame(spark, rows)), 28).first()
    assert (out.rows_in, out.rows_out, out.duplicates_removed) == (3, 2, 1)
    assert math.isclose(out.removed_share, 1 / 3)


def test_clean_table_does_not_depend_on_partitioning(spark, tiny_dir):
    import os

    from tidybill.sources.raw import read_usage_parquet, with_reader_nulls

    raw = read_usage_parquet(spark, os.path.join(tiny_dir, "usage_raw.parquet"))
    one = billing.clean_table(with_reader_nulls(raw.repartition(1)))
    many = billing.clean_table(with_reader_nulls(raw.repartition(7, "Account")))
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_clean_table_shuffles_whole_rows_once(spark):
    """Also where the norms are too large to go to every task; a spike without a readable time keeps its flag."""
    rows = [base_row(TS=f"2025-03-04 10:{i:02d}:00", Ticket_Text="hello") for i in range(30)] + [base_row(TS="junk", Usage="9000", Ticket_Text="hello")]
    table = billing.clean_table(raw_frame(spark, rows))
    limits = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        table = table.select("*")
        assert [(r["TS_UTC_Corrected"], r["Usage_Seconds"]) for r in table.where("Anomaly_Flag").collect()] == [(None, 9000)]
        plan = table._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in limits.items():
            spark.conf.set(name, value)
    # Lines of the plan lead from the written rows down their own branch, the first, to the input.
    own = plan.split("BroadcastExchange")[0].split("HashAggregate")[0]
    assert own.count("Exchange hashpartitioning") == 1
