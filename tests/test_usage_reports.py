"""Reports over the kept lines, against brute force over the clean table and on small made-up exports."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import base_row, raw_frame
from tidybill import schema as S
from tidybill.operators.components import components
from tidybill.operators.grouping import sessions
from tidybill.operators.segments import segment_starts
from tidybill.operators.similar import similar_pairs
from tidybill.plans import jobs, reports, spend
from tidybill.plans.spend import apportioned


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, name="export"):
        raw_frame(spark, rows).drop(S.COPY_ID).write.parquet(f"{tmp_path}/{name}/usage_raw.parquet")
        return f"{tmp_path}/{name}"
    return write


@pytest.fixture(scope="module")
def clean(spark, tiny_dir):
    """The clean table of the smallest scale, as the batch job gives it."""
    return jobs.clean_table(spark, tiny_dir).collect()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def month_of(at):
    return at and date(at.year, at.month, 1)


def total(costs):
    return sum((x for x in costs if x is not None), Decimal("0.00"))


def test_price_periods_include_both_ends(spark, folder):
    times = ["2025-01-01 00:00:00", "2025-03-31 23:59:59", "2025-04-01 00:00:00", "2024-12-31 23:59:59"]
    rows = [base_row(TS=at, Price_Version="2025q1") for at in times]
    rows += [base_row(TS=times[0], SKU=f"x{i}", Price_Version=v) for i, v in enumerate(["2025-Q7", "v2", None, "latest"])] + [base_row(TS="junk", Price_Version="2024-Q4")]
    got = sorted(reports.price_period_check(spark, folder(rows)).collect(), key=lambda r: r["sheet_row"])
    assert [r["in_period"] for r in got] == [True, True, False, False, None, None, None, None, None]
    assert (got[0]["period_start"], got[0]["period_end"]) == (date(2025, 1, 1), date(2025, 3, 31))
    assert [r["period_start"] for r in got[4:]] == [None] * 4 + [date(2024, 10, 1)] and got[8]["period_end"] == date(2024, 12, 31)


def test_sessions_equal_brute_force(spark):
    draw = random.Random(2)
    start = datetime(2025, 1, 1)
    rows = [(draw.choice("ab"), start + timedelta(seconds=draw.choice([0, 3600, 3599, 3601]) * draw.randint(0, 60))) for _ in range(120)]
    rows += [("c", start), ("c", start + timedelta(hours=1)), ("c", start + timedelta(hours=2, seconds=1))]
    frame = spark.createDataFrame(rows, "k string, t timestamp")
    want = []
    for key in "abc":
        runs = []
        for at in sorted(t for k, t in rows if k == key):
            if not runs or at - runs[-1][-1] > timedelta(hours=1):
                runs.append([])
            runs[-1].append(at)
        want += [(key, r[0], r[-1], len(r)) for r in runs]
    assert rows_of(sessions(frame, "k", "t", 3600)) == sorted(want, key=repr) and len([w for w in want if w[0] == "c"]) == 2


def test_resource_sessions_cover_every_row_once(spark, tiny_dir, clean):
    used = [r for r in clean if r["Resource_ID_Valid"] and r["Resource_ID_Clean"] and r["TS_UTC_Corrected"]]
    got = reports.resource_sessions(spark, tiny_dir).collect()
    assert sum(r["rows"] for r in got) == len(used) > 0
    assert sum(r["cost_inr_total"] for r in got) == total(r["Cost_INR"] for r in used)
    assert sum(r["usage_seconds_total"] for r in got) == sum(r["Usage_Seconds"] or 0 for r in used)


def test_subtotals_tell_missing_values_from_totals(spark, tiny_dir, clean):
    want = defaultdict(list)
    for r in clean:
        keys = (r["Department_Clean"], r["Project_Clean"], r["Region_Clean"], month_of(r["TS_UTC_Corrected"]))
        for level in range(5):
            want[level, *keys[:level], *[None] * (4 - level)].append(r["Cost_INR"])
    assert rows_of(reports.spend_subtotals(spark, tiny_dir)) == sorted(((*k, len(v), total(v)) for k, v in want.items()), key=repr)


def test_incidents(spark, tiny_dir, clean):
    want = defaultdict(list)
    for r in clean:
        if r["Incident_ID_Clean"] is not None:
            want[r["Incident_ID_Clean"]].append(r)
    distinct = lambda rows, name: len({r[name] for r in rows} - {None})
    times = lambda rows: [r["TS_UTC_Corrected"] for r in rows if r["TS_UTC_Corrected"]]
    assert rows_of(reports.incident_impact_report(spark, tiny_dir)) == sorted(((
        k, min(times(v), default=None), max(times(v), default=None), len(v), distinct(v, "Account_Clean"), distinct(v, "Region_Clean"), distinct(v, "Ticket_ID_Clean"),
        sum(r["SLA_Event_Clean"] for r in v), total(r["Cost_INR"] for r in v)) for k, v in want.items()), key=repr)


def test_distinct_resources_come_from_stored_days(spark, tmp_path):
    day = lambda n: datetime(2025, 1, 1) + timedelta(days=n)
    rows = [("OPS", day(i % 9), f"r{i % 1500}") for i in range(6000)] + [("ML", day(2), None), ("OPS", None, "lost")]
    store = f"file://{tmp_path}/days"
    reports.store_daily_resources(spark.createDataFrame(rows, "Department_Clean string, TS_UTC_Corrected timestamp, Resource_ID_Clean string"), store)
    spans = [(date(2025, 1, 1), date(2025, 1, 9)), (date(2025, 1, 3), date(2025, 1, 3)), (date(2026, 1, 1), date(2026, 1, 2))]
    got = {(r["first_day"], r["department_clean"]): (r["rows"], r["resources_approx"]) for r in reports.resources_by_range(spark.read.parquet(store), spans).collect()}
    assert set(got) == {(date(2025, 1, 1), "OPS"), (date(2025, 1, 1), "ML"), (date(2025, 1, 3), "OPS"), (date(2025, 1, 3), "ML")}
    assert got[date(2025, 1, 3), "ML"] == (1, 0)
    for first, last in spans[:2]:
        own = [r for d, at, r in rows if d == "OPS" and at and first <= at.date() <= last]
        count, estimate = got[first, "OPS"]
        assert count == len(own) and abs(estimate - len(set(own))) <= 0.05 * len(set(own))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_no_similar_pair_is_missed(spark, edits):
    draw = random.Random(edits)
    values = {(draw.choice("xy"), "".join(draw.choice("abß") for _ in range(draw.randint(0, 7)))) for _ in range(150)}
    got = rows_of(similar_pairs(spark.createDataFrame(sorted(values), "block string, value string"), "value", "block", edits))
    want = {tuple(sorted((a, b))) for (p, a), (q, b) in combinations(values, 2) if p == q and _distance(a, b) <= edits and a != b}
    assert got == sorted(want, key=repr) and len(got) > 50


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    found = dict(components(spark.createDataFrame(chain + [(100, i) for i in range(101, 140)], "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_spellings_of_one_account_are_grouped(spark, folder):
    accounts = ["acct--001", "ACCT-001", "acct-001", "act-001", "ACCT-002", "ACT-1", None, "none-x", "nonf-x", "ACCT-12", "ACCT-1-2", "A-12"]
    got = rows_of(reports.account_spelling_groups(spark, folder([base_row(Account=a) for a in accounts])))
    assert got == sorted([
        ("ACCT--001", 1, "ACCT-001", 4), ("ACCT-001", 2, "ACCT-001", 4), ("ACT-001", 1, "ACCT-001", 4), ("ACT-1", 1, "ACCT-001", 4),
        ("ACCT-12", 1, "ACCT-1-2", 2), ("ACCT-1-2", 1, "ACCT-1-2", 2)], key=repr)


def test_shares_add_up_and_ties_go_to_the_first():
    assert apportioned(100, [1, 1, 1]) == [34, 33, 33] and apportioned(-100, [1, 1, 1]) == [-34, -33, -33]
    assert apportioned(5, [3, 1, 0]) == [4, 1, 0] and apportioned(0, [2, 3]) == [0, 0]
    assert sum(apportioned(10**27 + 1, [7 * 10**26, 11, 3 * 10**25])) == 10**27 + 1


def test_chargeback_charges_the_whole_month(spark, folder, tiny_dir, clean):
    spent = defaultdict(Decimal)
    for r in clean:
        if r["TS_UTC_Corrected"] and r["Cost_INR"] is not None:
            spent[month_of(r["TS_UTC_Corrected"])] += r["Cost_INR"]
    got = spend.monthly_chargeback(spark, tiny_dir).collect()
    charged = defaultdict(Decimal)
    for r in got:
        charged[r["month"]] += r["total_inr"]
        assert r["total_inr"] == r["direct_inr"] + r["shared_inr"]
    assert charged == spent
    rows = [("finance", "10.00"), ("ops", "10.00"), ("product", "-1.00"), (None, "-0.01")]
    rows = [base_row(TS="2025-03-04 10:00:00", SKU=f"s{i}", Department=d, Cost=x) for i, (d, x) in enumerate(rows)]
    rows += [base_row(TS="2025-04-04 10:00:00", Department=None, Cost="7.50"), base_row(TS="2025-05-04 10:00:00", Department="ops", Cost="-2.00")]
    money = [(str(r[0])[5:7], r[1], *map(str, r[2:])) for r in rows_of(spend.monthly_chargeback(spark, folder(rows)))]
    assert money == [("03", "FINANCE", "10.00", "-0.01", "9.99"), ("03", "OPS", "10.00", "0.00", "10.00"), ("03", "PRODUCT", "-1.00", "0.00", "-1.00"),
                     ("04", "UNALLOCATED", "7.50", "0.00", "7.50"), ("05", "OPS", "-2.00", "0.00", "-2.00")]


def _cost(values, cuts):
    price = np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, [*cuts[1:], len(values)]))


def test_cuts_cost_least_of_all():
    draw = np.random.default_rng(4)
    for n in (5, 12, 13, 16):
        values = draw.normal(size=n) + 4 * (np.arange(n) > n // 2)
        ways = [[0, *cut] for k in range(4) for cut in combinations(range(1, n), k) if all(b - a >= 4 for a, b in zip([0, *cut], [*cut, n]))] or [[0]]
        assert _cost(values, segment_starts(values, 4)) == pytest.approx(min(_cost(values, w) for w in ways))
    assert segment_starts(np.r_[np.zeros(20), np.ones(20)], 7) == [0, 20] and segment_starts(np.ones(50)) == [0]


def test_levels_of_daily_cost(spark, folder):
    costs = ["10.00"] * 9 + ["90.00", "91.00"] * 5
    rows = [base_row(TS=f"2025-03-{i + 1:02d} 10:00:00", Cost=x) for i, x in enumerate(costs)] + [base_row(TS="2025-03-01 11:00:00", Cost="x"), base_row(Account=None)]
    got = rows_of(spend.cost_change_points(spark, folder(rows)))
    assert got == [("ACCT-1", date(2025, 3, 1), date(2025, 3, 9), 9, 10.0, None), ("ACCT-1", date(2025, 3, 10), date(2025, 3, 19), 10, 90.5, 10.0)]


def test_forecast_knows_only_the_past_and_beats_repeating_it(spark, folder, data_dir):
    got = spend.spend_forecast(spark, data_dir).collect()
    error = lambda name: sum(abs(r[name] - r["actual_inr"]) for r in got)
    assert len(got) >= 100 and error("forecast_inr") <= error("past_inr")
    rows = [base_row(Account=f"ACCT-{i % 2}", TS=f"2025-{4 + i % 3:02d}-{i % 28 + 1:02d} 10:00:00", Cost=f"{i}.00") for i in range(90)]
    changed = [{**r, "Cost": "1.00"} if r["TS"] >= "2025-06-01" else r for r in rows]
    before, after = (sorted(spend.spend_forecast(spark, folder(x, name)).collect()) for x, name in ((rows, "first"), (changed, "second")))
    assert [r["forecast_inr"] for r in before] == [r["forecast_inr"] for r in after] and [r["actual_inr"] for r in before] != [r["actual_inr"] for r in after]
