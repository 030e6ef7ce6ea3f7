"""Versions of billing records and budget alerts, on small made-up exports that arrive over time."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import base_row, raw_frame
from tidybill import schema as S
from tidybill.plans import billing, history

VERSION = ("Account_Clean", "TS_UTC", "SKU_Clean", "version_no", *history.STATE, "valid_from", "valid_to")


def test_versions_follow_the_last_line_of_each_load(spark, tmp_path):
    loads = [datetime(2025, 3, d) for d in (5, 6, 7, 8)]
    line = lambda load, cost, **kw: base_row(Loaded_At=loads[load], Export_File=f"f{load}", Cost=cost, **kw)
    rows = [line(0, "5.00"), line(0, "6.00"), line(1, "6.00"), line(1, "7.00", Usage="9"), line(2, "6.00"), line(3, "7.00", Usage="9", Tag_Env="dev"),
            line(3, "8.00", TS="junk"), line(3, None, TS=None)]
    for name, part in (("a", rows[:3]), ("b", rows[3:6]), ("b", rows[3:])):
        numbered = [{**r, S.LINE: i + (0 if name == "a" else 10), S.COPY_ID: i} for i, r in enumerate(part)]
        history.add_delivery(spark, raw_frame(spark, numbered), f"file://{tmp_path}/store", name)
    all_versions = history.versions(spark, f"file://{tmp_path}/store")
    got = [tuple(r) for r in all_versions.where("TS_UTC is not null").orderBy("version_no").select("version_no", "Cost_INR", "valid_from", "valid_to").collect()]
    # The second load's 6.00 and the third's repeat a line word for word; the last load repeats the second but for a tag.
    assert got == [(1, Decimal("6.00"), loads[0], loads[1]), (2, Decimal("7.00"), loads[1], None)]
    lost = all_versions.where("TS_UTC is null").collect()
    assert [(r["version_no"], r["Cost_INR"]) for r in lost] == [(1, None)]
    assert [r["Cost_INR"] for r in history.known_at(all_versions, loads[1] - timedelta(seconds=1)).collect()] == [Decimal("6.00")]


def test_only_lines_that_give_a_state_are_cleaned(spark, tmp_path):
    """Of one load's lines of a record the last counts, and a repeated line never does."""
    loads = [datetime(2025, 3, d) for d in (5, 6)]
    costs = [(0, "5.00"), (0, "6.00"), (1, "6.00"), (1, "7.00"), (1, "5.00")]
    rows = [{**base_row(Loaded_At=loads[load], Export_File=f"f{load}", Cost=cost), S.LINE: i, S.COPY_ID: i} for i, (load, cost) in enumerate(costs)]
    history.add_delivery(spark, raw_frame(spark, rows), f"file://{tmp_path}/store", "a")
    lines = lambda table: sorted(r[0] for r in spark.read.parquet(f"file://{tmp_path}/store/{table}").select(S.LINE).collect())
    assert (lines("lines"), lines("states"), lines("stateless")) == ([0, 1, 3], [1, 3], [0, 2, 4])


def test_a_past_date_shows_what_was_loaded_until_then(spark, tmp_path):
    draw = random.Random(3)
    rows = [base_row(Loaded_At=datetime(2025, 3, 1 + i // 12), Export_File=f"f{i // 12}", Account=f"A-{draw.randint(1, 3)}", Cost=f"{draw.randint(1, 3)}.00",
                     TS=draw.choice(["2025-02-01 00:00:00", "2025-02-02 00:00:00", "junk"])) for i in range(72)]
    frame = raw_frame(spark, rows)
    history.add_delivery(spark, frame, f"file://{tmp_path}/whole", "all")
    for day in (1, 3, 4):
        moment = datetime(2025, 3, day)
        history.add_delivery(spark, frame.where(F.col(S.LOADED_AT) <= F.lit(moment)), f"file://{tmp_path}/{day}", "all")
        short = history.versions(spark, f"file://{tmp_path}/{day}").where("valid_to is null")
        columns = [x for x in VERSION if x != "valid_to"]
        known = history.known_at(history.versions(spark, f"file://{tmp_path}/whole"), moment)
        assert sorted(map(tuple, known.select(*columns).collect()), key=repr) == sorted(map(tuple, short.select(*columns).collect()), key=repr) != []


def _alerts(rows, budget):
    """Brute force over lines in load order, the first of each record only."""
    seen, spent, found = set(), defaultdict(Decimal), {}
    loads = defaultdict(list)
    for r in rows:
        loads[r["Loaded_At"]].append(r)
    for load in sorted(loads):
        for r in sorted(loads[load], key=lambda r: (r["Export_File"], r["Sheet_Row"])):
            key = r["Account_Clean"], r["TS_UTC"], r["SKU_Clean"]
            at = r["TS_UTC_Corrected"]
            if key in seen:
                continue
            seen.add(key)
            if r["Account_Clean"] and at and r["Cost_INR"] is not None:
                month = date(at.year, at.month, 1)
                after = date(at.year + at.month // 12, at.month % 12 + 1, 1)
                if load < datetime(after.year, after.month, 1) + timedelta(hours=48):
                    spent[r["Account_Clean"], month] += r["Cost_INR"]
        for key, amount in spent.items():
            if amount > budget and key not in found:
                found[key] = load, amount
    return sorted((*k, *v) for k, v in found.items())
