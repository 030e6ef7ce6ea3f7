"""Spark jobs against their reference SQL, run in DuckDB over the same parquet tables."""

import glob
import math
import os

import duckdb
import pytest

from tidybill.plans import jobs
from tidybill.plans.oracles import ORACLE_SQL


def duck(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duck(folder, ORACLE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = [tuple(r) for r in df.collect()]
    assert canon(got) == canon(want)
