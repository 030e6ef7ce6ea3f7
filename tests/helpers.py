"""Builders for small raw export frames used by the table-level tests."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidybill import schema as S
from tidybill.sources.raw import with_reader_nulls


def raw_frame(spark, rows):
    """A raw export frame from dicts of export columns; file, line and copy id default by position."""
    cols = [S.FILE, S.LINE, S.LOADED_AT, *S.EXPORT_COLUMNS, S.COPY_ID]
    data = []
    for i, r in enumerate(rows):
        rec = {S.FILE: "f1.xlsx", S.LINE: i + 1, S.LOADED_AT: None, S.COPY_ID: i}
        rec.update(r)
        data.append(tuple(rec.get(c) for c in cols))
    schema = S.raw_text_schema().add(S.COPY_ID, T.LongType())
    df = spark.createDataFrame(data, schema)
    return with_reader_nulls(df).withColumn(S.LOADED_AT, F.coalesce(F.col(S.LOADED_AT), F.current_timestamp()))


def base_row(**kw):
    row = {"Account": "ACCT-1", "TS": "2025-03-04 10:00:00", "SKU": "VM-STD-2", "Usage": "100", "Unit": "s",
           "Cost": "1.00", "Currency": "INR", "FX_Rate": "1", "Region": "us-east-1"}
    row.update(kw)
    return row
