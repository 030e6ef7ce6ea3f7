"""Assembly of the clean billing table and the row-level flag frames it is built from.

Plan shape (all stages are declarative; Catalyst prunes each branch to the columns it
reads):

* group norms: scan of account, SKU, usage -> partial aggregate -> small shuffle;
* rows: scan -> clean the three key parts -> first line per group in each task -> shuffle by
  key -> first line per group -> clean the other columns -> left join, by the same key, to
  the norms of records with spikes -> projection.

Spike scores use every row, duplicates included, before duplicates are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.functions import times as tm
from tidybill.operators import anomaly, dedup
from tidybill.operators.cleaning import clean_columns, clean_keys
from tidybill.sources.raw import read_usage_parquet, usage_path, with_reader_nulls

#: The columns that tell records apart in joins.
RECORD = ("Account_Clean", "_time", "SKU_Clean")


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with reader markers applied (by the caller) and every clean column added."""
    return clean_columns(raw)


def raw_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw usage export of a folder with reader markers applied."""
    return with_reader_nulls(read_usage_parquet(spark, usage_path(base_dir)))


def keyed_groups(df: DataFrame, keys: Sequence[Column], aggs: Sequence[Column], present: Column) -> DataFrame:
    """Group by ``keys`` and keep only groups whose rows satisfy ``present``.

    ``present`` depends only on the keys, so a group's rows all satisfy it or none do.
    Testing it as an aggregate, after grouping, keeps Catalyst from pushing the test
    down into the cleaning projection, where it would inline the whole time parser
    into a filter.
    """
    out = df.groupBy(*keys).agg(*aggs, F.max(present).alias("_present"))
    return out.where(F.col("_present")).drop("_present")


def scored_rows(raw: DataFrame, order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """Every raw row cleaned, with Usage_ZScore and Anomaly_Flag against norms over all rows."""
    return _scored(raw, anomaly.group_usage_stats(clean_columns(raw)), order)


def duplicate_rows(raw: DataFrame, order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """Every raw row with Duplicate_Flag; nothing is cleaned but the keys that find the first lines."""
    return dedup.mark_duplicates(raw, dedup.first_positions(clean_keys(raw), S.DEDUP_KEYS, order), order)


def _scored(raw: DataFrame, stats: DataFrame, order: Sequence[str]) -> DataFrame:
    """Raw rows cleaned and scored. Columns that the join to the norms does not need are cleaned after its shuffle."""
    return anomaly.scored(clean_columns(anomaly.with_norms(clean_keys(raw), stats, order=order)))


def record_counts(raw: DataFrame, flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per (account, UTC time, SKU): its ``rows``, ``spikes`` among them, and the rows for which each of ``flags`` holds.

    Rows are counted by record and usage before they are scored, so only these counts are joined to the norms.
    """
    names = ("rows", "spikes", *(flags or {}))
    counted = clean_columns(raw).groupBy(*S.DEDUP_KEYS, "Usage_Seconds").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(flag).alias(name) for name, flag in (flags or {}).items()])
    norms = anomaly.group_usage_stats(clean_columns(raw))
    scored = anomaly.score_usage(counted, norms, order=("TS_UTC", "Usage_Seconds"))
    return scored.withColumn("spikes", F.when(F.col("Anomaly_Flag"), F.col("rows")).otherwise(0)).groupBy(*S.DEDUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in names])


def kept_rows(raw: DataFrame, order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """First raw rows of each (account, UTC time, SKU) group with every clean column.

    Only the keys are cleaned before rows are dropped; the other columns are cleaned for the rows that stay.
    """
    return clean_columns(dedup.keep_first(clean_keys(raw), S.DEDUP_KEYS, order))


def kept_scored_rows(raw: DataFrame, order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """First rows of each (account, UTC time, SKU) group, scored against norms over all rows."""
    return anomaly.score_usage(kept_rows(raw, order), anomaly.group_usage_stats(clean_columns(raw)), order=order)


def _with_record(keyed: DataFrame) -> DataFrame:
    """Add the event time as a number that is never null, so that equal ``RECORD`` columns mean one record."""
    return keyed.withColumn("_time", F.coalesce(F.unix_micros("TS_UTC"), F.lit(-2**63)))


def _spike_norms(raw: DataFrame) -> DataFrame:
    """The usage norms of each record that has a spike among its lines."""
    cleaned = clean_columns(raw)
    spikes = anomaly.spikes(cleaned.select(*S.GROUP_KEYS, "TS", "Usage_Seconds"), anomaly.group_usage_stats(cleaned))
    # Few rows are spikes; only their times are parsed.
    return _with_record(tm.with_event_time(spikes, "TS", "TS_UTC")).groupBy(*RECORD).agg(F.max("mean_usage").alias("mean_usage"), F.max("std_usage").alias("std_usage"))


def clean_table(raw: DataFrame, order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """The 30-column clean billing table: one row per group, first line in raw file order.

    ``raw`` holds raw rows with reader markers applied. Whole rows are shuffled once, by record; spikes are found
    among the usage values alone and join the kept rows by record too.
    """
    session.read_in_pieces(raw.sparkSession)
    kept = clean_columns(dedup.keep_first(_with_record(clean_keys(raw)), RECORD, order))
    scored = anomaly.scored(kept.join(_spike_norms(raw), on=list(RECORD), how="left"))
    return scored.withColumn("Duplicate_Flag", F.lit(False)).select(*S.CLEAN_COLUMNS)


def dedup_outcome(cleaned: DataFrame, columns_in: int, columns_out: int = len(S.CLEAN_COLUMNS),
                  order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """Rows and columns before and after de-duplication, from one aggregate over the groups."""
    groups = dedup.group_firsts(cleaned, S.DEDUP_KEYS, order)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.lit(columns_in).cast("int").alias("columns_in"),
        F.count(F.lit(1)).cast("bigint").alias("rows_out"),
        F.lit(columns_out).cast("int").alias("columns_out"),
    ).select(
        "rows_in", "columns_in", "rows_out", "columns_out",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        F.try_divide(F.col("rows_in") - F.col("rows_out"), F.col("rows_in")).cast("double").alias("removed_share"),
    )


def written_outcome(raw: DataFrame, written: DataFrame, columns_in: int,
                    columns_out: int = len(S.CLEAN_COLUMNS)) -> DataFrame:
    """Rows in (raw rows) and rows out (rows of the written table) in one pass over both."""
    marks = (raw.select(F.lit(1).alias("_in"), F.lit(0).alias("_out"))
             .unionByName(written.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))))
    counts = marks.agg(F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                       F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"))
    return counts.select(
        "rows_in", F.lit(columns_in).cast("int").alias("columns_in"), "rows_out",
        F.lit(columns_out).cast("int").alias("columns_out"),
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        F.try_divide(F.col("rows_in") - F.col("rows_out"), F.col("rows_in")).cast("double").alias("removed_share"))
