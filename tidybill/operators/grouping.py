"""Groupings beyond plain keys: sessions between long pauses, and subtotals at every level of a hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(rows: DataFrame, key: str, at: str, pause_seconds: int, totals: dict[str, Column] | None = None) -> DataFrame:
    """One row per session of ``key``: ``session_start``, ``session_end``, ``rows`` and ``totals``, each a sum over the session.

    A row more than ``pause_seconds`` after the one before starts a new session. Rows in the same slice of time of that length are
    never further apart, so they are added up first, in each task; what is sorted per key is one row for each slice.
    Keys and times must not be null.
    """
    totals = totals or {}
    moment, pause = F.unix_micros(at), pause_seconds * 1_000_000
    slices = rows.groupBy(key, F.floor(moment / F.lit(pause)).alias("_slice")).agg(
        F.min(moment).alias("_first"), F.max(moment).alias("_last"), F.count(F.lit(1)).alias("rows"),
        *[F.sum(value).alias(name) for name, value in totals.items()])
    in_time = Window.partitionBy(key).orderBy("_slice")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) > pause, F.lit(False)).cast("int")
    numbered = slices.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(in_time))
    return numbered.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"), F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("rows").alias("rows"), *[F.sum(name).alias(name) for name in totals]).drop("_session")


def subtotals(rows: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Totals by all ``keys``, by all but the last, and so on to the grand total; ``level`` counts the keys grouped by.

    Keys that a level does not group by are null; a null key of the rows forms a group of its own at the levels that use
    it. The rows are grouped once, by all keys; the other levels add up these groups.
    """
    groups = rows.groupBy(*keys).agg(*[value.alias(name) for name, value in totals.items()])
    rolled = groups.rollup(*keys).agg(F.grouping_id().alias("_rolled"), *[F.sum(name).alias(name) for name in totals])
    level = F.lit(len(keys)) - F.bit_count("_rolled")
    return rolled.select(level.cast("int").alias("level"), *keys, *totals)
