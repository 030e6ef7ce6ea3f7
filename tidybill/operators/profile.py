"""Profiling operators: shape, null counts, value frequencies, top values, samples, previews.

Every profile is one or two aggregates. Per-column statistics are computed in a single
pass (one aggregate with one expression per column) and unpivoted afterwards; top-k
results use ``row_number() <= k`` so that Spark plans a partial group limit before the
shuffle and no column's full value list lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs, for unpivoting with ``inline``."""
    return F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])


def shape(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns and the column names in table order."""
    names = df.columns
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name, null_count (single pass over the table)."""
    agg = df.agg(_stack([(c, F.count_if(F.col(c).isNull())) for c in columns], "column_name", "null_count")
                 .alias("_s"))
    return agg.select(F.inline("_s"))


def ranked_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null counts with null_rank: by count descending, ties by column name ascending."""
    counts = null_counts(df, columns)
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    # The ranked frame holds one row per column, a bounded size.
    return counts.select("column_name", "null_count", F.row_number().over(w).cast("int").alias("null_rank"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every distinct non-null value of each column, in one shuffle."""
    pairs = _stack([(c, F.col(c).cast("string")) for c in columns], "column_name", "value")
    return (df.select(F.inline(pairs))
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def top_values(counts: DataFrame, k: int, partition: str = "column_name") -> DataFrame:
    """The k most frequent values per column: rank by n descending, ties by value (binary order)."""
    w = Window.partitionBy(partition).orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (a distributed top-k), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def flag_rates(df: DataFrame, rows: Column, counts: Sequence[tuple[str, Column]]) -> DataFrame:
    """(flag, true_count, false_count, true_rate) from one aggregate: ``rows`` in all, and the count for each flag."""
    both = df.agg(rows.alias("_rows"), _stack(counts, "flag", "true_count").alias("_s")).select("_rows", F.inline("_s"))
    true = F.coalesce("true_count", F.lit(0))
    return both.select("flag", true.cast("bigint").alias("true_count"), (F.coalesce("_rows", F.lit(0)) - true).cast("bigint").alias("false_count"),
                       F.try_divide(true, "_rows").cast("double").alias("true_rate"))


def hashed_sample(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """A repeatable uniform sample of n rows without replacement.

    Each row gets a pseudo-random key from a hash of the seed and its identity; the n
    smallest keys are a uniform sample, chosen by a distributed top-k.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    return df.withColumn("_k", key).orderBy("_k", *identity).limit(n).drop("_k")
