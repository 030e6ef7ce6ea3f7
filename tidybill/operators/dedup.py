"""Duplicate detection: the first line of each (account, UTC time, SKU) group in raw file order.

"First" is defined by an explicit, total line order (file, line, copy id), never by
physical row order. Keeping first lines limits every group to one row in each task before
the shuffle. Flagging must return every row, so it matches rows to the first lines, which come
from an aggregate combined map-side, on the unique line position. Neither way gathers a hot
group (one account with a large share of rows, or all its unparseable times) in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidybill import schema as S

FIRST = "_first"
IS_FIRST = "_is_first"


def group_firsts(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS,
                 order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """One row per key group (NULL parts equal): the keys, the first line and the group size."""
    return (df.select(*keys, *order)
            .groupBy(*keys)
            .agg(F.min(F.struct(*order)).alias(FIRST), F.count(F.lit(1)).alias("_n")))


def first_positions(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS,
                    order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """The line positions of the first rows of all groups."""
    return group_firsts(df, keys, order).select(*[F.col(f"{FIRST}.{o}").alias(o) for o in order])


def flag_duplicates(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS,
                    order: Sequence[str] = S.LINE_ORDER, flag: str = "Duplicate_Flag") -> DataFrame:
    """Every row, with ``flag`` true for all but the first row in line order of its group."""
    return mark_duplicates(df, first_positions(df, keys, order), order, flag)


def mark_duplicates(df: DataFrame, firsts: DataFrame, order: Sequence[str] = S.LINE_ORDER,
                    flag: str = "Duplicate_Flag") -> DataFrame:
    """Every row, with ``flag`` true unless its line position is in ``firsts``; the key columns need not be there."""
    return (df.join(firsts.withColumn(IS_FIRST, F.lit(True)), on=list(order), how="left")
            .withColumn(flag, F.col(IS_FIRST).isNull())
            .drop(IS_FIRST))


def keep_first(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS,
               order: Sequence[str] = S.LINE_ORDER) -> DataFrame:
    """Only the first row in line order of each group (the survivor is never arbitrary).

    Spark limits each group to one row in every task before the shuffle, so a hot key stays small.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def duplicate_groups(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS,
                     order: Sequence[str] = S.LINE_ORDER, value: str = "Cost_Clean") -> DataFrame:
    """Groups holding more than one row, with size, distinct values, first and last line."""
    return (df.select(*keys, *order, value)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(value).alias("n_distinct_values"),
                 F.min(F.struct(*order)).alias("_first"),
                 F.max(F.struct(*order)).alias("_last"))
            .where(F.col("n_rows") > 1))
