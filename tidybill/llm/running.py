"""Running totals over the global order of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidybill.session import checkpoint_root


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Adds for each new column the sum of another column over all rows before this one in the order.

    ``totals`` maps new columns to summed ones. The rows are range-partitioned and stored once; the sums of the
    partitions before come from one row for each partition, so no task sees more than its own range. ``order``
    should end in an unique column: rows that are equal in it stay in one range.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()]).select(
        "_range", *[F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in totals])
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(before, "_range").select(
        *rows.columns, *[(F.col(f"_{new}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(new) for new, c in totals.items()])
