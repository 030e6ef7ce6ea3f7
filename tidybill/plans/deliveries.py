"""Export files that arrive again under other names: what they repeat, and loading only what is new.

A file's content is its set of lines, each the row number with the 25 export cells as stored. The file's
name, its landing time, the order of its rows and verbatim repeats do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill.plans import billing
from tidybill.sources.raw import read_usage_parquet, table_path, usage_path, with_reader_nulls

DELIVERY = "_delivery"


def file_lines(raw: DataFrame) -> DataFrame:
    """The distinct (Export_File, line) pairs of raw exports; ``line`` is a digest of row number and cells."""
    # The JSON text leaves nulls out but keeps names, so a null and an empty cell differ.
    text = F.to_json(F.struct(S.LINE, *S.EXPORT_COLUMNS))
    return raw.select(S.FILE, F.unhex(F.sha2(text, 256)).alias("line")).distinct()


def file_contents(raw: DataFrame) -> DataFrame:
    """One row per export file with ``content``: equal for files with equal sets of lines."""
    sums = [F.sum(F.xxhash64("line", F.lit(i)).cast("decimal(19,0)")).alias(f"s{i}") for i in range(3)]
    totals = file_lines(raw).groupBy(S.FILE).agg(F.count(F.lit(1)).alias("n"), *sums)
    return totals.select(S.FILE, F.concat_ws(":", "n", "s0", "s1", "s2").alias("content"))


def new_files(first: DataFrame, later: DataFrame) -> DataFrame:
    """The names of the files of ``later`` whose content neither ``first`` nor a file of smaller name holds."""
    earliest = file_contents(later).groupBy("content").agg(F.min(S.FILE).alias(S.FILE))
    return earliest.join(file_contents(first), on="content", how="left_anti").select(S.FILE)


def merged_deliveries(first: DataFrame, later: DataFrame) -> DataFrame:
    """The clean billing table over ``first`` and the new files of ``later``, whose lines come after all of ``first``."""
    added = later.join(new_files(first, later), on=S.FILE, how="left_semi")
    both = first.withColumn(DELIVERY, F.lit(0)).unionByName(added.withColumn(DELIVERY, F.lit(1)))
    return billing.clean_table(with_reader_nulls(both), order=(DELIVERY, *S.LINE_ORDER))


def merge_redelivered_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads ``usage_redelivered`` on top of ``usage_raw``; files that repeat a loaded one whole are ignored."""
    later = read_usage_parquet(spark, table_path(base_dir, "usage_redelivered"))
    return merged_deliveries(read_usage_parquet(spark, usage_path(base_dir)), later)


def compared_files(first: DataFrame, later: DataFrame) -> DataFrame:
    """Per file of ``later``, the file of ``first`` that it shares most lines with, and what became of it.

    Ties go to the source with fewer lines, then to the smaller name. ``status`` is ``new`` (no line shared), ``copy``,
    ``partial`` (cut short) or ``revised``.
    """
    known, sent = file_lines(first), file_lines(later)
    sources = known.groupBy(F.col(S.FILE).alias("source_file")).agg(F.count(F.lit(1)).alias("source_lines"))
    shared = (sent.join(known.withColumnRenamed(S.FILE, "source_file"), on="line")
              .groupBy(S.FILE, "source_file").agg(F.count(F.lit(1)).alias("shared_lines")))
    best = F.min(F.struct((-F.col("shared_lines")).alias("rank"), "source_lines", "source_file")).alias("_best")
    best = shared.join(sources, on="source_file").groupBy(S.FILE).agg(best)
    files = sent.groupBy(S.FILE).agg(F.count(F.lit(1)).alias("lines")).join(best, on=S.FILE, how="left").select(
        F.col(S.FILE).alias("export_file"), "lines", F.col("_best.source_file"), F.col("_best.source_lines"),
        F.coalesce(-F.col("_best.rank"), F.lit(0)).cast("bigint").alias("shared_lines"))
    whole = F.col("shared_lines") == F.col("lines")
    status = (F.when(F.col("shared_lines") == 0, "new").when(whole & (F.col("source_lines") == F.col("lines")), "copy")
              .when(whole, "partial").otherwise("revised"))
    return files.withColumn("status", status)


def redelivered_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Says for each file of ``usage_redelivered`` which file of ``usage_raw`` it repeats, and how far."""
    return compared_files(spark.read.parquet(usage_path(base_dir)),
                          spark.read.parquet(table_path(base_dir, "usage_redelivered")))
