"""Every version of every billing record, so that billing can be shown as it was known at any past moment.

The stored history only grows. Each delivery adds three tables: digests of the lines it brought, the states it gave to
records, one for each record and load time, and the places of its lines that gave none. Versions and their periods are read from the states.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.operators import dedup
from tidybill.operators.cleaning import clean_columns, clean_keys
from tidybill.sources.raw import read_usage_parquet, table_path, usage_path, with_reader_nulls

STATE = ("Usage_Seconds", "Cost_Clean", "Currency_Clean", "Cost_INR")
#: Clean columns of a version besides its record and state.
DETAILS = tuple(x for x in S.CLEAN_COLUMNS if x not in (*S.DEDUP_KEYS, *STATE, "Anomaly_Flag", "Duplicate_Flag"))


def add_delivery(spark: SparkSession, lines: DataFrame, store: str, delivery: str) -> None:
    """Adds raw usage ``lines`` (stored cells) to the history in the folder ``store`` under the name ``delivery``.

    Lines whose export cells all equal those of an earlier line change nothing. Deliveries must be added in the order in which they
    were loaded. Adding one again replaces what it added, so a broken run can be repeated, as long as no later one is there.
    """
    # The JSON text leaves nulls out but keeps names, so a null and an empty cell differ.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*S.EXPORT_COLUMNS)), 256))
    place = (S.LOADED_AT, *S.LINE_ORDER)
    marked = clean_keys(with_reader_nulls(lines.withColumn("_digest", digest))).select("_digest", *place, *S.DEDUP_KEYS)
    first = dedup.keep_first(marked, ["_digest"], place)
    if known := _parts(spark, store, "lines", delivery):
        first = first.join(known.select("_digest"), on="_digest", how="left_anti")
    first.write.mode("overwrite").parquet(f"{store}/lines/delivery={delivery}")
    new = spark.read.parquet(f"{store}/lines/delivery={delivery}")
    # A load's last line of a record gives its state, so a record has no more states than loads.
    last = new.groupBy(*S.DEDUP_KEYS, S.LOADED_AT).agg(F.max(F.struct(*S.LINE_ORDER)).alias("_last")).select("_last.*")
    # The other lines are few as a rule; stored, they are left out without a shuffle of whole lines.
    lines.select(*S.LINE_ORDER).join(last, on=list(S.LINE_ORDER), how="left_anti").write.mode("overwrite").parquet(f"{store}/stateless/delivery={delivery}")
    stateless = spark.read.parquet(f"{store}/stateless/delivery={delivery}")
    states = clean_columns(with_reader_nulls(lines.join(stateless, on=list(S.LINE_ORDER), how="left_anti")))
    states.select(*S.DEDUP_KEYS, S.LOADED_AT, *S.LINE_ORDER, *STATE, *DETAILS).write.mode("overwrite").parquet(f"{store}/states/delivery={delivery}")


def _parts(spark: SparkSession, store: str, table: str, but: str) -> DataFrame | None:
    """A stored table without one delivery, None where nothing is stored yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/{table}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.parquet(f"{store}/{table}").where(F.col("delivery") != but).drop("delivery")


def versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every record, with the clean columns of the line that opened it; ``valid_to`` is null for the current one."""
    in_time = Window.partitionBy(*S.DEDUP_KEYS).orderBy(S.LOADED_AT, S.FILE, S.LINE)
    states = spark.read.parquet(f"{store}/states")
    # Of one load's states from several deliveries, the last holds.
    states = states.withColumn("_next", F.lead(S.LOADED_AT).over(in_time)).where(~F.col("_next").eqNullSafe(F.col(S.LOADED_AT))).drop("_next")
    same: Column = F.row_number().over(in_time) > 1
    for name in STATE:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(in_time))
    opened = states.withColumn("_same", same).where("not _same")
    return opened.withColumn("version_no", F.row_number().over(in_time)).withColumn(
        "valid_to", F.lead(S.LOADED_AT).over(in_time)).withColumnRenamed(S.LOADED_AT, "valid_from").drop("_same", "delivery")


def known_at(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """The versions that were current at ``moment``: one for each record loaded by then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def billing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the history of both deliveries in a new folder and returns its versions."""
    store = session.work_dir(spark, "billing-history")
    for name, path in (("first", usage_path(base_dir)), ("later", table_path(base_dir, "usage_redelivered"))):
        add_delivery(spark, read_usage_parquet(spark, path), store, name)
    return versions(spark, store).select(
        F.col("Account_Clean").alias("account_clean"), F.col("TS_UTC").alias("ts_utc"), F.col("SKU_Clean").alias("sku_clean"), F.col("version_no").cast("int"),
        *[F.col(x).alias(x.lower()) for x in STATE], "valid_from", "valid_to")
