"""Reports over the kept usage lines: price periods, sessions, subtotals, incidents, distinct resources by range, accounts split by spelling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.functions import identifiers as ids
from tidybill.functions import times as tm
from tidybill.functions.text import reader_nulls
from tidybill.operators.components import components
from tidybill.operators.grouping import sessions, subtotals
from tidybill.operators.similar import similar_pairs
from tidybill.plans import billing
from tidybill.sources.raw import usage_path

c = F.col
TOTAL = "decimal(28,2)"


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.kept_rows(billing.raw_usage(spark, base_dir))


def _month(at: str):
    return F.trunc(tm.utc_date(c(at)), "month")


def price_period_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Says for each kept line whether its price version, if it names a quarter, was in force at the time of use."""
    kept = _kept(spark, base_dir)
    quarter = F.regexp_extract("Price_Version_Clean", r"^([0-9]{4})-Q([1-4])$", 2)
    first = F.when(quarter != "", F.make_date(F.substr("Price_Version_Clean", F.lit(1), F.lit(4)).try_cast("int"), quarter.try_cast("int") * 3 - 2, F.lit(1)))
    dated = kept.select(c(S.FILE).alias("export_file"), c(S.LINE).alias("sheet_row"), c("Price_Version_Clean").alias("price_version_clean"),
                        c("TS_UTC_Corrected").alias("ts_utc_corrected"), c("Cost_INR").alias("cost_inr"), first.alias("period_start"))
    return dated.withColumn("period_end", F.date_sub(F.add_months("period_start", 3), 1)).withColumn(
        "in_period", tm.utc_date(c("ts_utc_corrected")).between(c("period_start"), c("period_end")))


def resource_sessions(spark: SparkSession, base_dir: str, pause_hours: int = 24) -> DataFrame:
    """When each valid resource was in use, as sessions between pauses of more than ``pause_hours``."""
    used = _kept(spark, base_dir).select(
        "Resource_ID_Valid", c("Resource_ID_Clean").alias("resource_id_clean"), "TS_UTC_Corrected", "Usage_Seconds", "Cost_INR")
    used = used.where(c("Resource_ID_Valid") & c("resource_id_clean").isNotNull() & c("TS_UTC_Corrected").isNotNull())
    found = sessions(used, "resource_id_clean", "TS_UTC_Corrected", pause_hours * 3600,
                     {"usage_seconds_total": c("Usage_Seconds").cast("decimal(28,0)"), "cost_inr_total": c("Cost_INR")})
    nothing = F.lit(0)
    return found.select("resource_id_clean", "session_start", "session_end", c("rows").cast("bigint"),
                        F.coalesce("usage_seconds_total", nothing).cast("decimal(38,0)").alias("usage_seconds_total"),
                        F.coalesce("cost_inr_total", nothing).cast(TOTAL).alias("cost_inr_total"))


def spend_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and spend by department, project, region and month, with subtotals up to the grand total at level 0."""
    rows = _kept(spark, base_dir).select(c("Department_Clean").alias("department_clean"), c("Project_Clean").alias("project_clean"),
                                         c("Region_Clean").alias("region_clean"), _month("TS_UTC_Corrected").alias("month"), "Cost_INR")
    found = subtotals(rows, ["department_clean", "project_clean", "region_clean", "month"],
                      {"rows": F.count(F.lit(1)), "cost_inr_total": F.sum("Cost_INR")})
    return found.select("level", "department_clean", "project_clean", "region_clean", "month", c("rows").cast("bigint"),
                        F.coalesce("cost_inr_total", F.lit(0)).cast(TOTAL).alias("cost_inr_total"))


def incident_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incident: when it touched usage, the accounts, regions and tickets involved, and the spend concerned."""
    named = _kept(spark, base_dir).where(c("Incident_ID_Clean").isNotNull())
    distinct = lambda column: F.count_distinct(column).cast("bigint")
    return named.groupBy(c("Incident_ID_Clean").alias("incident_id_clean")).agg(
        F.min("TS_UTC_Corrected").alias("first_at"), F.max("TS_UTC_Corrected").alias("last_at"), F.count(F.lit(1)).cast("bigint").alias("rows"),
        distinct("Account_Clean").alias("accounts"), distinct("Region_Clean").alias("regions"), distinct("Ticket_ID_Clean").alias("tickets"),
        F.count_if("SLA_Event_Clean").cast("bigint").alias("sla_rows"), F.coalesce(F.sum("Cost_INR"), F.lit(0)).cast(TOTAL).alias("cost_inr_total"))


# ---------------------------------------------------------------- distinct resources over ranges of days

#: Sketches of 2**14 registers are within 1% of the distinct count two times out of three.
SKETCH_SIZE = 14
RANGES = ((date(2025, 1, 1), date(2025, 3, 31)), (date(2025, 2, 10), date(2025, 5, 5)), (date(2025, 1, 1), date(2025, 6, 30)))


def store_daily_resources(kept: DataFrame, path: str) -> None:
    """Stores one summary per department and UTC day: the number of lines and a sketch of the distinct resources."""
    rows = kept.select(c("Department_Clean").alias("department_clean"), tm.utc_date(c("TS_UTC_Corrected")).alias("day"), "Resource_ID_Clean")
    billing.keyed_groups(rows, [c("department_clean"), c("day")], [
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("Resource_ID_Clean", SKETCH_SIZE).alias("resources")],
        c("day").isNotNull()).write.parquet(path)


def resources_by_range(summaries: DataFrame, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """Lines and distinct resources per department over each range of days, both ends included, from stored summaries alone."""
    spans = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    own = F.filter(spans, lambda span: c("day").between(span["first_day"], span["last_day"]))
    dealt = summaries.select(F.explode(F.array_distinct(own)).alias("span"), "department_clean", "rows", "resources")
    return dealt.groupBy("span.first_day", "span.last_day", "department_clean").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("resources")).cast("bigint").alias("resources_approx"))


def distinct_resources_by_range(spark: SparkSession, base_dir: str, ranges: Sequence[tuple[date, date]] = RANGES) -> DataFrame:
    """Stores the daily summaries of all usage and answers ``ranges`` from them."""
    path = session.work_dir(spark, "daily-resources")
    store_daily_resources(_kept(spark, base_dir), path)
    return resources_by_range(spark.read.parquet(path), ranges)


# ---------------------------------------------------------------- accounts split by spelling

def account_spelling_groups(spark: SparkSession, base_dir: str, max_edits: int = 2) -> DataFrame:
    """Accounts that cleaning left under several similar spellings of one number, and the most frequent spelling of each group."""
    raw = spark.read.parquet(usage_path(base_dir)).groupBy("Account").agg(F.count(F.lit(1)).alias("n"))
    digits = F.regexp_replace(F.regexp_replace("account_clean", "[^0-9]", ""), "^0+(?=.)", "")
    accounts = raw.groupBy(ids.clean_account_id(reader_nulls(c("Account"))).alias("account_clean")).agg(
        F.sum("n").alias("n_rows")).where(c("account_clean").isNotNull()).withColumn("_number", digits)
    # Accounts of equal number and few edits apart are one; numbers that differ are never alike.
    alike = similar_pairs(accounts.where("_number <> ''"), "account_clean", "_number", max_edits)
    grouped = accounts.join(components(alike), c("account_clean") == c("node"))
    groups = grouped.groupBy("root").agg(F.min(F.struct((-c("n_rows")).alias("_fewest"), c("account_clean"))).alias("_best"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(groups, "root").select("account_clean", c("n_rows").cast("bigint"), c("_best.account_clean").alias("suggested_account"),
                                               c("group_size").cast("bigint"))
