"""Batch jobs over a folder of billing tables, one function per job.

Each job takes a SparkSession and the folder holding ``usage_raw.parquet`` (and, where
named, ``workbook_files``, ``sku_catalog``, ``region_aliases``, ``org_master`` or
``documents``) and returns a DataFrame. Jobs that write output place it in a new folder
under the shared checkpoint folder (``spark.checkpoint.dir``).

Raw columns ending in ``_raw`` hold the cell as stored; clean columns are computed after
the reader markers have been turned into nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.functions import categories as cat
from tidybill.functions import identifiers as ids
from tidybill.functions import measures as ms
from tidybill.functions import privacy as pv
from tidybill.functions import text as tx
from tidybill.functions import times as tm
from tidybill.functions import vocab
from tidybill.functions.text import reader_nulls
from tidybill.operators import anomaly, dedup, lookup, profile, quality
from tidybill.operators.cleaning import clean_keys
from tidybill.plans import billing
from tidybill.sources import csv as csv_io
from tidybill.sources import workbooks as wb
from tidybill.sources.raw import distinct_lines, read_usage_parquet, table_path, usage_path, with_reader_nulls

c = F.col


# ---------------------------------------------------------------- inputs

def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_usage_parquet(spark, usage_path(base_dir))


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.cleaned_rows(billing.raw_usage(spark, base_dir))


def _lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct (Export_File, Sheet_Row) lines with the stored cells of ``columns``."""
    return distinct_lines(_stored(spark, base_dir), list(columns))


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the clean table without their spike scores, for reports that need none."""
    return billing.kept_rows(billing.raw_usage(spark, base_dir))


def _line_keys():
    return [c(S.FILE).alias("export_file"), c(S.LINE).alias("sheet_row")]


def _nulled(name: str):
    return reader_nulls(c(name))


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30-column clean billing table (not written)."""
    return billing.clean_table(billing.raw_usage(spark, base_dir))


# ---------------------------------------------------------------- per-column cleaners

def normalise_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line: the export columns with reader markers as nulls."""
    lines = _lines(spark, base_dir, *S.EXPORT_COLUMNS)
    return with_reader_nulls(lines).select(*_line_keys(), *S.EXPORT_COLUMNS)


def _column_job(spark, base_dir, raw_name, raw_alias, clean_fn, clean_alias, *extra):
    lines = _lines(spark, base_dir, raw_name, *extra)
    return lines.select(*_line_keys(), c(raw_name).alias(raw_alias), clean_fn().alias(clean_alias))


def clean_account_ids(spark, base_dir):
    return _column_job(spark, base_dir, "Account", "account_raw",
                       lambda: ids.clean_account_id(_nulled("Account")), "account_clean")


def clean_ticket_ids(spark, base_dir):
    return _column_job(spark, base_dir, "Ticket_ID", "ticket_raw",
                       lambda: ids.clean_ticket_id(_nulled("Ticket_ID")), "ticket_clean")


def clean_timestamps_utc(spark, base_dir):
    lines = _lines(spark, base_dir, "TS").select(*_line_keys(), c("TS").alias("ts_raw"), _nulled("TS").alias("_ts"))
    return tm.with_event_time(lines, "_ts", "ts_utc").drop("_ts")


def clean_skus(spark, base_dir):
    return _column_job(spark, base_dir, "SKU", "sku_raw", lambda: ids.clean_sku(_nulled("SKU")), "sku_clean")


def clean_usage_seconds(spark, base_dir):
    lines = _lines(spark, base_dir, "Usage", "Unit")
    return lines.select(*_line_keys(), c("Usage").alias("usage_raw"), c("Unit").alias("unit_raw"),
                        ms.usage_seconds(_nulled("Usage"), _nulled("Unit")).alias("usage_seconds"))


def clean_costs(spark, base_dir):
    return _column_job(spark, base_dir, "Cost", "cost_raw", lambda: ms.clean_cost(_nulled("Cost")), "cost_clean")


def clean_currencies(spark, base_dir):
    return _column_job(spark, base_dir, "Currency", "currency_raw",
                       lambda: cat.clean_currency(_nulled("Currency")), "currency_clean")


def clean_regions(spark, base_dir):
    return _column_job(spark, base_dir, "Region", "region_raw",
                       lambda: cat.clean_region(_nulled("Region")), "region_clean")


def clean_free_tier(spark, base_dir):
    return _column_job(spark, base_dir, "Free_Tier_Flag", "free_tier_raw",
                       lambda: cat.clean_free_tier(_nulled("Free_Tier_Flag")), "free_tier_clean")


def clean_tag_owner(spark, base_dir):
    return _column_job(spark, base_dir, "Tag_Owner", "owner_raw",
                       lambda: cat.clean_tag_owner(_nulled("Tag_Owner")), "owner_clean")


def clean_tag_env(spark, base_dir):
    return _column_job(spark, base_dir, "Tag_Env", "env_raw",
                       lambda: cat.clean_tag_env(_nulled("Tag_Env")), "env_clean")


def clean_resource_ids(spark, base_dir):
    return _column_job(spark, base_dir, "Resource_ID", "resource_raw",
                       lambda: ids.clean_resource_id(_nulled("Resource_ID")), "resource_clean")


def mask_ticket_text(spark, base_dir):
    return _column_job(spark, base_dir, "Ticket_Text", "text_raw",
                       lambda: pv.mask_pii(_nulled("Ticket_Text")), "text_masked")


def clean_incident_ids(spark, base_dir):
    return _column_job(spark, base_dir, "Incident_ID", "incident_raw",
                       lambda: ids.clean_incident_id(_nulled("Incident_ID")), "incident_clean")


def clean_price_versions(spark, base_dir):
    return _column_job(spark, base_dir, "Price_Version", "version_raw",
                       lambda: ids.clean_price_version(_nulled("Price_Version")), "version_clean")


def clean_fx_rates(spark, base_dir):
    return _column_job(spark, base_dir, "FX_Rate", "fx_raw", lambda: ms.clean_fx_rate(_nulled("FX_Rate")), "fx_clean")


def clean_pricing_types(spark, base_dir):
    return _column_job(spark, base_dir, "Pricing_Type", "pricing_raw",
                       lambda: cat.clean_pricing_type(_nulled("Pricing_Type")), "pricing_clean")


def clean_departments(spark, base_dir):
    return _column_job(spark, base_dir, "Department", "department_raw",
                       lambda: cat.clean_department(_nulled("Department")), "department_clean")


def clean_projects(spark, base_dir):
    return _column_job(spark, base_dir, "Project", "project_raw",
                       lambda: cat.clean_project(_nulled("Project")), "project_clean")


def clean_sla_events(spark, base_dir):
    return _column_job(spark, base_dir, "SLA_Event", "sla_raw",
                       lambda: cat.clean_sla_event(_nulled("SLA_Event")), "sla_event")


def convert_cost_to_inr(spark, base_dir):
    lines = _lines(spark, base_dir, "Cost", "Currency", "FX_Rate")
    staged = lines.select(*_line_keys(), ms.clean_cost(_nulled("Cost")).alias("cost_clean"),
                          cat.clean_currency(_nulled("Currency")).alias("currency_clean"),
                          ms.clean_fx_rate(_nulled("FX_Rate")).alias("fx_clean"))
    return staged.withColumn("cost_inr", ms.cost_to_inr(c("cost_clean"), c("currency_clean"), c("fx_clean")))


def parse_numeric_fields(spark, base_dir):
    lines = _lines(spark, base_dir, "Usage", "Log_Skew_Seconds")
    return lines.select(*_line_keys(), tx.plain_number(_nulled("Usage")).alias("usage_number"),
                        tx.plain_number(_nulled("Log_Skew_Seconds")).alias("skew_seconds"))


def _skew_lines(spark, base_dir):
    lines = _lines(spark, base_dir, "TS", "Log_Skew_Seconds").select(
        *_line_keys(), _nulled("TS").alias("_ts"), tx.plain_number(_nulled("Log_Skew_Seconds")).alias("skew_seconds"))
    staged = tm.with_event_time(lines, "_ts", "ts_utc").select("export_file", "sheet_row", "ts_utc", "skew_seconds")
    return staged.withColumn("ts_utc_corrected", tm.correct_skew(c("ts_utc"), c("skew_seconds")))


def correct_clock_skew(spark, base_dir):
    return _skew_lines(spark, base_dir)


def large_skew_rows(spark, base_dir):
    return _skew_lines(spark, base_dir).where(tm.large_skew(c("skew_seconds")))


def timestamp_parse_failures(spark, base_dir):
    lines = _lines(spark, base_dir, "TS").withColumn("_ts", _nulled("TS"))
    parsed = tm.with_event_time(lines, "_ts", "_utc")
    return parsed.where(tm.ts_parse_failed(c("_ts"), c("_utc"))).select(*_line_keys(), c("TS").alias("ts_raw"))


def resource_id_validity(spark, base_dir):
    lines = _lines(spark, base_dir, "Resource_ID")
    staged = lines.select(*_line_keys(), ids.clean_resource_id(_nulled("Resource_ID")).alias("resource_clean"))
    return staged.withColumn("resource_valid", ids.resource_id_valid(c("resource_clean")))


def idle_resource_flags(spark, base_dir):
    lines = _lines(spark, base_dir, "Usage", "Unit")
    staged = lines.select(*_line_keys(), ms.usage_seconds(_nulled("Usage"), _nulled("Unit")).alias("usage_seconds"))
    return staged.withColumn("is_idle", ms.is_idle(c("usage_seconds")))


def allocation_validity(spark, base_dir):
    lines = _lines(spark, base_dir, "Department", "Project")
    staged = lines.select(*_line_keys(), cat.clean_department(_nulled("Department")).alias("department_clean"),
                          cat.clean_project(_nulled("Project")).alias("project_clean"))
    return staged.withColumn("allocation_valid", cat.allocation_valid(c("department_clean"), c("project_clean")))


def pii_audit_sample(spark, base_dir, k: int = 5, surnames=vocab.WATCHED_SURNAMES):
    lines = _lines(spark, base_dir, "Ticket_Text")
    hits = lines.where(pv.mentions_watched(c("Ticket_Text"), surnames))
    top = hits.orderBy(S.FILE, S.LINE).limit(k)
    return top.select(*_line_keys(), c("Ticket_Text").alias("text_raw"),
                      pv.mask_pii(_nulled("Ticket_Text")).alias("text_masked"))


def share_ticket_texts(spark, base_dir, rules=pv.SHARING_RULES):
    """Ticket texts masked by the caller's ordered (pattern, replacement) rules, with the matches of each rule."""
    lines = _lines(spark, base_dir, "Ticket_Text").select(*_line_keys(), _nulled("Ticket_Text").alias("_text"))
    shared, hits = pv.mask_by_rules(c("_text"), rules)
    return lines.where(c("_text").isNotNull()).select("export_file", "sheet_row", shared.alias("text_shared"),
                                                      hits.alias("rule_hits"))


# ---------------------------------------------------------------- duplicates and spikes

def flag_duplicates(spark, base_dir):
    flagged = clean_keys(billing.duplicate_rows(billing.raw_usage(spark, base_dir)))
    return flagged.select(*_line_keys(), c("Account_Clean").alias("account_clean"), c("TS_UTC").alias("ts_utc"),
                          c("SKU_Clean").alias("sku_clean"), c("Duplicate_Flag").alias("duplicate_flag"))


def keep_first_records(spark, base_dir):
    groups = dedup.group_firsts(_cleaned(spark, base_dir))
    return groups.select(c("Account_Clean").alias("account_clean"), c("TS_UTC").alias("ts_utc"),
                         c("SKU_Clean").alias("sku_clean"), c(f"{dedup.FIRST}.{S.FILE}").alias("export_file"),
                         c(f"{dedup.FIRST}.{S.LINE}").alias("sheet_row"))


def group_usage_stats(spark, base_dir):
    stats = anomaly.group_usage_stats(_cleaned(spark, base_dir))
    return stats.select(c("Account_Clean").alias("account_clean"), c("SKU_Clean").alias("sku_clean"),
                        "n_usage", "mean_usage", "std_usage")


def usage_anomalies(spark, base_dir):
    scored = billing.scored_rows(billing.raw_usage(spark, base_dir))
    return scored.select(*_line_keys(), c("Account_Clean").alias("account_clean"), c("SKU_Clean").alias("sku_clean"),
                         c("Usage_Seconds").alias("usage_seconds"), c("Usage_ZScore").alias("usage_zscore"),
                         c("Anomaly_Flag").alias("anomaly_flag"))


def duplicate_groups_report(spark, base_dir):
    groups = dedup.duplicate_groups(_cleaned(spark, base_dir), value="Cost_Clean")
    return groups.select(
        c("Account_Clean").alias("account_clean"), c("TS_UTC").alias("ts_utc"), c("SKU_Clean").alias("sku_clean"),
        c("n_rows").cast("bigint").alias("n_rows"), c("n_distinct_values").cast("bigint").alias("n_distinct_costs"),
        c(f"_first.{S.FILE}").alias("first_file"), c(f"_first.{S.LINE}").alias("first_row"),
        c(f"_last.{S.FILE}").alias("last_file"), c(f"_last.{S.LINE}").alias("last_row"))


def restated_spend(spark, base_dir):
    """Re-emitted records whose latest line carries a different INR cost than the kept line.

    Per (account, UTC time, SKU) group with more than one line: the kept (earliest) line's
    cost, the latest line's cost and their difference, to size billing corrections. One
    aggregate per group, combined map-side.
    """
    cleaned = _cleaned(spark, base_dir)
    line = [c(x) for x in S.LINE_ORDER]
    groups = cleaned.groupBy(*S.DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(*line, c("Cost_INR").alias("cost"))).alias("_first"),
        F.max(F.struct(*line, c("Cost_INR").alias("cost"))).alias("_last"))
    kept, latest = c("_first.cost"), c("_last.cost")
    restated = groups.where((c("n_rows") > 1) & ~kept.eqNullSafe(latest))
    return restated.select(
        c("Account_Clean").alias("account_clean"), c("TS_UTC").alias("ts_utc"), c("SKU_Clean").alias("sku_clean"),
        c("n_rows").cast("bigint"), kept.alias("kept_cost_inr"), latest.alias("latest_cost_inr"),
        (latest - kept).cast("decimal(19,2)").alias("delta_inr"),
        c(f"_first.{S.FILE}").alias("kept_file"), c(f"_last.{S.FILE}").alias("latest_file"))


def sku_usage_summary(spark, base_dir):
    """Per SKU: records, duplicates, spikes and kept rows, from the counts of each (account, time, SKU) record."""
    records = billing.record_counts(billing.raw_usage(spark, base_dir)).groupBy("SKU_Clean").agg(
        F.sum("rows").alias("records"), F.sum("spikes").alias("spikes"), F.count(F.lit(1)).alias("kept"))
    return records.select(
        c("SKU_Clean").alias("sku_clean"), c("records").cast("bigint"), (c("records") - c("kept")).cast("bigint").alias("duplicates"),
        c("spikes").cast("bigint"), c("kept").cast("bigint"))


def usage_spike_report(spark, base_dir):
    kept = billing.kept_scored_rows(billing.raw_usage(spark, base_dir))
    keyed = kept.where(c("Account_Clean").isNotNull() & c("SKU_Clean").isNotNull())
    report = keyed.groupBy("Account_Clean", "SKU_Clean").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(c("Anomaly_Flag")).alias("spikes"),
        F.max(F.abs(c("Usage_ZScore"))).alias("max_abs_z"),
        F.max("Usage_Seconds").alias("max_usage_seconds"))
    return report.where(c("spikes") > 0).select(
        c("Account_Clean").alias("account_clean"), c("SKU_Clean").alias("sku_clean"),
        c("kept_rows").cast("bigint"), c("spikes").cast("bigint"), "max_abs_z", "max_usage_seconds")


def dedup_outcome_summary(spark, base_dir):
    stored = _stored(spark, base_dir)
    columns_in = len([x for x in stored.columns if x != S.COPY_ID])
    return billing.dedup_outcome(billing.cleaned_rows(with_reader_nulls(stored)), columns_in)


SPIKE_MODEL_CUTOFF = "2025-05-01 00:00:00"


def usage_spike_model(spark, base_dir, cutoff: str = SPIKE_MODEL_CUTOFF):
    """Fit per (account, SKU) norms on kept rows before ``cutoff`` (UTC), store them, score later rows."""
    kept = billing.kept_rows(billing.raw_usage(spark, base_dir))
    at = anomaly.utc_instant(cutoff)
    norms_path = session.work_dir(spark, "spike-norms")
    anomaly.fit_spike_norms(kept, at).write.mode("overwrite").parquet(norms_path)
    scored = anomaly.score_after(kept, spark.read.parquet(norms_path), at)
    return scored.select(*_line_keys(), c("Account_Clean").alias("account_clean"), c("SKU_Clean").alias("sku_clean"),
                         c("Usage_Seconds").alias("usage_seconds"), c("Usage_ZScore").alias("zscore"),
                         c("Anomaly_Flag").alias("is_spike"))


# ---------------------------------------------------------------- the main job

def run_clean_billing(spark: SparkSession, raw: DataFrame, columns_in: int, out_dir: str,
                      order=S.LINE_ORDER) -> dict:
    """Build, write and check the clean table; the save never depends on the checks.

    ``raw`` holds the raw rows with reader markers applied. Writes the table as headed CSV
    to ``out_dir``, then the quality report over the written table and the rows-in/rows-out
    summary beside it. Returns the written table (read back), the report and the summary.
    """
    table = billing.clean_table(raw, order)
    csv_io.write_clean_csv(table, out_dir)
    written = csv_io.read_clean_csv(spark, out_dir)
    quality.quality_report(written).write.mode("overwrite").parquet(out_dir + "-quality")
    billing.written_outcome(raw, written, columns_in).write.mode("overwrite").parquet(out_dir + "-summary")
    return {"table": written, "quality": spark.read.parquet(out_dir + "-quality"),
            "summary": spark.read.parquet(out_dir + "-summary")}


def clean_billing_table(spark, base_dir, out_dir: str | None = None):
    """The main job: raw export -> clean table written as CSV, checked, returned as written.

    The table goes to ``out_dir`` (a new work folder if not given), the quality report and the summary to
    ``out_dir`` with ``-quality`` and ``-summary`` added. A second run overwrites all three.
    """
    stored = _stored(spark, base_dir)
    columns_in = len([x for x in stored.columns if x != S.COPY_ID])
    out = out_dir or session.work_dir(spark, "clean-billing")
    return run_clean_billing(spark, with_reader_nulls(stored), columns_in, out)["table"]


def write_clean_csv(spark, base_dir, out_dir: str | None = None):
    """Write the clean table as headed CSV to ``out_dir`` (overwriting; a new work folder if not given) and read it back."""
    out = out_dir or session.work_dir(spark, "clean-csv")
    table = clean_table(spark, base_dir)
    csv_io.write_clean_csv(table, out)
    return csv_io.read_clean_csv(spark, out)


def data_quality_report(spark, base_dir):
    """The nine checks on the clean table, in one pass over it.

    Rows that are equal in all other columns are equal in their flags too, so the flags are left out.
    """
    return quality.quality_report(_kept(spark, base_dir).select(*[x for x in S.CLEAN_COLUMNS if x not in ("Anomaly_Flag", "Duplicate_Flag")]))


def clean_table_null_report(spark, base_dir):
    return profile.ranked_null_counts(clean_table(spark, base_dir), list(S.CLEAN_COLUMNS))


# ---------------------------------------------------------------- workbooks

def _decoded_workbooks(spark, base_dir) -> DataFrame:
    """Decode every workbook once and store the result, so data and skip rows share one pass."""
    files = wb.read_workbook_listing(spark, table_path(base_dir, "workbook_files"))
    out = session.work_dir(spark, "workbooks-decoded")
    wb.decode_workbooks(files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scan_workbooks(spark, base_dir):
    rows = wb.workbook_rows(_decoded_workbooks(spark, base_dir))
    return rows.select(wb.PATH, wb.ROW, *S.EXPORT_COLUMNS)


def clean_billing_from_workbooks(spark, base_dir, out_dir: str | None = None):
    """Every workbook's data sheet -> clean table, written as CSV and checked; skipped files listed.

    Outputs lie as in ``clean_billing_table``; the skipped workbooks go to ``out_dir`` with ``-skipped`` added.
    """
    decoded = _decoded_workbooks(spark, base_dir)
    out = out_dir or session.work_dir(spark, "clean-billing-workbooks")
    wb.skipped_workbooks(decoded).write.mode("overwrite").parquet(out + "-skipped")
    result = run_clean_billing(spark, wb.workbook_rows(decoded), len(S.EXPORT_COLUMNS) + 2, out,
                               order=(wb.PATH, wb.ROW, S.COPY_ID))
    return result["table"]


def publish_workbook_billing(spark, base_dir, out_dir: str | None = None):
    """The clean table of all workbooks, its checks, a summary and the skipped workbooks, each as headed CSV below ``out_dir``.

    Nothing is written elsewhere: decoded workbooks are only cached. A second run replaces the four outputs, and a
    failed check does not stop the save. Returns one row per output with the rows read back and the columns.
    """
    out = out_dir or session.work_dir(spark, "published-billing")
    decoded = wb.decode_workbooks(wb.read_workbook_listing(spark, table_path(base_dir, "workbook_files"))).persist()
    raw = wb.workbook_rows(decoded)

    def publish(name: str, table: DataFrame) -> DataFrame:
        csv_io.write_clean_csv(table, f"{out}/{name}")
        return csv_io.read_clean_csv(spark, f"{out}/{name}", table.schema)

    table = publish("clean_table", billing.clean_table(raw, (wb.PATH, wb.ROW, S.COPY_ID)))
    outputs = {
        "clean_table": table,
        "quality_report": publish("quality_report", quality.quality_report(table)),
        "run_summary": publish("run_summary", billing.written_outcome(raw, table, len(S.EXPORT_COLUMNS) + 2)
                               .select("rows_in", "rows_out", "duplicates_removed")),
        "skipped_workbooks": publish("skipped_workbooks", wb.skipped_workbooks(decoded)),
    }
    decoded.unpersist()
    listed = [written.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("output"), "n_rows", F.lit(len(written.columns)).alias("n_columns"))
        for name, written in outputs.items()]
    return reduce(DataFrame.unionByName, listed)


# ---------------------------------------------------------------- profiles

def profile_shape(spark, base_dir):
    stored = _stored(spark, base_dir).drop(S.COPY_ID)
    return profile.shape(stored)


def profile_nulls(spark, base_dir):
    rows = with_reader_nulls(_stored(spark, base_dir).drop(S.COPY_ID))
    return profile.ranked_null_counts(rows, rows.columns)


def raw_value_counts(spark, base_dir):
    rows = with_reader_nulls(_stored(spark, base_dir))
    return profile.value_counts(rows, S.EXPORT_COLUMNS)


def top_raw_values(spark, base_dir, k: int = 10):
    counts = raw_value_counts(spark, base_dir)
    return profile.top_values(counts, k).select("column_name", "rank", "value", "n")


def raw_data_exploration(spark, base_dir, account_top: int = 20):
    rows = with_reader_nulls(_stored(spark, base_dir).drop(S.COPY_ID))

    def entry(section: str, column_name: str | None, value: str | None, n):
        return F.struct(F.lit(section).alias("section"), F.lit(column_name).cast("string").alias("column_name"),
                        F.lit(value).cast("string").alias("value"), n.cast("bigint").alias("n"))

    # One pass counts rows and nulls, another the values.
    totals = rows.agg(F.array(
        entry("shape", None, "rows", F.count(F.lit(1))), entry("shape", None, "columns", F.lit(len(rows.columns))),
        *[entry("nulls", name, None, F.count_if(c(name).isNull())) for name in rows.columns]).alias("_s")).select(F.inline("_s"))
    counts = profile.value_counts(rows, ["Account", "Unit", "Region", "Pricing_Type"])
    # Accounts are ranked together; each value of the other columns is a group of its own and stays.
    group = Window.partitionBy("column_name", F.when(c("column_name") != "Account", c("value")))
    ranked = counts.withColumn("rank", F.row_number().over(group.orderBy(F.desc("n"), "value")))
    return totals.unionByName(ranked.where(c("rank") <= account_top).select(F.lit("variants").alias("section"), "column_name", "value", c("n").cast("bigint")))


def region_mapping_counts(spark, base_dir, k: int = 20):
    rows = _stored(spark, base_dir).select(c("Region").alias("region_raw"),
                                           cat.clean_region(_nulled("Region")).alias("region_clean"))
    pairs = (rows.where(c("region_raw").isNotNull() & c("region_clean").isNotNull())
             .groupBy("region_raw", "region_clean").agg(F.count(F.lit(1)).alias("n")))
    top = profile.top_k(pairs, k, [F.desc("n"), F.asc("region_raw"), F.asc("region_clean")])
    return top.select("rank", "region_raw", "region_clean", "n")


def sku_distinct_mappings(spark, base_dir, k: int = 20):
    rows = _stored(spark, base_dir).select(S.FILE, S.LINE, c("SKU").alias("sku_raw"),
                                           ids.clean_sku(_nulled("SKU")).alias("sku_clean"))
    firsts = rows.groupBy("sku_raw", "sku_clean").agg(F.min(F.struct(S.FILE, S.LINE)).alias("_f"))
    top = profile.top_k(firsts, k, [F.asc("_f")], rank_col="pos")
    return top.select("pos", "sku_raw", "sku_clean", c(f"_f.{S.FILE}").alias("first_file"),
                      c(f"_f.{S.LINE}").alias("first_row"))


def sample_timestamps(spark, base_dir, n: int = 10, seed: int = 42):
    lines = _lines(spark, base_dir, "TS")
    sample = profile.hashed_sample(lines, n, seed, [S.FILE, S.LINE])
    return sample.select(*_line_keys(), c("TS").alias("ts_raw"))


def preview_account_ticket_rows(spark, base_dir, k: int = 10):
    lines = _lines(spark, base_dir, "Account", "Ticket_ID").orderBy(S.FILE, S.LINE).limit(k)
    return lines.select(*_line_keys(), c("Account").alias("account_raw"),
                        ids.clean_account_id(_nulled("Account")).alias("account_clean"),
                        c("Ticket_ID").alias("ticket_raw"), ids.clean_ticket_id(_nulled("Ticket_ID")).alias("ticket_clean"))


def flag_summary(spark, base_dir):
    flags = {
        "ts_parse_failed": c("TS_Parse_Failed"),
        "usage_missing": c("Usage_Seconds").isNull(),
        "resource_valid": c("Resource_ID_Valid"),
        "idle": c("Is_Idle_Resource"),
        "allocation_valid": c("Cost_Allocation_Valid"),
        "sla_event": c("SLA_Event_Clean"),
        "large_skew": c("Large_Skew"),
    }
    records = billing.record_counts(billing.raw_usage(spark, base_dir), flags)
    return profile.flag_rates(records, F.sum("rows"), [
        *[(name, F.sum(name)) for name in flags], ("anomaly", F.sum("spikes")), ("duplicate", F.sum("rows") - F.count(F.lit(1)))])


def parse_failure_counts(spark, base_dir):
    cleaned = _cleaned(spark, base_dir)
    fields = [("TS", "TS_UTC"), ("Usage", "Usage_Seconds"), ("Cost", "Cost_Clean"), ("FX_Rate", "FX_Rate_Clean"),
              ("Log_Skew_Seconds", "Log_Skew_Seconds_Clean")]
    entries = [F.struct(F.lit(raw).alias("field"), F.count(c(raw)).alias("present"),
                        F.count(c(clean)).alias("parsed")) for raw, clean in fields]
    out = cleaned.agg(F.array(*entries).alias("_s")).select(F.inline("_s"))
    return out.select("field", c("present").cast("bigint"), c("parsed").cast("bigint"),
                      (c("present") - c("parsed")).cast("bigint").alias("failed"),
                      F.try_divide(c("present") - c("parsed"), c("present")).cast("double").alias("failed_share"))


def skew_outliers_by_account(spark, base_dir):
    """Per account, the share of lines with a large clock skew and their median skew, to find misconfigured exporters."""
    skew = tx.plain_number(_nulled("Log_Skew_Seconds"))
    lines = _lines(spark, base_dir, "Account", "Log_Skew_Seconds").select(
        ids.clean_account_id(_nulled("Account")).alias("account_clean"), F.when(tm.large_skew(skew), skew).alias("skew"))
    return lines.groupBy("account_clean").agg(
        F.count(F.lit(1)).alias("lines"), F.count("skew").alias("large_skew_lines"),
        (F.count("skew") / F.count(F.lit(1))).alias("large_skew_share"), F.median("skew").alias("median_skew_seconds"))


def late_arrival_report(spark, base_dir, late_hours: int = 48):
    lines = _lines(spark, base_dir, "TS", "Log_Skew_Seconds", S.LOADED_AT).withColumn("_ts", _nulled("TS"))
    parsed = tm.with_event_time(lines, "_ts", "_utc")
    corrected = tm.correct_skew(c("_utc"), tx.plain_number(_nulled("Log_Skew_Seconds")))
    staged = parsed.select(S.FILE, S.LOADED_AT, corrected.alias("_t"))
    lag_micros = F.unix_micros(c(S.LOADED_AT)) - F.unix_micros(c("_t"))
    return staged.groupBy(S.FILE).agg(
        F.min(S.LOADED_AT).alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("_t").alias("timed_lines"),
        F.count_if(lag_micros > late_hours * 3600 * 1_000_000).alias("late_lines"),
        F.max(lag_micros / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
    ).select(c(S.FILE).alias("export_file"), "loaded_at", c("lines").cast("bigint"),
             c("timed_lines").cast("bigint"), c("late_lines").cast("bigint"), c("max_lag_hours").cast("double"))


# ---------------------------------------------------------------- reports on the clean table

def spend_by_allocation(spark, base_dir):
    t = _kept(spark, base_dir)
    return t.groupBy("Department_Clean", "Project_Clean").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Cost_INR").alias("cost_inr_total"),
        F.count_if(c("Cost_INR").isNull()).alias("null_cost_rows"),
    ).select(c("Department_Clean").alias("department_clean"), c("Project_Clean").alias("project_clean"),
             c("rows").cast("bigint"), c("cost_inr_total").cast("decimal(28,2)"),
             c("null_cost_rows").cast("bigint"),
             cat.allocation_valid(c("Department_Clean"), c("Project_Clean")).alias("allocation_valid"))


def unallocated_spend_by_account(spark, base_dir):
    t = _kept(spark, base_dir)
    unalloc = ~c("Cost_Allocation_Valid")
    agg = t.groupBy("Account_Clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("Cost_INR"), F.lit(0).cast("decimal(28,2)")).alias("cost_inr_total"),
        F.coalesce(F.sum(F.when(unalloc, c("Cost_INR"))), F.lit(0).cast("decimal(28,2)")).alias("unallocated_inr"),
        F.count_if(unalloc).alias("unallocated_rows"))
    return agg.select(
        c("Account_Clean").alias("account_clean"), c("rows").cast("bigint"),
        c("cost_inr_total").cast("decimal(28,2)"), c("unallocated_inr").cast("decimal(28,2)"),
        c("unallocated_rows").cast("bigint"),
        F.when(c("cost_inr_total") != 0, c("unallocated_inr").cast("double") / c("cost_inr_total").cast("double"))
        .alias("unallocated_share"))


def daily_cost_by_account(spark, base_dir):
    t = _kept(spark, base_dir)
    present = c("Account_Clean").isNotNull() & c("TS_UTC_Corrected").isNotNull()
    return billing.keyed_groups(t, [c("Account_Clean").alias("account_clean"),
                             tm.utc_date(c("TS_UTC_Corrected")).alias("usage_date")], [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("Usage_Seconds").cast("bigint").alias("usage_seconds_total"),
        F.sum("Cost_INR").cast("decimal(28,2)").alias("cost_inr_total"),
        F.count_if(c("Is_Idle_Resource")).cast("bigint").alias("idle_rows")], present)


def idle_resource_report(spark, base_dir):
    t = _kept(spark, base_dir).where(c("Resource_ID_Clean").isNotNull() & c("Resource_ID_Valid"))
    idle = c("Is_Idle_Resource")
    agg = t.groupBy("Resource_ID_Clean").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(idle).alias("idle_rows"),
        F.coalesce(F.sum(F.when(idle, c("Cost_INR"))), F.lit(0).cast("decimal(28,2)")).alias("idle_cost_inr"),
        F.bool_and(idle).alias("all_idle"))
    return agg.select(c("Resource_ID_Clean").alias("resource_clean"), c("rows").cast("bigint"),
                      c("idle_rows").cast("bigint"), (c("idle_rows") / c("rows")).cast("double").alias("idle_share"),
                      c("idle_cost_inr").cast("decimal(28,2)"), "all_idle")


def tag_coverage_by_account(spark, base_dir):
    t = _kept(spark, base_dir)
    tagged = (c("Tag_Owner_Clean") != vocab.UNTAGGED) & c("Tag_Env_Clean").isin("PROD", "DEV", "STAGING", "TEST")
    agg = t.groupBy("Account_Clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("Tag_Owner_Clean") == vocab.UNTAGGED).alias("untagged_owner_rows"),
        F.count_if(c("Tag_Env_Clean") == vocab.UNTAGGED).alias("untagged_env_rows"),
        F.count_if(c("Tag_Env_Clean") == vocab.UNKNOWN).alias("unknown_env_rows"),
        F.count_if(tagged).alias("_tagged"))
    return agg.select(c("Account_Clean").alias("account_clean"), c("rows").cast("bigint"),
                      c("untagged_owner_rows").cast("bigint"), c("untagged_env_rows").cast("bigint"),
                      c("unknown_env_rows").cast("bigint"),
                      (c("_tagged") / c("rows")).cast("double").alias("fully_tagged_share"))


def sla_events_by_region_day(spark, base_dir):
    t = _kept(spark, base_dir)
    agg = billing.keyed_groups(t, [c("Region_Clean").alias("region_clean"),
                            tm.utc_date(c("TS_UTC_Corrected")).alias("event_date")], [
        F.count(F.lit(1)).alias("rows"), F.count_if(c("SLA_Event_Clean")).alias("sla_events")],
        c("TS_UTC_Corrected").isNotNull())
    return agg.select("region_clean", "event_date", c("rows").cast("bigint"), c("sla_events").cast("bigint"),
                      (c("sla_events") / c("rows")).cast("double").alias("sla_rate"))


def currency_mix(spark, base_dir):
    t = _kept(spark, base_dir)
    has_cost = c("Cost_Clean").isNotNull()
    agg = t.groupBy("Currency_Clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Cost_Clean").alias("cost_clean_total"), F.sum("Cost_INR").alias("cost_inr_total"),
        F.count_if(has_cost & c("Cost_INR").isNull()).alias("lost_rows"),
        F.count_if(has_cost & ~c("Currency_Clean").isin("INR", *vocab.CONVERTED_CURRENCIES)).alias("passthrough_rows"))
    return agg.select(c("Currency_Clean").alias("currency_clean"), c("rows").cast("bigint"),
                      c("cost_clean_total").cast("decimal(28,2)"), c("cost_inr_total").cast("decimal(28,2)"),
                      c("lost_rows").cast("bigint"), c("passthrough_rows").cast("bigint"))


def top_accounts_by_spend(spark, base_dir, k: int = 20):
    t = _kept(spark, base_dir).where(c("Account_Clean").isNotNull() & c("Cost_INR").isNotNull())
    totals = t.groupBy(c("Account_Clean").alias("account_clean")).agg(
        F.sum("Cost_INR").cast("decimal(28,2)").alias("cost_inr_total"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    top = profile.top_k(totals, k, [F.desc("cost_inr_total"), F.asc("account_clean")])
    return top.select("rank", "account_clean", "cost_inr_total", "rows")


def approx_distinct_accounts(spark, base_dir, rsd: float = 0.01):
    t = _kept(spark, base_dir)
    return t.groupBy(c("Region_Clean").alias("region_clean")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("Account_Clean", rsd).cast("bigint").alias("accounts_approx"))


def approx_usage_quantiles(spark, base_dir, accuracy: int = 10000):
    t = _kept(spark, base_dir).where(c("SKU_Clean").isNotNull() & c("Usage_Seconds").isNotNull())
    q = F.percentile_approx("Usage_Seconds", [0.5, 0.95, 0.99], accuracy)
    agg = t.groupBy(c("SKU_Clean").alias("sku_clean")).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("sku_clean", "n", c("_q")[0].cast("bigint").alias("p50"),
                      c("_q")[1].cast("bigint").alias("p95"), c("_q")[2].cast("bigint").alias("p99"))


def approx_daily_resources(spark, base_dir, rsd: float = 0.01):
    """Per account and UTC day, the rows and the approximate number of distinct resources.

    A sketch takes some 13 KB however few resources it has seen, so rows are first counted by resource and brought together
    by account and day. The greatest resource, a text, makes Spark sort the groups: a task then holds one sketch, not one for each group.
    """
    t = _kept(spark, base_dir)
    present = c("Account_Clean").isNotNull() & c("TS_UTC_Corrected").isNotNull()
    day = [c("Account_Clean").alias("account_clean"), tm.utc_date(c("TS_UTC_Corrected")).alias("usage_date")]
    counted = billing.keyed_groups(t, [*day, c("Resource_ID_Clean")], [F.count(F.lit(1)).alias("n")], present)
    groups = counted.repartition("account_clean", "usage_date").groupBy("account_clean", "usage_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.approx_count_distinct("Resource_ID_Clean", rsd).alias("seen"), F.max("Resource_ID_Clean").alias("greatest"))
    return groups.select("account_clean", "usage_date", "rows",
                         F.when(c("greatest").isNull(), 0).otherwise(c("seen")).cast("bigint").alias("resources_approx"))


# ---------------------------------------------------------------- dimension tables

def sku_catalog_lookup(spark, base_dir):
    lines = _lines(spark, base_dir, "SKU").select(*_line_keys(), c("SKU").alias("sku_raw"),
                                                  _nulled("SKU").alias("_sku_in"))
    catalog = spark.read.parquet(table_path(base_dir, "sku_catalog"))
    out = lookup.resolve_skus(lines, "_sku_in", catalog)
    return out.select("export_file", "sheet_row", "sku_raw", "sku_norm", "sku", "service", "resource_kind",
                      "in_catalog")


def sku_alias_suggestions(spark, base_dir):
    """The closest catalog SKU for every product code that the catalog does not know, with its edit distance."""
    codes = (_stored(spark, base_dir).groupBy(ids.normalise_sku(_nulled("SKU")).alias("sku_norm"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    return lookup.suggest_skus(codes.where(c("sku_norm").isNotNull()), "sku_norm",
                               spark.read.parquet(table_path(base_dir, "sku_catalog")))


def region_alias_lookup(spark, base_dir):
    lines = _lines(spark, base_dir, "Region").select(*_line_keys(), c("Region").alias("region_raw"),
                                                     _nulled("Region").alias("_region"))
    aliases = spark.read.parquet(table_path(base_dir, "region_aliases"))
    return lookup.resolve_regions(lines, "_region", aliases).select(
        "export_file", "sheet_row", "region_raw", "region", "matched")


def allocation_with_master(spark, base_dir):
    lines = _lines(spark, base_dir, "Department", "Project").select(
        *_line_keys(), _nulled("Department").alias("_dept"), _nulled("Project").alias("_proj"))
    master = spark.read.parquet(table_path(base_dir, "org_master"))
    return lookup.resolve_allocation(lines, "_dept", "_proj", master).select(
        "export_file", "sheet_row", "department", "project", "allocation_valid")


# ---------------------------------------------------------------- documents

def mask_documents_pii(spark, base_dir):
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return docs.select("doc_id", pv.mask_pii(c("text")).alias("text_masked"))


def pii_audit_documents(spark, base_dir):
    docs = spark.read.parquet(table_path(base_dir, "documents")).where(c("text").isNotNull())
    counts = pv.pii_match_counts(c("text"))
    staged = docs.select("doc_id", *[v.alias(k) for k, v in counts.items()],
                         pv.has_residual_pii(pv.mask_pii(c("text"))).alias("residual"))
    return staged.where((c("emails") + c("digit_runs") + c("names")) > 0)
