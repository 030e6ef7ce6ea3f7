"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each query reads the billing tables registered as views under their table names. The
tests run them in DuckDB and compare with the Spark jobs. Whitespace trimming, reader
markers and the vocabularies are written out in SQL independently of the Spark code.
"""

from __future__ import annotations

from tidybill import schema as S
from tidybill.functions import text, vocab

# Unicode whitespace as a Unicode-aware strip() removes it, spelled for RE2.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_list(text.READER_MARKERS)}) THEN NULL ELSE {col} END"


def _strip(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{_WS}+', ''), '{_WS}+$', '')"


def _missing(x: str, tokens) -> str:
    return f"({x} IS NULL OR {_strip(x)} IN ({_list(tokens)}))"


def _case_map(x: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {x} = {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {default} END"


_LINES = ("lines AS (SELECT DISTINCT Export_File, Sheet_Row, {cols} FROM usage_raw), "
          "n AS (SELECT Export_File AS export_file, Sheet_Row AS sheet_row, {nulled} FROM lines)")


def _per_line(cols: list[str], select: str) -> str:
    nulled = ", ".join(f"{_nulled(c)} AS {c}, {c} AS {c}_stored" for c in cols)
    return f"WITH {_LINES.format(cols=', '.join(cols), nulled=nulled)} SELECT export_file, sheet_row, {select} FROM n"


PROFILE_SHAPE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(28 AS INTEGER) AS n_columns, "
    f"[{_list(S.RAW_COLUMNS)}] AS column_names FROM usage_raw"
)

_NULLED_ALL = ", ".join([f"{c}" for c in S.LOADER_COLUMNS] + [f"{_nulled(c)} AS {c}" for c in S.EXPORT_COLUMNS])

PROFILE_NULLS_SQL = (
    f"WITH r AS (SELECT {_NULLED_ALL} FROM usage_raw), "
    "c AS (SELECT " + ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in S.RAW_COLUMNS)
    + " FROM r), u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE null_count) "
    "SELECT column_name, null_count, CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) "
    "AS null_rank FROM u"
)

RAW_VALUE_COUNTS_SQL = (
    f"WITH r AS (SELECT {_NULLED_ALL} FROM usage_raw), "
    "u AS (UNPIVOT (SELECT " + ", ".join(S.EXPORT_COLUMNS) + " FROM r) ON COLUMNS(*) "
    "INTO NAME column_name VALUE value) "
    "SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM u WHERE value IS NOT NULL "
    "GROUP BY column_name, value"
)

TOP_RAW_VALUES_SQL = (
    f"WITH c AS ({RAW_VALUE_COUNTS_SQL}), "
    "k AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, "
    "value) AS INTEGER) AS rank, value, n FROM c) "
    "SELECT column_name, rank, value, n FROM k WHERE rank <= 10"
)


def _upper_stripped(c: str) -> str:
    return f"upper({_strip(c)})"


CLEAN_SKUS_SQL = _per_line(["SKU"], (
    "SKU_stored AS sku_raw, "
    f"CASE WHEN {_missing('SKU', text.TOKENS_EMPTY)} THEN NULL ELSE "
    + _case_map(f"translate({_upper_stripped('SKU')}, '_.', '--')", vocab.sku_aliases(),
                f"translate({_upper_stripped('SKU')}, '_.', '--')")
    + " END AS sku_clean"))

_CURRENCY = (f"CASE WHEN {_missing('Currency', text.TOKENS_WITH_NA)} THEN 'UNKNOWN' "
             + " ".join(
                 "WHEN " + " OR ".join(f"contains({_upper_stripped('Currency')}, {_q(n)})" for n in needles)
                 + f" THEN {_q(label)}" for needles, label in vocab.CURRENCY_RULES)
             + f" ELSE {_upper_stripped('Currency')} END")
CLEAN_CURRENCIES_SQL = _per_line(["Currency"], f"Currency_stored AS currency_raw, {_CURRENCY} AS currency_clean")

CLEAN_TAG_ENV_SQL = _per_line(["Tag_Env"], (
    f"Tag_Env_stored AS env_raw, CASE WHEN {_missing('Tag_Env', text.TOKENS_WITH_NA)} THEN 'UNTAGGED' ELSE "
    + _case_map(_upper_stripped("Tag_Env"), vocab.ENV_ALIASES, "'UNKNOWN'") + " END AS env_clean"))

CLEAN_DEPARTMENTS_SQL = _per_line(["Department"], (
    "Department_stored AS department_raw, "
    f"CASE WHEN {_missing('Department', text.TOKENS_WITH_UNKNOWN)} THEN 'UNALLOCATED' ELSE "
    + _case_map(f"translate({_upper_stripped('Department')}, ' -', '__')", vocab.DEPARTMENT_ALIASES,
                "'UNALLOCATED'") + " END AS department_clean"))

CLEAN_PROJECTS_SQL = _per_line(["Project"], (
    "Project_stored AS project_raw, "
    f"CASE WHEN {_missing('Project', text.TOKENS_WITH_UNKNOWN)} THEN 'UNALLOCATED' ELSE "
    + _case_map(f"translate({_upper_stripped('Project')}, '_ ', '--')", vocab.PROJECT_ALIASES,
                "'UNALLOCATED'") + " END AS project_clean"))

CLEAN_SLA_EVENTS_SQL = _per_line(["SLA_Event"], (
    f"SLA_Event_stored AS sla_raw, coalesce({_upper_stripped('SLA_Event')} IN ({_list(vocab.SLA_TRUE)}), false) "
    "AS sla_event"))

_PRICING_TEXT = f"replace(replace({_upper_stripped('Pricing_Type')}, '-', ''), '_', '')"
CLEAN_PRICING_TYPES_SQL = _per_line(["Pricing_Type"], (
    f"Pricing_Type_stored AS pricing_raw, CASE WHEN {_missing('Pricing_Type', text.TOKENS_BASIC)} THEN 'UNKNOWN' "
    + " ".join("WHEN " + " OR ".join(f"contains({_PRICING_TEXT}, {_q(n)})" for n in needles) + f" THEN {_q(label)}"
               for needles, label in vocab.PRICING_RULES)
    + " ELSE 'UNKNOWN' END AS pricing_clean"))

_FREE_TEXT = f"replace(replace({_upper_stripped('Free_Tier_Flag')}, '-', ''), '_', '')"
CLEAN_FREE_TIER_SQL = _per_line(["Free_Tier_Flag"], (
    f"Free_Tier_Flag_stored AS free_tier_raw, CASE WHEN {_missing('Free_Tier_Flag', text.TOKENS_WITH_NONE)} "
    f"THEN 'NONE' WHEN contains({_FREE_TEXT}, 'CREDIT') THEN 'CREDIT' "
    f"WHEN contains({_FREE_TEXT}, 'FREE') OR contains({_FREE_TEXT}, 'TIER') THEN 'FREE_TIER' "
    "ELSE 'NONE' END AS free_tier_clean"))

_REGION_NORM = f"regexp_replace({_upper_stripped('Region')}, '{_WS}+', ' ', 'g')"
CLEAN_REGIONS_SQL = _per_line(["Region"], (
    f"Region_stored AS region_raw, CASE WHEN {_missing('Region', text.TOKENS_BASIC)} THEN NULL ELSE "
    + _case_map(_REGION_NORM, vocab.REGION_ALIASES, f"lower({_REGION_NORM})") + " END AS region_clean"))

CLEAN_TICKET_IDS_SQL = _per_line(["Ticket_ID"], (
    f"Ticket_ID_stored AS ticket_raw, CASE WHEN {_missing('Ticket_ID', text.TOKENS_WITH_NA)} THEN NULL ELSE "
    f"regexp_replace({_upper_stripped('Ticket_ID')}, '^(TICKET|TKT)-?([0-9]+)$', 'T-\\2') END AS ticket_clean"))

_PARSE_NUM = "CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') " \
             "THEN TRY_CAST({x} AS DOUBLE) END"
PARSE_NUMERIC_FIELDS_SQL = _per_line(["Usage", "Log_Skew_Seconds"], (
    _PARSE_NUM.format(x=_strip("Usage")) + " AS usage_number, "
    + _PARSE_NUM.format(x=_strip("Log_Skew_Seconds")) + " AS skew_seconds"))

_UNIT = _case_map(f"lower({_strip('Unit')})", {k: str(v) for k, v in vocab.UNIT_SECONDS.items()}, "'1'")
CLEAN_USAGE_SECONDS_SQL = _per_line(["Usage", "Unit"], (
    "Usage_stored AS usage_raw, Unit_stored AS unit_raw, "
    "TRY_CAST(trunc(" + _PARSE_NUM.format(x=_strip("replace(Usage, ',', '')"))
    + f" * CAST({_UNIT} AS DOUBLE)) AS BIGINT) AS usage_seconds"))

ORACLE_SQL: dict[str, str] = {
    "profile_shape": PROFILE_SHAPE_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "raw_value_counts": RAW_VALUE_COUNTS_SQL,
    "top_raw_values": TOP_RAW_VALUES_SQL,
    "clean_skus": CLEAN_SKUS_SQL,
    "clean_currencies": CLEAN_CURRENCIES_SQL,
    "clean_tag_env": CLEAN_TAG_ENV_SQL,
    "clean_departments": CLEAN_DEPARTMENTS_SQL,
    "clean_projects": CLEAN_PROJECTS_SQL,
    "clean_sla_events": CLEAN_SLA_EVENTS_SQL,
    "clean_pricing_types": CLEAN_PRICING_TYPES_SQL,
    "clean_free_tier": CLEAN_FREE_TIER_SQL,
    "clean_regions": CLEAN_REGIONS_SQL,
    "clean_ticket_ids": CLEAN_TICKET_IDS_SQL,
    "parse_numeric_fields": PARSE_NUMERIC_FIELDS_SQL,
    "clean_usage_seconds": CLEAN_USAGE_SECONDS_SQL,
}


# ---------------------------------------------------------------- keys, usage and the duplicate/spike family

def _ts_sql(col: str) -> str:
    """The trimmed event time with the slash-date and day-first repairs applied."""
    t = f"regexp_replace(regexp_replace({_strip(col)}, '([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})', '\\1-\\2-\\3', 'g'), " \
        f"'^([0-9]{{2}})-([0-9]{{2}})-([0-9]{{4}})', '\\3-\\2-\\1')"
    return t


_SHAPE_SQL = (r"^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))"
              r"(?:([ T])([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.[0-9]+)?"
              r" ?(Z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")


_FIELD_NAMES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "f10", "f11"]


def _g(i: int) -> str:
    return f"_p.f{i}"


def _int(i: int) -> str:
    return f"TRY_CAST(NULLIF({_g(i)}, '') AS INTEGER)"


_TS_FIELDS = (
    f"CASE WHEN _t_ok THEN CASE WHEN {_g(1)} <> '' THEN {_int(1)} ELSE {_int(6)} END END AS _y, "
    f"CASE WHEN {_g(1)} <> '' THEN {_int(2)} WHEN {_int(4)} > 12 THEN {_int(5)} ELSE {_int(4)} END AS _mo, "
    f"CASE WHEN {_g(1)} <> '' THEN {_int(3)} WHEN {_int(4)} > 12 THEN {_int(4)} ELSE {_int(5)} END AS _d, "
    f"CASE WHEN {_g(7)} = '' THEN 0 WHEN {_int(8)} <= 23 THEN {_int(8)} "
    f"WHEN {_g(7)} = ' ' AND {_int(8)} <= 47 THEN {_int(8)} - 24 END AS _h, "
    f"CASE WHEN {_g(7)} = '' THEN 0 WHEN {_int(9)} <= 59 THEN {_int(9)} END AS _mi, "
    f"CASE WHEN coalesce({_int(10)}, 0) <= 59 THEN coalesce({_int(10)}, 0) END AS _s, "
    f"{_g(11)} AS _z"
)

_TS_VALUE = (
    "CASE WHEN _z IN ('', 'Z', 'UTC', 'GMT') THEN 0 "
    "WHEN TRY_CAST(substr(_z, 2, 2) AS INTEGER) * 60 + coalesce(TRY_CAST(NULLIF(right(replace(_z, ':', ''), 2), "
    "substr(_z, 2, 2)) AS INTEGER), 0) > 1080 THEN NULL "
    "ELSE (CASE WHEN substr(_z, 1, 1) = '-' THEN -1 ELSE 1 END) * (TRY_CAST(substr(_z, 2, 2) AS INTEGER) * 60 "
    "+ CASE WHEN length(replace(_z, ':', '')) = 5 THEN TRY_CAST(right(replace(_z, ':', ''), 2) AS INTEGER) ELSE 0 END) "
    "END"
)

_COST_CLASS = "[₹$€£¥A-Za-z" + _WS[1:-1] + "]"
_COST_TEXT = f"regexp_replace(Cost, '{_COST_CLASS}', '', 'g')"
_COST_UNIFIED = (
    f"CASE WHEN instr({_COST_TEXT}, ',') > 0 AND instr({_COST_TEXT}, '.') > 0 THEN "
    f"CASE WHEN instr({_COST_TEXT}, ',') < instr({_COST_TEXT}, '.') THEN replace({_COST_TEXT}, ',', '') "
    f"ELSE replace(replace({_COST_TEXT}, '.', ''), ',', '.') END "
    f"WHEN instr({_COST_TEXT}, ',') > 0 THEN replace({_COST_TEXT}, ',', '.') ELSE {_COST_TEXT} END"
)
_COST = (f"CASE WHEN {_missing('Cost', text.TOKENS_BASIC)} THEN NULL "
         f"WHEN regexp_full_match({_COST_UNIFIED}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
         f"THEN TRY_CAST({_COST_UNIFIED} AS DECIMAL(18,2)) END")
_FX = (f"CASE WHEN {_missing('FX_Rate', text.TOKENS_WITH_NA)} THEN NULL "
       f"WHEN regexp_full_match({_strip('FX_Rate')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
       f"THEN TRY_CAST({_strip('FX_Rate')} AS DECIMAL(12,4)) END")
_DEPT = (f"CASE WHEN {_missing('Department', text.TOKENS_WITH_UNKNOWN)} THEN 'UNALLOCATED' ELSE "
         + _case_map(f"translate({_upper_stripped('Department')}, ' -', '__')", vocab.DEPARTMENT_ALIASES,
                     "'UNALLOCATED'") + " END")
_PROJ = (f"CASE WHEN {_missing('Project', text.TOKENS_WITH_UNKNOWN)} THEN 'UNALLOCATED' ELSE "
         + _case_map(f"translate({_upper_stripped('Project')}, '_ ', '--')", vocab.PROJECT_ALIASES,
                     "'UNALLOCATED'") + " END")
_OWNER_SEP = "(-|_|" + _WS + ")"
_OWNER = (f"CASE WHEN {_missing('Tag_Owner', text.TOKENS_WITH_NA)} THEN 'UNTAGGED' ELSE "
          f"regexp_replace(regexp_replace(lower({_strip('Tag_Owner')}), '^(team|grp|group){_OWNER_SEP}?', 'team-'), "
          f"'{_OWNER_SEP}+', '-', 'g') END")
_ENV = (f"CASE WHEN {_missing('Tag_Env', text.TOKENS_WITH_NA)} THEN 'UNTAGGED' ELSE "
        + _case_map(_upper_stripped("Tag_Env"), vocab.ENV_ALIASES, "'UNKNOWN'") + " END")
_RES_NORM = f"translate({_upper_stripped('Resource_ID')}, '_.', '--')"
_RESOURCE = (f"CASE WHEN {_missing('Resource_ID', text.TOKENS_WITH_NA)} THEN NULL "
             f"WHEN regexp_full_match({_RES_NORM}, 'RES-({'|'.join(vocab.RESOURCE_KINDS)})-[\\pL\\p{{Nl}}\\pM\\p{{Nd}}\\p{{Pc}}]+') "
             f"THEN {_RES_NORM} ELSE 'INVALID-' || {_RES_NORM} END")
_SKEW = _PARSE_NUM.format(x=_strip("Log_Skew_Seconds"))

_CLEAN_EXTRA = (
    f"{_COST} AS cost_clean, {_CURRENCY} AS currency_clean, {_FX} AS fx_clean, "
    f"{_DEPT} AS department_clean, {_PROJ} AS project_clean, {_OWNER} AS owner_clean, {_ENV} AS env_clean, "
    f"{_RESOURCE} AS resource_clean, "
    f"CASE WHEN {_missing('Region', text.TOKENS_BASIC)} THEN NULL ELSE "
    + _case_map(_REGION_NORM, vocab.REGION_ALIASES, f"lower({_REGION_NORM})") + " END AS region_clean, "
    f"coalesce({_upper_stripped('SLA_Event')} IN ({_list(vocab.SLA_TRUE)}), false) AS sla_event, "
    f"{_SKEW} AS skew_seconds"
)

_KEYS_CTE = (
    "r AS (SELECT Export_File, Sheet_Row, TS AS TS_stored, "
    + ", ".join(f"{_nulled(c)} AS {c}" for c in S.EXPORT_COLUMNS)
    + " FROM usage_raw), "
    f"t0 AS (SELECT *, {_ts_sql('TS')} AS _t FROM r), "
    f"t1 AS (SELECT *, NOT {_missing('TS', text.TOKENS_BASIC)} AND regexp_full_match(_t, '{_SHAPE_SQL}') AS _t_ok "
    "FROM t0), "
    f"t1b AS (SELECT *, regexp_extract(_t, '{_SHAPE_SQL}', {_FIELD_NAMES}) AS _p FROM t1), "
    f"t2 AS (SELECT *, {_TS_FIELDS} FROM t1b), "
    "t3 AS (SELECT *, try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', _y, _mo, _d, _h, _mi, _s), "
    f"'%Y-%m-%d %H:%M:%S') AS _local, {_TS_VALUE} AS _off FROM t2), "
    "k AS (SELECT Export_File, Sheet_Row, TS_stored, "
    f"CASE WHEN {_missing('Account', text.TOKENS_WITH_NA)} THEN NULL ELSE "
    f"regexp_replace(regexp_replace({_upper_stripped('Account')}, '({_WS}|_)', '-', 'g'), "
    "'(ACCT)([0-9]+)', '\\1-\\2', 'g') END AS account_clean, "
    "CASE WHEN _y IS NOT NULL AND _off IS NOT NULL THEN _local - to_minutes(CAST(_off AS BIGINT)) END AS ts_utc, "
    f"CASE WHEN {_missing('SKU', text.TOKENS_EMPTY)} THEN NULL ELSE "
    + _case_map(f"translate({_upper_stripped('SKU')}, '_.', '--')", vocab.sku_aliases(),
                f"translate({_upper_stripped('SKU')}, '_.', '--')")
    + " END AS sku_clean, "
    "TRY_CAST(trunc(" + _PARSE_NUM.format(x=_strip("replace(Usage, ',', '')"))
    + f" * CAST({_UNIT} AS DOUBLE)) AS BIGINT) AS usage_seconds, "
    + _CLEAN_EXTRA + " FROM t3), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY account_clean, ts_utc, sku_clean "
    "ORDER BY Export_File, Sheet_Row) > 1 AS duplicate_flag FROM k), "
    "st AS (SELECT account_clean, sku_clean, CAST(count(usage_seconds) AS BIGINT) AS n_usage, "
    "avg(usage_seconds) AS mean_usage, stddev_samp(usage_seconds) AS std_usage FROM k "
    "WHERE account_clean IS NOT NULL AND sku_clean IS NOT NULL GROUP BY account_clean, sku_clean), "
    "z AS (SELECT f.*, (usage_seconds - mean_usage) / CASE WHEN std_usage = 0 THEN 1 ELSE std_usage END "
    "AS usage_zscore FROM f LEFT JOIN st USING (account_clean, sku_clean)), "
    "a AS (SELECT *, coalesce(abs(usage_zscore) > 3, false) AS anomaly_flag FROM z), "
    "allr AS (SELECT *, CASE WHEN cost_clean IS NULL THEN NULL WHEN currency_clean = 'INR' THEN cost_clean "
    "WHEN currency_clean IN ('USD', 'EUR', 'GBP') THEN CASE WHEN fx_clean IS NULL THEN NULL "
    "WHEN fx_clean = 0 THEN cost_clean ELSE TRY_CAST(round(cost_clean * fx_clean, 2) AS DECIMAL(18,2)) END "
    "ELSE cost_clean END AS cost_inr, "
    "CASE WHEN ts_utc IS NULL THEN NULL WHEN TRY_CAST(trunc(skew_seconds) AS BIGINT) IS NULL THEN ts_utc "
    "ELSE ts_utc - to_seconds(TRY_CAST(trunc(skew_seconds) AS BIGINT)) END AS ts_corrected, "
    "department_clean <> 'UNALLOCATED' AND project_clean <> 'UNALLOCATED' AS allocation_valid, "
    "coalesce(usage_seconds < 300, false) AS is_idle, "
    "NOT coalesce(starts_with(resource_clean, 'INVALID'), false) AS resource_valid FROM a), "
    "ct AS (SELECT * FROM allr WHERE NOT duplicate_flag)"
)

CLEAN_TIMESTAMPS_UTC_SQL = (
    f"WITH {_KEYS_CTE} SELECT DISTINCT Export_File AS export_file, Sheet_Row AS sheet_row, TS_stored AS ts_raw, "
    "ts_utc FROM k"
)

FLAG_DUPLICATES_SQL = (
    f"WITH {_KEYS_CTE} SELECT Export_File AS export_file, Sheet_Row AS sheet_row, account_clean, ts_utc, "
    "sku_clean, duplicate_flag FROM f"
)

KEEP_FIRST_RECORDS_SQL = (
    f"WITH {_KEYS_CTE} SELECT account_clean, ts_utc, sku_clean, Export_File AS export_file, "
    "Sheet_Row AS sheet_row FROM f WHERE NOT duplicate_flag"
)

GROUP_USAGE_STATS_SQL = f"WITH {_KEYS_CTE} SELECT * FROM st"

USAGE_ANOMALIES_SQL = (
    f"WITH {_KEYS_CTE} SELECT Export_File AS export_file, Sheet_Row AS sheet_row, account_clean, sku_clean, "
    "usage_seconds, usage_zscore, anomaly_flag FROM a"
)

SKU_USAGE_SUMMARY_SQL = (
    f"WITH {_KEYS_CTE} SELECT sku_clean, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count_if(duplicate_flag) AS BIGINT) AS duplicates, CAST(count_if(anomaly_flag) AS BIGINT) AS spikes, "
    "CAST(count_if(NOT duplicate_flag) AS BIGINT) AS kept FROM a GROUP BY sku_clean"
)

DEDUP_OUTCOME_SUMMARY_SQL = (
    f"WITH {_KEYS_CTE} SELECT CAST(count(*) AS BIGINT) AS rows_in, CAST(28 AS INTEGER) AS columns_in, "
    "CAST(count_if(NOT duplicate_flag) AS BIGINT) AS rows_out, CAST(30 AS INTEGER) AS columns_out, "
    "CAST(count_if(duplicate_flag) AS BIGINT) AS duplicates_removed, "
    "count_if(duplicate_flag) / NULLIF(count(*), 0) AS removed_share FROM f"
)

USAGE_SPIKE_REPORT_SQL = (
    f"WITH {_KEYS_CTE} SELECT account_clean, sku_clean, CAST(count(*) AS BIGINT) AS kept_rows, "
    "CAST(count_if(anomaly_flag) AS BIGINT) AS spikes, max(abs(usage_zscore)) AS max_abs_z, "
    "max(usage_seconds) AS max_usage_seconds FROM a WHERE NOT duplicate_flag AND account_clean IS NOT NULL "
    "AND sku_clean IS NOT NULL GROUP BY account_clean, sku_clean HAVING count_if(anomaly_flag) > 0"
)

ORACLE_SQL.update({
    "clean_timestamps_utc": CLEAN_TIMESTAMPS_UTC_SQL,
    "flag_duplicates": FLAG_DUPLICATES_SQL,
    "keep_first_records": KEEP_FIRST_RECORDS_SQL,
    "group_usage_stats": GROUP_USAGE_STATS_SQL,
    "usage_anomalies": USAGE_ANOMALIES_SQL,
    "sku_usage_summary": SKU_USAGE_SUMMARY_SQL,
    "dedup_outcome_summary": DEDUP_OUTCOME_SUMMARY_SQL,
    "usage_spike_report": USAGE_SPIKE_REPORT_SQL,
})


SPEND_BY_ALLOCATION_SQL = (
    f"WITH {_KEYS_CTE} SELECT department_clean, project_clean, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(sum(cost_inr) AS DECIMAL(28,2)) AS cost_inr_total, CAST(count_if(cost_inr IS NULL) AS BIGINT) "
    "AS null_cost_rows, department_clean <> 'UNALLOCATED' AND project_clean <> 'UNALLOCATED' AS allocation_valid "
    "FROM ct GROUP BY department_clean, project_clean"
)

UNALLOCATED_SPEND_BY_ACCOUNT_SQL = (
    f"WITH {_KEYS_CTE}, g AS (SELECT account_clean, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(coalesce(sum(cost_inr), 0) AS DECIMAL(28,2)) AS cost_inr_total, "
    "CAST(coalesce(sum(cost_inr) FILTER (WHERE NOT allocation_valid), 0) AS DECIMAL(28,2)) AS unallocated_inr, "
    "CAST(count_if(NOT allocation_valid) AS BIGINT) AS unallocated_rows FROM ct GROUP BY account_clean) "
    "SELECT *, CASE WHEN cost_inr_total <> 0 THEN CAST(unallocated_inr AS DOUBLE) / CAST(cost_inr_total AS DOUBLE) "
    "END AS unallocated_share FROM g"
)

DAILY_COST_BY_ACCOUNT_SQL = (
    f"WITH {_KEYS_CTE} SELECT account_clean, CAST(ts_corrected AS DATE) AS usage_date, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(sum(usage_seconds) AS BIGINT) AS usage_seconds_total, "
    "CAST(sum(cost_inr) AS DECIMAL(28,2)) AS cost_inr_total, CAST(count_if(is_idle) AS BIGINT) AS idle_rows "
    "FROM ct WHERE account_clean IS NOT NULL AND ts_corrected IS NOT NULL GROUP BY 1, 2"
)

CURRENCY_MIX_SQL = (
    f"WITH {_KEYS_CTE} SELECT currency_clean, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(sum(cost_clean) AS DECIMAL(28,2)) AS cost_clean_total, CAST(sum(cost_inr) AS DECIMAL(28,2)) "
    "AS cost_inr_total, CAST(count_if(cost_clean IS NOT NULL AND cost_inr IS NULL) AS BIGINT) AS lost_rows, "
    "CAST(count_if(cost_clean IS NOT NULL AND currency_clean NOT IN ('INR', 'USD', 'EUR', 'GBP')) AS BIGINT) "
    "AS passthrough_rows FROM ct GROUP BY currency_clean"
)

TOP_ACCOUNTS_BY_SPEND_SQL = (
    f"WITH {_KEYS_CTE}, g AS (SELECT account_clean, CAST(sum(cost_inr) AS DECIMAL(28,2)) AS cost_inr_total, "
    "CAST(count(*) AS BIGINT) AS rows FROM ct WHERE account_clean IS NOT NULL AND cost_inr IS NOT NULL "
    "GROUP BY account_clean), ranked AS (SELECT CAST(row_number() OVER (ORDER BY cost_inr_total DESC, "
    "account_clean) AS INTEGER) AS rank, account_clean, cost_inr_total, rows FROM g) "
    "SELECT * FROM ranked WHERE rank <= 20"
)

TAG_COVERAGE_BY_ACCOUNT_SQL = (
    f"WITH {_KEYS_CTE} SELECT account_clean, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count_if(owner_clean = 'UNTAGGED') AS BIGINT) AS untagged_owner_rows, "
    "CAST(count_if(env_clean = 'UNTAGGED') AS BIGINT) AS untagged_env_rows, "
    "CAST(count_if(env_clean = 'UNKNOWN') AS BIGINT) AS unknown_env_rows, "
    "count_if(owner_clean <> 'UNTAGGED' AND env_clean IN ('PROD', 'DEV', 'STAGING', 'TEST')) / count(*) "
    "AS fully_tagged_share FROM ct GROUP BY account_clean"
)

SLA_EVENTS_BY_REGION_DAY_SQL = (
    f"WITH {_KEYS_CTE} SELECT region_clean, CAST(ts_corrected AS DATE) AS event_date, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(count_if(sla_event) AS BIGINT) AS sla_events, "
    "count_if(sla_event) / count(*) AS sla_rate FROM ct WHERE ts_corrected IS NOT NULL GROUP BY 1, 2"
)

IDLE_RESOURCE_REPORT_SQL = (
    f"WITH {_KEYS_CTE} SELECT resource_clean, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count_if(is_idle) AS BIGINT) AS idle_rows, count_if(is_idle) / count(*) AS idle_share, "
    "CAST(coalesce(sum(cost_inr) FILTER (WHERE is_idle), 0) AS DECIMAL(28,2)) AS idle_cost_inr, "
    "bool_and(is_idle) AS all_idle FROM ct WHERE resource_clean IS NOT NULL AND resource_valid "
    "GROUP BY resource_clean"
)

ORACLE_SQL.update({
    "spend_by_allocation": SPEND_BY_ALLOCATION_SQL,
    "unallocated_spend_by_account": UNALLOCATED_SPEND_BY_ACCOUNT_SQL,
    "daily_cost_by_account": DAILY_COST_BY_ACCOUNT_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "top_accounts_by_spend": TOP_ACCOUNTS_BY_SPEND_SQL,
    "tag_coverage_by_account": TAG_COVERAGE_BY_ACCOUNT_SQL,
    "sla_events_by_region_day": SLA_EVENTS_BY_REGION_DAY_SQL,
    "idle_resource_report": IDLE_RESOURCE_REPORT_SQL,
})


def _distinct_lines(select: str, where: str = "TRUE") -> str:
    return (f"WITH {_KEYS_CTE} SELECT DISTINCT Export_File AS export_file, Sheet_Row AS sheet_row, {select} "
            f"FROM allr WHERE {where}")


CONVERT_COST_TO_INR_SQL = _distinct_lines("cost_clean, currency_clean, fx_clean, cost_inr")
RESOURCE_ID_VALIDITY_SQL = _distinct_lines("resource_clean, resource_valid")
ALLOCATION_VALIDITY_SQL = _distinct_lines("department_clean, project_clean, allocation_valid")
IDLE_RESOURCE_FLAGS_SQL = _distinct_lines("usage_seconds, is_idle")
CORRECT_CLOCK_SKEW_SQL = _distinct_lines("ts_utc, skew_seconds, ts_corrected AS ts_utc_corrected")
LARGE_SKEW_ROWS_SQL = _distinct_lines("ts_utc, skew_seconds, ts_corrected AS ts_utc_corrected",
                                      "abs(skew_seconds) > 60")
TIMESTAMP_PARSE_FAILURES_SQL = _distinct_lines("TS_stored AS ts_raw",
                                               f"{_nulled('TS_stored')} IS NOT NULL AND ts_utc IS NULL")

ORACLE_SQL.update({
    "convert_cost_to_inr": CONVERT_COST_TO_INR_SQL,
    "resource_id_validity": RESOURCE_ID_VALIDITY_SQL,
    "allocation_validity": ALLOCATION_VALIDITY_SQL,
    "idle_resource_flags": IDLE_RESOURCE_FLAGS_SQL,
    "correct_clock_skew": CORRECT_CLOCK_SKEW_SQL,
    "large_skew_rows": LARGE_SKEW_ROWS_SQL,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES_SQL,
})


RESTATED_SPEND_SQL = (
    f"WITH {_KEYS_CTE}, w AS (SELECT account_clean, ts_utc, sku_clean, "
    "count(*) OVER g AS n_rows, first_value(cost_inr) OVER g AS kept_cost_inr, "
    "last_value(cost_inr) OVER g AS latest_cost_inr, first_value(Export_File) OVER g AS kept_file, "
    "last_value(Export_File) OVER g AS latest_file FROM allr WINDOW g AS (PARTITION BY account_clean, ts_utc, "
    "sku_clean ORDER BY Export_File, Sheet_Row ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) "
    "SELECT DISTINCT account_clean, ts_utc, sku_clean, CAST(n_rows AS BIGINT) AS n_rows, kept_cost_inr, "
    "latest_cost_inr, CAST(latest_cost_inr - kept_cost_inr AS DECIMAL(19,2)) AS delta_inr, kept_file, latest_file "
    "FROM w WHERE n_rows > 1 AND kept_cost_inr IS DISTINCT FROM latest_cost_inr"
)

ORACLE_SQL["restated_spend"] = RESTATED_SPEND_SQL


_ACCOUNT = (f"CASE WHEN {_missing('Account', text.TOKENS_WITH_NA)} THEN NULL ELSE "
            f"regexp_replace(regexp_replace({_upper_stripped('Account')}, '({_WS}|_)', '-', 'g'), "
            "'(ACCT)([0-9]+)', '\\1-\\2', 'g') END")
_INCIDENT = (f"CASE WHEN {_missing('Incident_ID', text.TOKENS_WITH_NA)} THEN NULL ELSE "
             f"regexp_replace(regexp_replace({_upper_stripped('Incident_ID')}, '^(INCIDENT|INCI)[-_]?([0-9]+)$', "
             "'INC-\\2'), '^INC([0-9]+)$', 'INC-\\1') END")
_VERSION = (f"CASE WHEN {_missing('Price_Version', text.TOKENS_BASIC)} THEN 'UNKNOWN' ELSE "
            f"regexp_replace(regexp_replace({_upper_stripped('Price_Version')}, '^V?([0-9]+)(\\.0)?$', 'V\\1'), "
            "'^([0-9]{4})-?(Q[0-9])$', '\\1-\\2') END")

CLEAN_ACCOUNT_IDS_SQL = _per_line(["Account"], f"Account_stored AS account_raw, {_ACCOUNT} AS account_clean")
CLEAN_COSTS_SQL = _per_line(["Cost"], f"Cost_stored AS cost_raw, {_COST} AS cost_clean")
CLEAN_FX_RATES_SQL = _per_line(["FX_Rate"], f"FX_Rate_stored AS fx_raw, {_FX} AS fx_clean")
CLEAN_TAG_OWNER_SQL = _per_line(["Tag_Owner"], f"Tag_Owner_stored AS owner_raw, {_OWNER} AS owner_clean")
CLEAN_RESOURCE_IDS_SQL = _per_line(["Resource_ID"],
                                   f"Resource_ID_stored AS resource_raw, {_RESOURCE} AS resource_clean")
CLEAN_INCIDENT_IDS_SQL = _per_line(["Incident_ID"],
                                   f"Incident_ID_stored AS incident_raw, {_INCIDENT} AS incident_clean")
CLEAN_PRICE_VERSIONS_SQL = _per_line(["Price_Version"],
                                     f"Price_Version_stored AS version_raw, {_VERSION} AS version_clean")

ORACLE_SQL.update({
    "clean_account_ids": CLEAN_ACCOUNT_IDS_SQL,
    "clean_costs": CLEAN_COSTS_SQL,
    "clean_fx_rates": CLEAN_FX_RATES_SQL,
    "clean_tag_owner": CLEAN_TAG_OWNER_SQL,
    "clean_resource_ids": CLEAN_RESOURCE_IDS_SQL,
    "clean_incident_ids": CLEAN_INCIDENT_IDS_SQL,
    "clean_price_versions": CLEAN_PRICE_VERSIONS_SQL,
})
