"""Column names of the raw export and of the clean billing table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 export columns of a usage export, all text.
EXPORT_COLUMNS = (
    "Usage_ID", "Account", "TS", "Service", "SKU", "Usage", "Unit", "Cost", "Currency", "FX_Rate",
    "Region", "Free_Tier_Flag", "Tag_Owner", "Tag_Env", "Resource_ID", "Ticket_ID", "Ticket_Text",
    "Incident_ID", "Price_Version", "Pricing_Type", "Department", "Project", "SLA_Event",
    "Log_Skew_Seconds", "Purchase_Type",
)

# Loader columns: the export file, the 1-based line within it and the landing time.
FILE = "Export_File"
LINE = "Sheet_Row"
LOADED_AT = "Loaded_At"
LOADER_COLUMNS = (FILE, LINE, LOADED_AT)
RAW_COLUMNS = (FILE, LINE, LOADED_AT) + EXPORT_COLUMNS

# Tie-break between verbatim copies of one line (a physical row identity).
COPY_ID = "_copy_id"
# Raw file order: export file, line, then the copy tie-break.
LINE_ORDER = (FILE, LINE, COPY_ID)

DEDUP_KEYS = ("Account_Clean", "TS_UTC", "SKU_Clean")
GROUP_KEYS = ("Account_Clean", "SKU_Clean")

CLEAN_TABLE = T.StructType([
    T.StructField("Usage_ID", T.StringType()),
    T.StructField("Account_Clean", T.StringType()),
    T.StructField("TS_UTC_Corrected", T.TimestampType()),
    T.StructField("Service", T.StringType()),
    T.StructField("SKU_Clean", T.StringType()),
    T.StructField("Usage_Seconds", T.LongType()),
    T.StructField("Cost_Clean", T.DecimalType(18, 2)),
    T.StructField("Cost_INR", T.DecimalType(18, 2)),
    T.StructField("Currency_Clean", T.StringType()),
    T.StructField("FX_Rate_Clean", T.DecimalType(12, 4)),
    T.StructField("Region_Clean", T.StringType()),
    T.StructField("Free_Tier_Clean", T.StringType()),
    T.StructField("Tag_Owner_Clean", T.StringType()),
    T.StructField("Tag_Env_Clean", T.StringType()),
    T.StructField("Resource_ID_Clean", T.StringType()),
    T.StructField("Resource_ID_Valid", T.BooleanType()),
    T.StructField("Ticket_ID_Clean", T.StringType()),
    T.StructField("Ticket_Text_Masked", T.StringType()),
    T.StructField("Incident_ID_Clean", T.StringType()),
    T.StructField("Price_Version_Clean", T.StringType()),
    T.StructField("Pricing_Type_Clean", T.StringType()),
    T.StructField("Department_Clean", T.StringType()),
    T.StructField("Project_Clean", T.StringType()),
    T.StructField("SLA_Event_Clean", T.BooleanType()),
    T.StructField("Log_Skew_Seconds_Clean", T.DoubleType()),
    T.StructField("Purchase_Type", T.StringType()),
    T.StructField("Anomaly_Flag", T.BooleanType()),
    T.StructField("Duplicate_Flag", T.BooleanType()),
    T.StructField("Cost_Allocation_Valid", T.BooleanType()),
    T.StructField("Is_Idle_Resource", T.BooleanType()),
])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_TABLE.fields)

# Columns of the clean table that are never null.
NEVER_NULL = (
    "Currency_Clean", "Free_Tier_Clean", "Tag_Owner_Clean", "Tag_Env_Clean", "Resource_ID_Valid",
    "Price_Version_Clean", "Pricing_Type_Clean", "Department_Clean", "Project_Clean", "SLA_Event_Clean",
    "Anomaly_Flag", "Duplicate_Flag", "Cost_Allocation_Valid", "Is_Idle_Resource",
)


def raw_text_schema(extra: tuple[str, ...] = ()) -> T.StructType:
    """All-text schema of a raw export with typed loader columns."""
    fields = [
        T.StructField(FILE, T.StringType()),
        T.StructField(LINE, T.LongType()),
        T.StructField(LOADED_AT, T.TimestampType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS + extra]
    return T.StructType(fields)
