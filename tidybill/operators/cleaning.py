"""The row-wise cleaning stage: every raw column to its clean, typed counterpart.

A few narrow projections; Catalyst prunes the clean columns a query does not use, and
the expressions are all native, so the stage runs in generated code.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidybill import schema as S
from tidybill import session
from tidybill.functions import categories as cat
from tidybill.functions import identifiers as ids
from tidybill.functions import measures as ms
from tidybill.functions import privacy as pv
from tidybill.functions import text as tx
from tidybill.functions import times as tm


class _Cleaners(NamedTuple):
    """Clean columns, with the trimmed texts and then the normalised texts that they are made from."""

    trims: list[Column]
    texts: list[Column]
    cleaned: list[Column]


def _trimmed(*names: str) -> list[Column]:
    return [tx.strip_ws(F.col(name)).alias(f"_trim_{name}") for name in names]


def _trim(name: str) -> Column:
    return F.col(f"_trim_{name}")


def _text(name: str) -> Column:
    return F.col(f"_text_{name}")


@lru_cache(maxsize=4)
def _columns(context: SparkContext) -> tuple[_Cleaners, _Cleaners, list[Column]]:
    """The clean keys, the other clean columns, and the columns that follow from them.

    A text that a cleaner names many times is a column of its own, so that it is made once for each row.

    Columns name their inputs, so those built once serve all tables and sessions. Building them takes longer than planning a job.
    """
    c = F.col
    keys = _Cleaners(_trimmed("Account", "SKU"), [
        tm.repaired_time(c("TS")).alias("_text_TS"),
        ids.normalise_account.trimmed(_trim("Account")).alias("_text_Account"),
        ids.normalise_sku.trimmed(_trim("SKU")).alias("_text_SKU"),
    ], [
        ids.account_of(_text("Account")).alias("Account_Clean"),
        tm.utc_time(_text("TS")).alias("TS_UTC"),
        ids.sku_of(_text("SKU")).alias("SKU_Clean"),
    ])
    others = _Cleaners(_trimmed(
        "Usage", "SLA_Event", "Log_Skew_Seconds", "Currency", "FX_Rate", "Region", "Free_Tier_Flag", "Tag_Owner", "Tag_Env",
        "Resource_ID", "Ticket_ID", "Pricing_Type", "Incident_ID", "Price_Version", "Department", "Project",
    ), [
        ms.usage_text(c("Usage")).alias("_text_Usage"),
        ms.cost_digits(c("Cost")).alias("_text_Cost"),
        F.upper(_trim("Currency")).alias("_text_Currency"),
        cat.normalise_region.trimmed(_trim("Region")).alias("_text_Region"),
        cat.folded_text(_trim("Free_Tier_Flag")).alias("_text_Free_Tier_Flag"),
        ids.normalise_resource_id.trimmed(_trim("Resource_ID")).alias("_text_Resource_ID"),
        cat.folded_text(_trim("Pricing_Type")).alias("_text_Pricing_Type"),
    ], [
        ms.seconds_of(_text("Usage"), ms.unit_factor(c("Unit"))).alias("Usage_Seconds"),
        ms.clean_cost(c("Cost"), digits=_text("Cost")).alias("Cost_Clean"),
        cat.clean_sla_event.trimmed(_trim("SLA_Event")).alias("SLA_Event_Clean"),
        tx.plain_number.trimmed(_trim("Log_Skew_Seconds")).alias("Log_Skew_Seconds_Clean"),
        tx.plain_number.trimmed(_trim("Usage")).alias("Usage_Number"),
        cat.clean_currency.trimmed(_trim("Currency"), upper=_text("Currency")).alias("Currency_Clean"),
        ms.clean_fx_rate.trimmed(_trim("FX_Rate")).alias("FX_Rate_Clean"),
        cat.region_of(_text("Region")).alias("Region_Clean"),
        cat.clean_free_tier.trimmed(_trim("Free_Tier_Flag"), folded=_text("Free_Tier_Flag")).alias("Free_Tier_Clean"),
        cat.clean_tag_owner.trimmed(_trim("Tag_Owner")).alias("Tag_Owner_Clean"),
        cat.clean_tag_env.trimmed(_trim("Tag_Env")).alias("Tag_Env_Clean"),
        ids.resource_of(_text("Resource_ID")).alias("Resource_ID_Clean"),
        ids.clean_ticket_id.trimmed(_trim("Ticket_ID")).alias("Ticket_ID_Clean"),
        cat.clean_pricing_type.trimmed(_trim("Pricing_Type"), folded=_text("Pricing_Type")).alias("Pricing_Type_Clean"),
        pv.mask_pii(c("Ticket_Text")).alias("Ticket_Text_Masked"),
        ids.clean_incident_id.trimmed(_trim("Incident_ID")).alias("Incident_ID_Clean"),
        ids.clean_price_version.trimmed(_trim("Price_Version")).alias("Price_Version_Clean"),
        cat.department_of(cat.department_key.trimmed(_trim("Department"))).alias("Department_Clean"),
        cat.project_of(cat.project_key.trimmed(_trim("Project"))).alias("Project_Clean"),
    ])
    derived = [
        ms.cost_to_inr(c("Cost_Clean"), c("Currency_Clean"), c("FX_Rate_Clean")).alias("Cost_INR"),
        tm.correct_skew(c("TS_UTC"), c("Log_Skew_Seconds_Clean")).alias("TS_UTC_Corrected"),
        tm.ts_parse_failed(c("TS"), c("TS_UTC")).alias("TS_Parse_Failed"),
        ids.resource_id_valid(c("Resource_ID_Clean")).alias("Resource_ID_Valid"),
        cat.allocation_valid(c("Department_Clean"), c("Project_Clean")).alias("Cost_Allocation_Valid"),
        ms.is_idle(c("Usage_Seconds")).alias("Is_Idle_Resource"),
        tm.large_skew(c("Log_Skew_Seconds_Clean")).alias("Large_Skew"),
    ]
    return keys, others, derived


def _cleaned(df: DataFrame, cleaners: _Cleaners) -> DataFrame:
    """Add clean columns in three projections; Catalyst keeps apart those whose texts are named more than once."""
    session.compile_in_pieces(df.sparkSession)
    return df.select("*", *cleaners.trims).select("*", *cleaners.texts).select(*df.columns, *cleaners.cleaned)


def clean_keys(df: DataFrame) -> DataFrame:
    """Add the clean account, UTC time and SKU to a raw frame whose export columns already hold reader nulls."""
    return _cleaned(df, _columns(df.sparkSession.sparkContext)[0])


def clean_columns(df: DataFrame) -> DataFrame:
    """Add every clean column to a raw frame; those of ``clean_keys`` may be there already."""
    _, others, derived = _columns(df.sparkSession.sparkContext)
    keyed = df if set(S.DEDUP_KEYS) <= set(df.columns) else clean_keys(df)
    return _cleaned(keyed, others).select("*", *derived)
