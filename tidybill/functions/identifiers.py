"""Identifier cleaners: accounts, tickets, SKUs, resources, incidents and price versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidybill.functions import vocab
from tidybill.functions.text import (
    TOKENS_BASIC,
    TOKENS_EMPTY,
    TOKENS_WITH_NA,
    WS_CHARS,
    is_token,
    lookup,
    takes_trimmed,
)


def clean_account_id(c: Column) -> Column:
    """Upper case; each whitespace character or underscore becomes a hyphen; ACCT<digits> gets a hyphen."""
    return account_of(normalise_account(c))


@takes_trimmed
def normalise_account(c: Column) -> Column:
    """Upper case with hyphens for whitespace and underscores; NULL for placeholder tokens."""
    v = F.translate(F.upper(c), WS_CHARS + "_", "-" * (len(WS_CHARS) + 1))
    return F.when(~is_token(c, TOKENS_WITH_NA), v)


def account_of(n: Column) -> Column:
    """A normalised account with a hyphen between ACCT and digits."""
    return F.when(n.contains("ACCT"), F.regexp_replace(n, r"(?U)(ACCT)(\d+)", "$1-$2")).otherwise(n)


@takes_trimmed
def clean_ticket_id(c: Column) -> Column:
    """Whole values TICKET/TKT, optional hyphen, digits become T-<digits>; others pass upper-cased."""
    v = F.upper(c)
    v = F.regexp_replace(v, r"(?U)^(TICKET|TKT)-?(\d+)$", "T-$2")
    return F.when(~is_token(c, TOKENS_WITH_NA), v)


@takes_trimmed
def normalise_sku(c: Column) -> Column:
    """Trim, upper-case, turn underscores and dots into hyphens; NULL for null or empty."""
    v = F.translate(F.upper(c), "_.", "--")
    return F.when(~is_token(c, TOKENS_EMPTY), v)


def clean_sku(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Normalised SKU mapped to its canonical catalog code; unknown codes pass through normalised."""
    return sku_of(normalise_sku(c), aliases)


def sku_of(n: Column, aliases: dict[str, str] | None = None) -> Column:
    """The canonical code of a normalised SKU."""
    return F.coalesce(lookup(aliases or vocab.sku_aliases(), n), n)


@takes_trimmed
def normalise_resource_id(c: Column) -> Column:
    """Trim, upper-case, underscores and dots to hyphens; NULL for placeholder tokens."""
    v = F.translate(F.upper(c), "_.", "--")
    return F.when(~is_token(c, TOKENS_WITH_NA), v)


def clean_resource_id(c: Column, kinds=vocab.RESOURCE_KINDS) -> Column:
    """Well-formed RES-<kind>-<word chars> IDs pass; anything else is prefixed INVALID-."""
    return resource_of(normalise_resource_id(c), kinds)


def resource_of(n: Column, kinds=vocab.RESOURCE_KINDS) -> Column:
    """A normalised resource ID, marked if it is not well formed."""
    pattern = r"(?U)^RES-(" + "|".join(kinds) + r")-\w+$"
    return F.when(n.rlike(pattern), n).otherwise(F.concat(F.lit("INVALID-"), n))


def resource_id_valid(clean: Column) -> Column:
    """False exactly when the cleaned ID starts with INVALID; a missing ID counts as valid."""
    return ~F.coalesce(clean.startswith("INVALID"), F.lit(False))


@takes_trimmed
def clean_incident_id(c: Column) -> Column:
    """INCIDENT/INCI with optional separator, or INC, followed by digits become INC-<digits>."""
    v = F.upper(c)
    v = F.regexp_replace(v, r"(?U)^(INCIDENT|INCI)[-_]?(\d+)$", "INC-$2")
    v = F.regexp_replace(v, r"(?U)^INC(\d+)$", "INC-$1")
    return F.when(~is_token(c, TOKENS_WITH_NA), v)


@takes_trimmed
def clean_price_version(c: Column) -> Column:
    """Integer versions become V<n>, year and quarter yyyy-Qn; missing is UNKNOWN."""
    v = F.upper(c)
    v = F.regexp_replace(v, r"(?U)^V?(\d+)(\.0)?$", "V$1")
    v = F.regexp_replace(v, r"(?U)^(\d{4})-?(Q\d)$", "$1-$2")
    return F.when(is_token(c, TOKENS_BASIC), F.lit(vocab.UNKNOWN)).otherwise(v)
