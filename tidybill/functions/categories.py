"""Category cleaners: currency, region, free tier, tags, pricing type, allocation keys, SLA."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidybill.functions import vocab
from tidybill.functions.text import (
    TOKENS_BASIC,
    TOKENS_WITH_NA,
    TOKENS_WITH_NONE,
    TOKENS_WITH_UNKNOWN,
    WS_CLASS,
    first_contains,
    is_token,
    lookup,
    takes_trimmed,
    without,
)


@takes_trimmed
def clean_currency(c: Column, rules=vocab.CURRENCY_RULES, upper: Column | None = None) -> Column:
    """Ordered substring rules to USD, INR or EUR; other text stays upper-cased; missing is UNKNOWN.

    ``upper`` names a column that holds the text in upper case.
    """
    v = F.upper(c) if upper is None else upper
    out = first_contains(v, rules, v)
    return F.when(is_token(c, TOKENS_WITH_NA), F.lit(vocab.UNKNOWN)).otherwise(out)


@takes_trimmed
def normalise_region(c: Column) -> Column:
    """Trim, upper-case and collapse whitespace runs to one space; NULL for placeholders."""
    v = F.regexp_replace(F.upper(c), r"(?U)" + WS_CLASS + "+", " ")
    return F.when(~is_token(c, TOKENS_BASIC), v)


def clean_region(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Region spellings to slugs; misses are the normalised text lower-cased."""
    return region_of(normalise_region(c), aliases)


def region_of(n: Column, aliases: dict[str, str] | None = None) -> Column:
    """The slug of a normalised region name."""
    return F.coalesce(lookup(aliases or vocab.REGION_ALIASES, n), F.lower(n))


def folded_text(c: Column) -> Column:
    """Upper case without hyphens and underscores."""
    return without(F.upper(c), "-_")


@takes_trimmed
def clean_free_tier(c: Column, folded: Column | None = None) -> Column:
    """CREDIT, FREE_TIER or NONE from a free-text marker. ``folded`` names a column that holds ``folded_text`` of it."""
    v = folded_text(c) if folded is None else folded
    out = (F.when(v.contains("CREDIT"), F.lit("CREDIT"))
           .when(v.contains("FREE") | v.contains("TIER"), F.lit("FREE_TIER"))
           .otherwise(F.lit("NONE")))
    return F.when(is_token(c, TOKENS_WITH_NONE), F.lit("NONE")).otherwise(out)


@takes_trimmed
def clean_tag_owner(c: Column) -> Column:
    """Lower-case, team-/grp-/group- prefix to team-, separator runs to one hyphen; missing UNTAGGED."""
    v = F.lower(c)
    v = F.regexp_replace(v, r"(?U)^(team|grp|group)(-|_|" + WS_CLASS + ")?", "team-")
    v = F.regexp_replace(v, r"(?U)(-|_|" + WS_CLASS + ")+", "-")
    return F.when(is_token(c, TOKENS_WITH_NA), F.lit(vocab.UNTAGGED)).otherwise(v)


@takes_trimmed
def clean_tag_env(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """PROD, DEV, STAGING or TEST by whole-value aliases; UNKNOWN otherwise; missing UNTAGGED."""
    v = F.upper(c)
    out = F.coalesce(lookup(aliases or vocab.ENV_ALIASES, v), F.lit(vocab.UNKNOWN))
    return F.when(is_token(c, TOKENS_WITH_NA), F.lit(vocab.UNTAGGED)).otherwise(out)


@takes_trimmed
def clean_pricing_type(c: Column, rules=vocab.PRICING_RULES, folded: Column | None = None) -> Column:
    """ON_DEMAND, RESERVED, SPOT or UNKNOWN by ordered substring rules. ``folded`` is as in ``clean_free_tier``."""
    v = folded_text(c) if folded is None else folded
    out = first_contains(v, rules, F.lit(vocab.UNKNOWN))
    return F.when(is_token(c, TOKENS_BASIC), F.lit(vocab.UNKNOWN)).otherwise(out)


@takes_trimmed
def department_key(c: Column) -> Column:
    """Upper case with spaces and hyphens as underscores; NULL for placeholder tokens."""
    v = F.translate(F.upper(c), " -", "__")
    return F.when(~is_token(c, TOKENS_WITH_UNKNOWN), v)


@takes_trimmed
def project_key(c: Column) -> Column:
    """Upper case with underscores and spaces as hyphens; NULL for placeholder tokens."""
    v = F.translate(F.upper(c), "_ ", "--")
    return F.when(~is_token(c, TOKENS_WITH_UNKNOWN), v)


def clean_department(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """One of five departments, else UNALLOCATED."""
    return department_of(department_key(c), aliases)


def department_of(key: Column, aliases: dict[str, str] | None = None) -> Column:
    return F.coalesce(lookup(aliases or vocab.DEPARTMENT_ALIASES, key), F.lit(vocab.UNALLOCATED))


def clean_project(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """One of three projects, else UNALLOCATED."""
    return project_of(project_key(c), aliases)


def project_of(key: Column, aliases: dict[str, str] | None = None) -> Column:
    return F.coalesce(lookup(aliases or vocab.PROJECT_ALIASES, key), F.lit(vocab.UNALLOCATED))


def allocation_valid(department: Column, project: Column) -> Column:
    """True when neither allocation key is UNALLOCATED."""
    return F.coalesce((department != vocab.UNALLOCATED) & (project != vocab.UNALLOCATED), F.lit(False))


@takes_trimmed
def clean_sla_event(c: Column) -> Column:
    """Two-valued SLA marker: YES, Y, TRUE, T or 1 after trimming and upper-casing."""
    return F.coalesce(F.upper(c).isin(*vocab.SLA_TRUE), F.lit(False))
