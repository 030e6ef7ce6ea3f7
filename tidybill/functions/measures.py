"""Measure cleaners: usage seconds, cost, exchange rate, INR conversion and the idle flag."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidybill.functions import vocab
from tidybill.functions.text import (
    PLAIN_DECIMAL,
    PLAIN_NUMBER,
    TOKENS_BASIC,
    TOKENS_WITH_NA,
    WS_CHARS,
    is_missing,
    is_token,
    lookup,
    strip_ws,
    takes_trimmed,
    without,
)

MONEY = "decimal(18,2)"
# Characters deleted from cost text: currency symbols, ASCII letters and whitespace.
COST_NOISE = "₹$€£¥" + string.ascii_letters + WS_CHARS
RATE = "decimal(12,4)"


def unit_factor(unit: Column, units: dict[str, int] | None = None) -> Column:
    """Seconds per unit of the trimmed, lower-cased unit text; unknown or missing units count as 1."""
    return F.coalesce(lookup(units or vocab.UNIT_SECONDS, F.lower(strip_ws(unit))), F.lit(1))


def usage_seconds(usage: Column, unit: Column, units: dict[str, int] | None = None) -> Column:
    """Usage quantity (commas dropped, plain numbers only) times the unit factor, truncated toward zero."""
    return seconds_of(usage_text(usage), unit_factor(unit, units))


def usage_text(usage: Column) -> Column:
    """Usage quantity without commas, trimmed."""
    return strip_ws(without(usage, ","))


def seconds_of(text: Column, factor: Column) -> Column:
    """Whole seconds from ``usage_text`` and the factor of its unit."""
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return (value * factor).try_cast("bigint")


def cost_digits(c: Column) -> Column:
    """Cost text without symbols, ASCII letters and whitespace."""
    return F.translate(c, COST_NOISE, "")


def has_lone_comma(c: Column) -> Column:
    """True when a cost is present and holds commas but no dot; never null."""
    s = cost_digits(c)
    return ~is_missing(c, TOKENS_BASIC) & F.coalesce(s.contains(",") & ~s.contains("."), F.lit(False))


def clean_cost(c: Column, lone_comma: str = "decimal", digits: Column | None = None) -> Column:
    """Cost text with symbols and mixed separators to an exact amount rounded half up to 2 places.

    Symbols, ASCII letters and whitespace are deleted. With both separators present the
    first one is the grouping mark. Commas without a dot are read as ``lone_comma`` says:
    ``decimal`` (1,200 is 1.20) or ``thousands`` (1,200 is 1200.00). ``digits`` names a column that holds ``cost_digits``.
    """
    if lone_comma not in ("decimal", "thousands"):
        raise ValueError(f"lone_comma must be 'decimal' or 'thousands', not {lone_comma!r}")
    s = cost_digits(c) if digits is None else digits
    comma = F.instr(s, ",")
    dot = F.instr(s, ".")
    unified = (
        F.when((comma > 0) & (dot > 0),
               F.when(comma < dot, F.translate(s, ",", ""))
               .otherwise(F.translate(F.translate(s, ".", ""), ",", ".")))
        .when(comma > 0, F.translate(s, ",", "." if lone_comma == "decimal" else ""))
        .otherwise(s)
    )
    amount = F.when(unified.rlike(PLAIN_DECIMAL), unified.try_cast(MONEY))
    return F.when(~is_missing(c, TOKENS_BASIC), amount)


@takes_trimmed
def clean_fx_rate(c: Column) -> Column:
    """Exchange rate as a plain number rounded half up to 4 places; no range check."""
    rate = F.when(c.rlike(PLAIN_NUMBER), c.try_cast(RATE))
    return F.when(~is_token(c, TOKENS_WITH_NA), rate)


def cost_to_inr(cost: Column, currency: Column, fx: Column,
                converted=vocab.CONVERTED_CURRENCIES) -> Column:
    """Convert a clean cost to INR with the row's own rate.

    INR and unconverted currencies keep the amount; a zero rate keeps it too; a missing
    rate for a converted currency gives NULL.
    """
    product = F.round(cost * fx, 2).try_cast(MONEY)
    converted_value = F.when(fx.isNull(), F.lit(None).cast(MONEY)).when(fx == 0, cost).otherwise(product)
    return (F.when(cost.isNull(), F.lit(None).cast(MONEY))
            .when(currency == "INR", cost)
            .when(currency.isin(*converted), converted_value)
            .otherwise(cost))


def is_idle(usage_secs: Column, threshold: int = vocab.IDLE_THRESHOLD_SECONDS) -> Column:
    """True when usage is present and below the threshold, negatives included."""
    return F.coalesce(usage_secs < threshold, F.lit(False))
