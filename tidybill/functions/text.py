"""Shared text building blocks: reader markers, trimming, placeholder tokens, plain numbers.

Every helper returns a Spark ``Column`` built from native expressions, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the raw export reader turns into nulls, compared exactly and untrimmed
# (the default missing-value markers of common spreadsheet and CSV readers).
READER_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Placeholder token sets that each cleaner treats as missing after trimming (case-sensitive).
TOKENS_EMPTY = ("",)
TOKENS_BASIC = ("", "N/A", "na")
TOKENS_WITH_NA = ("", "N/A", "na", "NA")
TOKENS_WITH_NONE = ("", "N/A", "na", "NA", "none", "None", "NONE")
TOKENS_WITH_UNKNOWN = ("", "N/A", "na", "unknown", "UNKNOWN")

# Unicode whitespace as the cleaners understand it: Java's Unicode \s plus the four
# ASCII information separators, which is what a Unicode-aware strip() removes.
WS_CLASS = r"[\s\x1c-\x1f]"
# The same characters as a plain set, for character-set trimming and translation.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal without exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def reader_nulls(c: Column) -> Column:
    """Null out cells equal to a reader marker; every other value is kept byte for byte."""
    return F.when(~c.isin(*READER_MARKERS), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and separators included).

    A character-set trim, not a regular expression: it runs in every cleaner.
    """
    return F.btrim(c, F.lit(WS_CHARS))


def is_missing(c: Column, tokens: Iterable[str]) -> Column:
    """True when the cell is null or its trimmed value is one of ``tokens``; never null."""
    return c.isNull() | F.coalesce(strip_ws(c).isin(*tokens), F.lit(False))


def takes_trimmed(cleaner: Callable[..., Column]) -> Callable[..., Column]:
    """Makes a cleaner of trimmed text take any text. Its ``trimmed`` form serves columns that are trimmed already.

    Cleaners name their input many times, and an expression may run each time it is named; a column is read.
    """
    @wraps(cleaner)
    def trims(c: Column, *args, **kwargs) -> Column:
        return cleaner(strip_ws(c), *args, **kwargs)
    trims.trimmed = cleaner
    return trims


def without(c: Column, marks: str) -> Column:
    """Text without the characters in ``marks``; quicker than a translation where few texts have one."""
    for mark in marks:
        c = F.replace(c, F.lit(mark), F.lit(""))
    return c


def is_token(c: Column, tokens: Iterable[str]) -> Column:
    """``is_missing`` for text that is trimmed already."""
    return c.isNull() | c.isin(*tokens)


@takes_trimmed
def plain_number(c: Column) -> Column:
    """Trim and read a plain decimal number as double; anything else (inf, nan, 1_000, 1e400) is NULL."""
    number = c.try_cast("double")
    return F.when(c.rlike(PLAIN_NUMBER) & (F.abs(number) < F.lit(float("inf"))), number)


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Exact lookup in a small literal vocabulary; a miss or a null key gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)


def first_contains(value: Column, rules: Iterable[tuple[Iterable[str], str]], default: Column) -> Column:
    """Ordered substring classifier: the first rule with a matching needle wins."""
    out = default
    for needles, label in reversed(list(rules)):
        cond = F.lit(False)
        for n in needles:
            cond = cond | value.contains(n)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out
