"""Heuristic masking of personal data in free text, and match counting for privacy audits.

The rules are pattern heuristics, not anonymisation: ISO dates look like phone numbers,
a leading ``+`` after a space survives, and names after a capitalised keyword are missed.
Word characters and boundaries are Unicode-aware, so accented letters count as letters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidybill.functions import vocab

# Rule 1: e-mail addresses.
EMAIL_PATTERN = r"(?U)\b[\w.+-]+@[\w-]+\.[a-zA-Z]{2,}\b"
EMAIL_MASK = "***@***.***"
# Rule 2: phone-like runs of digits, whitespace and hyphens that start and end on a digit.
PHONE_PATTERN = r"(?U)\b(\+?\d[\d\s\x1c-\x1f\-]{8,14}\d)\b"
PHONE_MASK = "***-***-****"
# Rule 3: two Title-case words after a lower-case keyword.
NAME_PATTERN = r"(?U)\b(by|contact|from|for)[\s\x1c-\x1f]+([A-Z][a-z]+[\s\x1c-\x1f][A-Z][a-z]+)"
NAME_MASK = "$1 [MASKED]"

# Residual personal data after masking: an at sign or ten consecutive digits.
RESIDUAL_PATTERN = r"(?U)@|\d{10}"

# Stricter rules for texts that leave the company, applied in order: addresses in any script, numbers of ten
# digits or more, and two capitalised words after a keyword in any case.
SHARING_RULES = (
    (r"[\p{L}\p{Nd}_.+-]++@[\p{L}\p{Nd}_-]++(?:\.[\p{L}\p{Nd}_-]++)++", "[email]"),
    (r"\+?[0-9](?:[ -]?[0-9]){9,}+", "[number]"),
    (r"(?U)\b((?i:by|contact|from|for))[\s\x1c-\x1f]+\p{Lu}[\p{L}-]+[\s\x1c-\x1f]+\p{Lu}[\p{L}-]+", "$1 [name]"),
)


def mask_emails(c: Column) -> Column:
    # Most texts have no address, and the pattern is slow on long words.
    return F.when(~c.contains("@"), c).otherwise(F.regexp_replace(c, EMAIL_PATTERN, EMAIL_MASK))


def mask_phones(c: Column) -> Column:
    return F.regexp_replace(c, PHONE_PATTERN, PHONE_MASK)


def mask_names(c: Column) -> Column:
    return F.regexp_replace(c, NAME_PATTERN, NAME_MASK)


def mask_pii(c: Column) -> Column:
    """Apply the three masking rules in order over the whole text; NULL stays NULL, no trimming."""
    return mask_names(mask_phones(mask_emails(c)))


def strip_mask_tokens(masked: Column) -> Column:
    """Delete the mask tokens so that a residual check does not see the masks themselves."""
    return F.replace(F.replace(masked, F.lit(EMAIL_MASK), F.lit("")), F.lit(PHONE_MASK), F.lit(""))


def has_residual_pii(masked: Column) -> Column:
    """True when masked text, mask tokens deleted, still holds an at sign or ten consecutive digits."""
    return F.coalesce(strip_mask_tokens(masked).rlike(RESIDUAL_PATTERN), F.lit(False))


def pii_match_counts(text: Column) -> dict[str, Column]:
    """Match counts of each rule, each counted on the text left by the rules before it."""
    after_emails = mask_emails(text)
    after_phones = mask_phones(after_emails)
    return {
        "emails": F.regexp_count(text, F.lit(EMAIL_PATTERN)).cast("int"),
        "digit_runs": F.regexp_count(after_emails, F.lit(PHONE_PATTERN)).cast("int"),
        "names": F.regexp_count(after_phones, F.lit(NAME_PATTERN)).cast("int"),
    }


def mentions_watched(text: Column, surnames=vocab.WATCHED_SURNAMES) -> Column:
    """Text contains an at sign or a watched surname (case-sensitive); NULL never matches."""
    cond = text.contains("@")
    for s in surnames:
        cond = cond | text.contains(s)
    return F.coalesce(cond, F.lit(False))


def mask_by_rules(text: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The text after all (pattern, replacement) rules, in order, and the number of matches of each rule.

    Every rule works on the text that the rule before it left. A replacement may refer to groups as ``$1``.
    """
    hits = []
    for pattern, replacement in rules:
        hits.append(F.regexp_count(text, F.lit(pattern)).cast("int"))
        text = F.regexp_replace(text, pattern, replacement)
    return text, F.array(*hits)
