"""Event-time cleaners: mixed-format parsing to UTC, clock-skew correction and their flags.

Parsing is a grammar, not a guesser. After trimming, three textual defects are repaired:
an hour of 24-47 after a space is the same day's hour minus 24 (48 and above fail, and
so does any hour of 24 or more after ``T``); ``yyyy/MM/dd`` becomes ``yyyy-MM-dd``; a
leading ``dd-MM-yyyy`` is read day-first. The accepted shapes are then a full date
``yyyy-M-d`` or ``M/d/yyyy`` (day-first when the first field exceeds 12), optionally
followed by a space or ``T``, ``H:mm``, optional ``:ss``, an optional fraction that is
dropped, and an optional zone ``Z``, ``UTC``, ``GMT`` or a numeric offset. Zoneless times
are UTC. Everything else, zone names such as IST included, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidybill.functions import vocab
from tidybill.functions.text import strip_ws

# A date, and a time with or without a zone, after the repairs.
_SHAPE = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
          r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?(?:\.[0-9]+)? ?(?:Z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
_SLASHES = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})"

# Valid range of Spark timestamps, in microseconds since the epoch (0001-01-01 .. 9999-12-31).
MIN_MICROS = -62135596800000000
MAX_MICROS = 253402300799999999


def _character(text: Column, place: int, length: int = 1) -> Column:
    return F.substr(text, F.lit(place), F.lit(length))


def repaired_time(c: Column) -> Column:
    """Event time text with the year first, hyphens in the date, and hours of 24 to 47 after a space brought below 24.

    A look at single characters tells most times that need no repair, which is cheaper than a pattern.
    """
    t = strip_ws(c)
    slashed = F.regexp_replace(t, r"([0-9]{4})/([0-9]{2})/([0-9]{2})", "$1-$2-$3")
    day_first = F.when(_character(t, 1, 2) > "12", F.regexp_replace(slashed, _SLASHES, "$3-$2-$1"))
    t = F.when(t.contains("/"), F.coalesce(day_first, F.regexp_replace(slashed, _SLASHES, "$3-$1-$2"))) \
        .when(_character(t, 3) == "-", F.regexp_replace(t, r"^([0-9]{2})-([0-9]{2})-([0-9]{4})", "$3-$2-$1")).otherwise(t)
    hour = _character(t, 12, 2)
    early = F.concat(_character(t, 1, 11), F.lpad((hour.try_cast("int") - 24).cast("string"), 2, "0"), F.substr(t, F.lit(14)))
    return F.when((_character(t, 11) == " ") & hour.between("24", "47"), early).otherwise(t)


def utc_time(t: Column) -> Column:
    """UTC timestamp from ``repaired_time``, without fractions of a second; NULL for other shapes and impossible times."""
    zone = F.when(F.substr(t, F.lit(17)).rlike("[ZCT+-]"), "").otherwise("Z")
    length, seconds = F.length(t), _character(t, 17) == ":"
    whole = (F.when((length == 19) & seconds, F.concat(t, F.lit("Z"))).when(length == 16, F.concat(t, F.lit(":00Z")))
             .when(length == 10, F.concat(t, F.lit(" 00:00:00Z"))).when(seconds, F.concat(t, zone))
             .otherwise(F.concat(_character(t, 1, 16), F.lit(":00"), F.substr(t, F.lit(17)), zone)))
    at = F.when(t.rlike(_SHAPE), whole).try_cast("timestamp")
    micros = F.unix_micros(at)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))


def parse_event_time(c: Column) -> Column:
    """Mixed-format event time to a UTC timestamp with whole seconds; NULL when not parseable.

    A single expression, convenient on small inputs. Table jobs use ``with_event_time``, which repairs the text only once.
    """
    return utc_time(repaired_time(c))


def with_event_time(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``, the parsed UTC time of column ``raw``, in two projections.

    The second projection refers to the repaired text many times, so Catalyst keeps the projections apart and
    repairs it once per row.
    """
    text = f"_{out}_text"
    return df.withColumn(text, repaired_time(F.col(raw))).withColumn(out, utc_time(F.col(text))).drop(text)


def ts_parse_failed(raw: Column, parsed: Column) -> Column:
    """Raw time present (after reader markers) but not parseable."""
    return raw.isNotNull() & parsed.isNull()


def correct_skew(ts: Column, skew_seconds: Column) -> Column:
    """Subtract the skew, truncated toward zero, from the time.

    A missing skew, or a result outside the timestamp range, leaves the time unchanged.
    """
    secs = skew_seconds.try_cast("bigint")
    micros = F.try_subtract(F.unix_micros(ts), F.try_multiply(secs, F.lit(1_000_000)))
    shifted = F.when(micros.between(MIN_MICROS, MAX_MICROS), F.timestamp_micros(micros))
    return F.coalesce(shifted, ts)


def large_skew(skew_seconds: Column, threshold: float = vocab.LARGE_SKEW_SECONDS) -> Column:
    """Absolute untruncated skew strictly above the threshold; NULL skew is never selected."""
    return F.coalesce(F.abs(skew_seconds) > threshold, F.lit(False))


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, in any session time zone."""
    micros, day = F.unix_micros(at), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
