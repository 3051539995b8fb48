"""Typing of landed text: amounts, dates and event instants.

All functions return Column expressions built from Spark built-ins, so they
stay inside whole-stage code generation and never depend on the session time
zone or the session's ANSI flag: invalid text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional exponent and
# surrounding white space.  Spark's own cast also takes "NaN", "Infinity" and
# suffixes such as "12.5d"; those are not amounts.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An ISO calendar date, exactly yyyy-MM-dd.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"

# An ISO date-time: date, 'T' or space, hh:mm:ss, up to six fractional digits
# and an optional offset ('Z' or +hh:mm / -hh:mm).
DATETIME_TEXT = (r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
                 r"(\.\d{1,6})?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c) -> Column:
    """Text to double when it is a decimal number, else NULL."""
    c = _col(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(DECIMAL_TEXT), stripped.try_cast("double"))


def parse_date(c) -> Column:
    """Text to date when it is a valid yyyy-MM-dd calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_instant(c, tz: str) -> Column:
    """ISO date-time text to an instant.

    Text with 'Z' or an offset is that instant; offset-free text is the wall
    clock in ``tz``.  Anything else (including impossible dates) is NULL.
    One regular expression validates the text; the fields then sit at fixed
    positions and are cut out with substrings.
    """
    c = _col(c)
    n = F.length(c)
    offset_len = (F.when(c.endswith("Z"), F.lit(1))
                  .when(F.substring(c, -6, 1).isin("+", "-"), F.lit(6))
                  .otherwise(F.lit(0)))
    offset = F.substring(c, n - offset_len + 1, 6)
    fraction = F.substring(c, F.lit(20), n - offset_len - 19)
    seconds = F.concat(F.substring(c, 18, 2), fraction).cast("decimal(8,6)")
    zone = (F.when(offset_len == 0, F.lit(tz))
            .when(offset_len == 1, F.lit("UTC"))
            .otherwise(offset))
    stamp = F.try_make_timestamp(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"),
        F.substring(c, 9, 2).cast("int"), F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"), seconds, zone)
    return F.when(c.rlike(DATETIME_TEXT), stamp)


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_datetime(ts, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, as TIMESTAMP_NTZ.

    Goes through epoch microseconds so the session time zone plays no part.
    """
    ts = _col(ts)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(ts, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return local_datetime(ts, tz).cast("date")


def local_hour(ts, tz: str) -> Column:
    """Hour of day (0-23) of an instant in ``tz``."""
    return F.hour(local_datetime(ts, tz))


def instant_of_local(ntz, tz: str) -> Column:
    """The instant at which the wall clock in ``tz`` shows ``ntz``."""
    ntz = _col(ntz)
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    micros = F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), utc_wall)
    return F.timestamp_micros(micros)


def local_time_text(ts, tz: str) -> Column:
    """Instant as offset-free local text with microseconds."""
    return F.date_format(local_datetime(ts, tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def is_blank(c) -> Column:
    """True for text that holds nothing but JSON white space."""
    return _col(c).rlike(r"^[ \t\r\n]*$")
