"""Date and time helpers. Timestamps are instants; calendar parts assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breachlake.functions.text import strip_space

# Accepted shape: YYYY-MM-DD, optionally T or space and HH:MM[:SS[.fraction]],
# optionally Z or +HH:MM / -HH:MM. Groups: date, hour:minute, seconds, fraction, zone.
DATE_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

#: Zones that follow a date or a minute directly. Spark's cast wants seconds before a zone.
ZONE_AFTER_DATE = r"^([0-9-]{10})(Z|[+-][0-9]{2}:[0-9]{2})$"
ZONE_AFTER_MINUTE = r"^([0-9-]{10}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})$"
#: How long texts with such zones are; all others need no rewriting.
ZONED_LENGTHS = (11, 16, 17, 22)

MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(col: Column) -> Column:
    """Parse ISO-like text into a timestamp; anything else, empty text included, is NULL.

    The text is trimmed and must match ``DATE_SHAPE`` (one regular-expression test); Spark's
    cast then reads it, honouring ``Z`` and ``+HH:MM`` offsets and rejecting impossible values
    such as February 30 or hour 24. Zoneless text is read in the session time zone, which the
    library pins to UTC (see ``breachlake.session.use_utc``).
    """
    s = strip_space(col)
    full = F.regexp_replace(F.regexp_replace(s, ZONE_AFTER_DATE, "$1T00:00:00$2"), ZONE_AFTER_MINUTE, "$1:00$2")
    full = F.when(F.length(s).isin(*ZONED_LENGTHS), full).otherwise(s)
    return F.when(s.rlike(DATE_SHAPE), full.try_cast("timestamp"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: 23:00 to 01:00 next day is 0, -1 h is -1."""
    diff = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month and quarter of a timestamp (session time zone, UTC in this library)."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
    }


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")
