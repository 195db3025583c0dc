"""Time expressions on naive (``TIMESTAMP_NTZ``) timestamps.

All arithmetic stays on naive values, so results do not depend on the session
time zone.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instant as the task service writes it: seconds always present,
# an optional fraction, a trailing Z.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_utc_seconds(col: Column | str) -> Column:
    """Parse an ISO-8601 UTC string to a naive timestamp truncated to the second.

    Null, malformed or impossible values (month 13, hour 25) give null.  Only the
    ``yyyy-MM-ddTHH:mm:ss`` head is cast, which truncates the fraction exactly.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_UTC), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def shift_minutes(col: Column | str, minutes: int) -> Column:
    """Add a whole number of minutes to a naive timestamp."""
    return _c(col) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


# Zones of the IANA database that the JVM knows under another name.
OTHER_NAMES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


def known_zone(name: Column | str) -> Column:
    """A time zone the IANA database has, by its exact name; null for any other name."""
    names = sorted(zoneinfo.available_timezones() - {"localtime"} - set(OTHER_NAMES))
    c = _c(name)
    renamed = F.create_map(*[F.lit(x) for pair in OTHER_NAMES.items() for x in pair])[c]
    return F.when(c.isin(names), c).otherwise(renamed)


def local_time(utc: Column | str, zone: Column, else_minutes: int) -> Column:
    """A naive UTC time on the clock of ``zone`` (``known_zone``) at that instant, daylight saving
    included; a null zone is ``else_minutes`` ahead of UTC."""
    in_zone = F.convert_timezone(F.lit("UTC"), zone, _c(utc))
    return F.when(zone.isNull(), shift_minutes(utc, else_minutes)).otherwise(in_zone)


def truncate_to_second(col: Column | str) -> Column:
    """Drop the fraction of a second from a naive timestamp, staying naive."""
    c = _c(col)
    sec = F.extract(F.lit("SECOND"), c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec - F.floor(sec))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative if ``start`` is later)."""
    s, e = _c(start), _c(end)
    diff = F.timestamp_diff("SECOND", s, e)
    # timestamp_diff truncates toward zero; step down when that overshoots ``end``.
    back = s + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), diff.cast("decimal(18,6)"))
    return F.when(back > e, diff - 1).otherwise(diff).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (negative if later)."""
    return F.floor(whole_seconds_between(start, end) / F.lit(86400)).cast("bigint")


def naive(ts: str) -> Column:
    """A literal naive timestamp, e.g. ``naive('2024-06-01 00:00:00')``."""
    return F.lit(ts).cast("timestamp_ntz")


def fetch_format(col: Column | str) -> Column:
    """Format a timestamp as the task service's ``since`` parameter: ``yyyy-MM-ddTHH:mm:ss``."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss")
