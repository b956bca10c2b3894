"""Arithmetic, parsing and formatting for UTC timestamps stored as ``timestamp_ntz``.

Several built-in functions (``date_trunc``, ``date_format``, ``timestampdiff``) first cast their
input to the session time zone. These helpers do not, so their results are independent of that setting.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.evaluation import bind_once

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_TIME = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def instant(moment: datetime | None) -> Column:
    """Create a timestamp literal. A naive ``moment`` is interpreted as UTC."""
    if moment is not None and moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    # Casting an interval truncates it to whole seconds, so the fractional part is scaled separately.
    delta = end - start
    seconds = delta.cast("long")
    fraction = delta - seconds * interval(timedelta(seconds=1))
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    # The cast is several times cheaper but only correct in a UTC session. Spark picks the branch at planning time.
    is_utc_session = F.expr("current_timezone() IN ('UTC', 'Etc/UTC')")
    return F.when(
        is_utc_session, F.unix_micros(timestamp.cast("timestamp_ltz"))
    ).otherwise(micros_between(F.expr(_EPOCH), timestamp))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + micros * interval(MICROSECOND)


def floor_to(micros: Column, step: timedelta) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(step // MICROSECOND))


def ceil_to(micros: Column, step: timedelta) -> Column:
    """Round ``micros`` up to a multiple of ``step``."""
    return floor_to(micros + (step // MICROSECOND - 1), step)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.hour(timestamp) * interval(
        HOUR
    )


def is_within_window(timestamp: Column, end: Column, duration: timedelta) -> Column:
    """Check whether ``timestamp`` is between ``end - duration`` and ``end``, inclusive."""
    return timestamp.between(end - interval(duration), end)


def _iso_to_utc(text: Column) -> Column:
    local_ts = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6)
    utc_ts = local_ts - offset.try_cast("interval hour to minute")
    valid_utc_ts = F.when(F.year(utc_ts).between(MINYEAR, MAXYEAR), utc_ts)
    return F.when(offset.rlike(r"\A[+-](?!00:00)"), valid_utc_ts).otherwise(local_ts)


def parse_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:mm]`` into a UTC timestamp; return null for anything else.

    A plain cast would also accept a bare year or a date. Timestamps outside the years 1 to 9999 are
    rejected because Python's ``datetime`` cannot represent them.
    """
    return bind_once(text, _iso_to_utc)


def format_iso(timestamp: Column) -> Column:
    """Format as ISO-8601, always with six fractional digits, e.g. ``2025-09-19T08:05:00.000000+00:00``."""
    text = timestamp.cast("string")
    whole_seconds = F.translate(F.substring(text, 1, 19), " ", "T")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(whole_seconds, F.lit("."), fraction, F.lit("+00:00"))
