"""Instants: typed start times, zones, epoch seconds and elapsed-time arithmetic.

All arithmetic on instants goes through microseconds since the epoch, so adding
36 hours always means 36 elapsed hours, whatever the daylight-saving calendar says,
and results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# North American zone abbreviations and the fixed UTC offsets (hours) they stand for.
ZONE_ABBREVIATIONS = {
    "EST": -5, "EDT": -4,
    "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6,
    "PST": -8, "PDT": -7,
}

_DATE_TIME = r"(\d{4})-(\d{2})-(\d{2})"
ABBR_FORM = rf"^{_DATE_TIME} (\d{{2}}):(\d{{2}}):(\d{{2}}) ({'|'.join(ZONE_ABBREVIATIONS)})$"
OFFSET_FORM = rf"^{_DATE_TIME} (\d{{2}}):(\d{{2}}):(\d{{2}})([+-])(\d{{2}})$"
UTC_FORM = rf"^{_DATE_TIME}T(\d{{2}}):(\d{{2}}):(\d{{2}})Z$"
SLASH_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _g(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _offset_zone(hours: Column) -> Column:
    """A fixed-offset zone id such as ``-05:00`` from signed whole hours."""
    sign = F.when(hours < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.lpad(F.abs(hours).cast("string"), 2, "0"), F.lit(":00"))


def _abbr_offset(abbr: Column) -> Column:
    expr = None
    for name, hours in ZONE_ABBREVIATIONS.items():
        expr = (F.when(abbr == name, F.lit(hours)) if expr is None else expr.when(abbr == name, F.lit(hours)))
    return expr


def _fields(text: Column, pattern: str, order: tuple[int, int, int, int, int, int | None]) -> list[Column]:
    y, mo, d, h, mi, s = order
    sec = _g(text, pattern, s) if s else F.lit(0)
    return [_g(text, pattern, y), _g(text, pattern, mo), _g(text, pattern, d), _g(text, pattern, h),
            _g(text, pattern, mi), sec.cast("decimal(8,6)")]


def parse_start_instant(text: Column | str, zone_name: Column | str) -> Column:
    """Read a typed start time as an instant (TIMESTAMP), or NULL when it fits no layout.

    Layouts: ``yyyy-MM-dd HH:mm:ss ABBR`` with a zone abbreviation of fixed offset,
    ``yyyy-MM-dd HH:mm:ss+hh`` / ``-hh``, ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, and
    ``M/d/yyyy HH:mm`` (month first) as local time in ``zone_name``.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    zone = F.col(zone_name) if isinstance(zone_name, str) else zone_name
    iso = (1, 2, 3, 4, 5, 6)
    abbr_zone = _offset_zone(_abbr_offset(F.regexp_extract(t, ABBR_FORM, 7)))
    signed = F.when(F.regexp_extract(t, OFFSET_FORM, 7) == "-", -1).otherwise(1) * _g(t, OFFSET_FORM, 8)
    return (
        F.when(t.rlike(ABBR_FORM), F.try_make_timestamp(*_fields(t, ABBR_FORM, iso), abbr_zone))
        .when(t.rlike(OFFSET_FORM), F.try_make_timestamp(*_fields(t, OFFSET_FORM, iso), _offset_zone(signed)))
        .when(t.rlike(UTC_FORM), F.try_make_timestamp(*_fields(t, UTC_FORM, iso), F.lit("UTC")))
        .when(t.rlike(SLASH_FORM), F.try_make_timestamp(*_fields(t, SLASH_FORM, (3, 1, 2, 4, 5, None)), zone))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def local_wall_clock(instant: Column, zone_name: Column | str) -> Column:
    """The instant as wall-clock time (TIMESTAMP_NTZ) in ``zone_name``."""
    zone = F.col(zone_name) if isinstance(zone_name, str) else zone_name
    return F.convert_timezone(F.current_timezone(), zone, instant)


def utc_wall_clock(instant: Column) -> Column:
    """The instant as UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant)


def epoch_seconds(instant: Column) -> Column:
    """Seconds since 1970-01-01 UTC, with microseconds, as double."""
    return F.unix_micros(instant) / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` (instants), with microseconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def plus_seconds(instant: Column, seconds: Column) -> Column:
    """The instant ``seconds`` of elapsed time later, rounded to the microsecond."""
    return F.timestamp_micros(F.unix_micros(instant) + F.round(seconds * F.lit(1_000_000.0)).cast("bigint"))


# Fix times before this instant come from receivers whose clock was reset.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def clock_reset_bound() -> Column:
    return F.make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
