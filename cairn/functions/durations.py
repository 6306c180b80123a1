"""Elapsed-time text as timing crews type it, read as whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, matched against the trimmed text:
#   H:MM:SS   hours may have any number of digits and exceed 23
#   H:MM
#   D day HH:MM:SS / D days HH:MM:SS
HMS = r"^(\d+):(\d{2}):(\d{2})$"
HM = r"^(\d+):(\d{2})$"
DAY_HMS = r"^(\d+)\s+days?\s+(\d{1,2}):(\d{2}):(\d{2})$"

# Values that mean "no time recorded".
MISSING_MARKS = ("", "--")


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def duration_sql(column_sql: str) -> str:
    """SQL text of the seconds expression for the column expression ``column_sql``.

    Built as one SQL expression so that a whole table's worth of time columns costs one
    round trip to the JVM per column when the plan is built.
    """
    t = f"trim({column_sql})"
    hms, hm, dhms = _sql_literal(HMS), _sql_literal(HM), _sql_literal(DAY_HMS)

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({t}, {p}, {i}) AS BIGINT)"

    return (
        f"CASE WHEN {t} RLIKE {hms} THEN {g(hms, 1)} * 3600 + {g(hms, 2)} * 60 + {g(hms, 3)} "
        f"WHEN {t} RLIKE {hm} THEN {g(hm, 1)} * 3600 + {g(hm, 2)} * 60 "
        f"WHEN {t} RLIKE {dhms} THEN {g(dhms, 1)} * 86400 + {g(dhms, 2)} * 3600 + {g(dhms, 3)} * 60 + {g(dhms, 4)} "
        f"ELSE CAST(NULL AS BIGINT) END"
    )


def duration_seconds(col: Column | str) -> Column:
    """Seconds as bigint, or NULL for missing or unreadable text.

    ``col`` is a column name (fast path: one SQL expression) or a Column.
    """
    if isinstance(col, str):
        return F.expr(duration_sql(f"`{col}`"))
    t = F.trim(col)

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(t, p, i).cast("bigint")

    return (
        F.when(t.rlike(HMS), g(HMS, 1) * 3600 + g(HMS, 2) * 60 + g(HMS, 3))
        .when(t.rlike(HM), g(HM, 1) * 3600 + g(HM, 2) * 60)
        .when(t.rlike(DAY_HMS), g(DAY_HMS, 1) * 86400 + g(DAY_HMS, 2) * 3600 + g(DAY_HMS, 3) * 60 + g(DAY_HMS, 4))
        .otherwise(F.lit(None).cast("bigint"))
    )


def is_unreadable(col: Column | str) -> Column:
    """True when text is present (not NULL, empty or a missing mark) yet does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return c.isNotNull() & ~t.isin(*MISSING_MARKS) & duration_seconds(col).isNull()


def seconds_to_interval(seconds: Column) -> Column:
    """Seconds (possibly fractional) as a day-to-second interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


# White space as Unicode defines it.
SPACE = r"[\p{IsWhite_Space}]+"
# A clock: hours, minutes and perhaps seconds. Whole days may stand before it.
CLOCK = r"^(?:([0-9]+) days? )?([0-9]+):([0-5][0-9])(?::([0-5][0-9]))?$"
# A number with a unit.
AMOUNT = r"^([0-9]+(?:\.[0-9]+)?) (day|hour|minute|second)s?$"
UNIT_SECONDS = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}


def tidy_text(text: Column) -> Column:
    """Typed text in lower case, without white space at its ends and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(text, SPACE, " ")))


def any_duration_seconds(text: Column) -> Column:
    """Seconds (double) of a tidy text: a clock, a number with a unit, or days and a clock; NULL for anything else.

    Looser than :func:`duration_seconds`, which reads what result tables accept.
    """

    def part(group: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, CLOCK, group), F.lit("")).cast("double"), F.lit(0.0))

    unit = F.regexp_extract(text, AMOUNT, 2)
    factor = F.lit(None).cast("double")
    for name, seconds in UNIT_SECONDS.items():
        factor = F.when(unit == name, F.lit(float(seconds))).otherwise(factor)
    amount = F.nullif(F.regexp_extract(text, AMOUNT, 1), F.lit("")).cast("double")
    return F.when(text.rlike(CLOCK), part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)).otherwise(amount * factor)
