"""Race editions: typed start times read as instants and as local wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.instants import local_wall_clock, parse_start_instant, utc_wall_clock
from cairn.sources.tables import Loaded


def normalize_edition_starts(editions: DataFrame) -> Loaded:
    """One row per edition with ``start_utc``, ``start_local`` and ``utc_offset_min``.

    Editions whose start text fits no known layout keep NULLs in all three and are
    also returned in the quarantine frame.
    """
    start = parse_start_instant("start_text", "tz_name")
    parsed = editions.withColumn("start_utc", start).withColumn(
        "start_local", local_wall_clock(F.col("start_utc"), "tz_name")
    ).withColumn(
        "utc_offset_min",
        F.timestamp_diff("MINUTE", utc_wall_clock(F.col("start_utc")), F.col("start_local")).cast("int"),
    )
    clean = parsed.select(
        "edition_id", "course_id", "year", "start_utc", "start_local", "utc_offset_min",
        "tz_name", "cutoff_hours",
    )
    quarantine = parsed.where(F.col("start_utc").isNull()).select(
        "edition_id", "course_id", "year", "start_text", "tz_name", F.lit("unparsable_start").alias("reason")
    )
    return Loaded(clean, quarantine)
