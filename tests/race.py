"""A small made-up race: one straight course of ten miles, three editions, their results and tracker messages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

METRES = 1609.0
STATIONS = [(0, " Start", 0.0), (1, "Creek ", 3.0), (2, "Saddle", 6.0), (3, "Finish", 10.0)]
STARTS = {11: datetime(2023, 6, 3, 11), 12: datetime(2024, 6, 1, 11), 13: datetime(2025, 6, 7, 11)}
TIMES = ", ".join(f"cp{k:02d} string" for k in range(1, 16)) + ", finish string"
SCHEMAS = {
    "courses": "course_id long, area_id long, course_name string, official_miles double, srid int",
    "route_features": "feature_id long, course_id long, feature_no int, geom_wkt string",
    "dem_grids": "area_id long, origin_x double, origin_y double, pixel_size double, width int, height int, srid int, nodata double",
    "dem_cells": "area_id long, px int, py int, z float",
    "aid_stations": "course_id long, seq int, station_name string, miles double, x double, y double",
    "race_editions": "edition_id long, course_id long, year int, start_text string, tz_name string, cutoff_hours double",
    "race_results": f"edition_id long, bib int, first_name string, last_name string, sex string, age int, city string, state string, country string, {TIMES}",
    "tracker_pings": "ping_id long, edition_id long, bib int, device_id string, fix_time timestamp, received_at timestamp,"
    " x double, y double, accuracy_m float, battery_pct int",
}


def clock(seconds: int | None) -> str | None:
    return None if seconds is None else f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def result(edition: int, bib: int | None, *times: int | None) -> tuple:
    """A result row; the last time is the finish, those before it belong to the stations in order."""
    marks = [clock(t) for t in times]
    person = (f"Ann{bib}", "Example", "F", 40, None, None, None)
    return (edition, bib, *person, *marks[:-1], *[None] * (16 - len(marks)), marks[-1])


def even(edition: int, bib: int, finish: int) -> tuple:
    """A runner of constant pace."""
    return result(edition, bib, finish * 3 // 10, finish * 6 // 10, finish)


def ping(number: int, edition: int, bib: int | None, seconds: float, mile: float, late: int = 5, **other: object) -> tuple:
    """A message about a runner at a mile of the course so many seconds after the start."""
    fix = STARTS[edition].replace(tzinfo=timezone.utc) + timedelta(seconds=seconds)
    row = {"fix": fix, "x": mile * METRES, "y": 53.0, **other}
    return (number, edition, bib, f"TRK-{bib}", row["fix"], fix + timedelta(seconds=late), row["x"], row["y"], 5.0, 90)


def race_results() -> list[tuple]:
    # Finishes around the 36 hours that the goal plan is made from, and one runner who stops at Saddle.
    rows = [even(e, bib, 126000 + 600 * bib + 60 * e) for e in STARTS for bib in range(1, 9)]
    return [*rows, result(13, 20, 40000, 80000, None), result(13, 21, 40500, None, None)]


def race_pings() -> list[tuple]:
    rows = []
    for bib in range(1, 5):
        finish = 126000 + 600 * bib + 780
        rows += [ping(1000 * bib + k, 13, bib, 7200 * k, 10 * 7200 * k / finish) for k in range(1, 17)]
    rows.sort(key=lambda r: r[5])
    odd = [
        rows[9], rows[9],
        ping(9001, 13, 1, 50000, 3.5, late=20000),
        ping(9002, 13, 2, 60000, 0, x=None, y=None),
        ping(9003, 13, 3, 60000, 4.4, fix=datetime(1980, 1, 6, tzinfo=timezone.utc)),
        ping(9004, 13, None, 60000, 4.4),
        ping(9005, 13, 4, 900000, 5),
    ]
    return rows + odd


def race_tables() -> dict[str, list[tuple]]:
    line = ", ".join(f"{k * METRES / 2} 50" for k in range(21))
    return {
        "courses": [(1, 1, "Ridge", 10.0, 26915)],
        "route_features": [(1, 1, 1, f"LINESTRING ({line})")],
        "dem_grids": [(1, -50.0, 100.0, 100.0, 170, 1, 26915, -9999.0)],
        "dem_cells": [(1, k, 0, 300.0 + k) for k in range(170)],
        "aid_stations": [(1, seq, name, miles, miles * METRES, 58.0) for seq, name, miles in STATIONS],
        "race_editions": [(e, 1, t.year, t.strftime("%Y-%m-%dT%H:%M:%SZ"), "America/Chicago", 40.0) for e, t in STARTS.items()],
        "race_results": race_results(),
        "tracker_pings": race_pings(),
    }


def write_race(spark: SparkSession, folder: str, **changed: list[tuple]) -> str:
    """Write the tables to ``folder``, with other rows for those named, and return it."""
    for name, rows in {**race_tables(), **changed}.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])
