"""Aid stations: trimmed names, a case-free key, start/finish flags and an order check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import trimmed
from cairn.sources.tables import Loaded


def distinct_stations(stations: DataFrame) -> DataFrame:
    """Stations once each (copies of a row collapse), with trimmed names."""
    return stations.dropDuplicates(["course_id", "seq"]).withColumn("station_name", trimmed("station_name"))


def load_aid_stations(stations: DataFrame) -> Loaded:
    """Clean stations of every course whose mileage rises strictly with ``seq``.

    A course fails when ``seq`` repeats with differing rows or when miles do not rise
    strictly along ``seq``; all its stations then go to quarantine.
    """
    rows = stations.dropDuplicates()
    course = Window.partitionBy("course_id")
    ordered = Window.partitionBy("course_id").orderBy("seq", "miles")
    checked = (
        rows.withColumn("_prev_seq", F.lag("seq").over(ordered))
        .withColumn("_prev_miles", F.lag("miles").over(ordered))
        .withColumn(
            "_bad",
            (F.col("_prev_seq") == F.col("seq")) | (F.col("_prev_miles") >= F.col("miles")),
        )
        .withColumn("_course_bad", F.max(F.coalesce("_bad", F.lit(False))).over(course))
        .withColumn("_max_seq", F.max("seq").over(course))
    )
    clean = checked.where(~F.col("_course_bad")).select(
        "course_id",
        "seq",
        trimmed("station_name").alias("station_name"),
        F.lower(trimmed("station_name")).alias("name_key"),
        "miles",
        "x",
        "y",
        (F.col("seq") == 0).alias("is_start"),
        (F.col("seq") == F.col("_max_seq")).alias("is_finish"),
    )
    quarantine = checked.where(F.col("_course_bad")).select(
        "course_id", "seq", "station_name", "miles", "x", "y", F.lit("mileage_not_rising").alias("reason")
    )
    return Loaded(clean, quarantine)
