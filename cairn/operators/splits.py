"""Checkpoint times: wide result rows to one row per runner and station, and cleaning.

The wide export holds one cumulative time per checkpoint column. ``station_times``
unpivots them in one scan (no per-column scans and unions) and matches each column to
the station of the runner's course it stands for: station ``k`` below the course's
largest ``seq`` takes column ``cpk``, the largest takes ``finish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.results import TIME_COLUMNS

RUNNER = ["edition_id", "bib"]


def station_columns(stations: DataFrame) -> DataFrame:
    """Timed stations (``seq > 0``) with the result column that holds their time."""
    course = Window.partitionBy("course_id")
    return (
        stations.where(F.col("seq") > 0)
        .withColumn("_max_seq", F.max("seq").over(course))
        .withColumn("is_finish", F.col("seq") == F.col("_max_seq"))
        .withColumn(
            "time_col",
            F.when(F.col("is_finish"), F.lit("finish_s")).otherwise(
                F.concat(F.lit("cp"), F.lpad(F.col("seq").cast("string"), 2, "0"), F.lit("_s"))
            ),
        )
        .select("course_id", "seq", "station_name", "miles", "is_finish", "time_col")
    )


def station_times(runners: DataFrame, editions: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per runner and timed station of the runner's course, the raw time or NULL.

    Columns: ``runner_id, edition_id, bib, course_id, seq, station_name, miles,
    is_finish, split_s, finish_s``. Columns of stations the course lacks are ignored.
    """
    time_cols = [f"{c}_s" for c in TIME_COLUMNS]
    wide = runners.select("runner_id", *RUNNER, F.col("finish_s").alias("_finish"), *time_cols).join(
        editions.select("edition_id", "course_id"), "edition_id"
    )
    long = wide.unpivot(
        ["runner_id", *RUNNER, "course_id", "_finish"], time_cols, "time_col", "split_s"
    )
    return long.join(station_columns(stations), ["course_id", "time_col"]).select(
        "runner_id", *RUNNER, "course_id", "seq", "station_name", "miles", "is_finish", "split_s",
        F.col("_finish").alias("finish_s"),
    )


def keep_plausible(times: DataFrame) -> DataFrame:
    """Keep a split that lies between its raw neighbours, inclusive.

    The first station's split must be strictly below the second's, the last's strictly
    above the one before; a NULL (or missing) neighbour rejects a split. Neighbours are
    read before anything is dropped.
    """
    w = Window.partitionBy(*RUNNER).orderBy("seq")
    s = F.col("split_s")
    prev, nxt = F.lag("split_s").over(w), F.lead("split_s").over(w)
    first = F.row_number().over(w) == 1
    last = F.lead("seq").over(w).isNull()
    keep = (
        F.when(s.isNull(), F.lit(False))
        .when(first & last, F.lit(False))
        .when(first, F.coalesce(s < nxt, F.lit(False)))
        .when(last, F.coalesce(s > prev, F.lit(False)))
        .otherwise(F.coalesce((prev <= s) & (s <= nxt), F.lit(False)))
    )
    return times.withColumn("_keep", keep).where("_keep").drop("_keep")


def previous_increment(df: DataFrame, keys: list[str], order: list[str], col: str, out_from: str, out_step: str) -> DataFrame:
    """Add the previous row's ``col`` (0 before the first) and the step from it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.coalesce(F.lag(col).over(w), F.lit(0).cast(df.schema[col].dataType))
    return df.withColumn(out_from, prev).withColumn(out_step, F.col(col) - F.col(out_from))
