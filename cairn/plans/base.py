"""Shared building blocks of the jobs: each is a lazy DataFrame over the stored tables.

Every function takes ``(spark, data_dir)``; nothing is computed until a job acts, and
Catalyst prunes the columns and pushes the filters each job needs down to the scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import calibration, elevation, lines, splits
from cairn.sources import editions as editions_src
from cairn.sources import results as results_src
from cairn.sources import routes as routes_src
from cairn.sources import stations as stations_src
from cairn.session import work_dir
from cairn.sources.tables import read_table, table_path

# Folders of stored stages, by stage, session and the files that it was made from.
_STORED: dict[tuple, str] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stored_stage(*tables: str) -> Callable:
    """Store what the decorated ``(spark, data_dir)`` function returns, and read it back at every use.

    Many jobs build on the same few tables, several times each. A stage is made once for a
    session and again when ``tables``, which it is made from, have other files or files that
    were written again.
    """

    def files(spark: SparkSession, data_dir: str) -> tuple:
        # Names, sizes and times alone: the files themselves are not read.
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listed = listed.load([table_path(data_dir, name) for name in tables])
        return tuple(sorted(map(tuple, listed.select("path", "length", "modificationTime").collect())))

    def decorate(build: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(build)
        def stage(spark: SparkSession, data_dir: str) -> DataFrame:
            key = build.__module__, build.__name__, spark.sparkContext.applicationId, data_dir, files(spark, data_dir)
            if key not in _STORED:
                path = work_dir(spark)
                build(spark, data_dir).write.parquet(path)
                _STORED[key] = path
            return spark.read.parquet(_STORED[key])

        return stage

    return decorate


# ---- results and splits -------------------------------------------------------------

def editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions with ``start_utc``, ``start_local``, ``utc_offset_min``, ``tz_name`` and ``cutoff_hours``."""
    return editions_src.normalize_edition_starts(table(spark, data_dir, "race_editions")).clean


def runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean results, one row per runner (see :func:`cairn.sources.results.load_race_results`)."""
    return results_src.load_race_results(table(spark, data_dir, "race_results"), table(spark, data_dir, "race_editions")).clean


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aid stations once each, names trimmed."""
    return stations_src.distinct_stations(table(spark, data_dir, "aid_stations"))


def station_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.station_times(runners(spark, data_dir), table(spark, data_dir, "race_editions"), stations(spark, data_dir))


@stored_stage("race_results", "race_editions", "aid_stations")
def kept_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean splits with ``course_id``, ``miles`` and ``runner_id`` carried along."""
    return splits.keep_plausible(station_times(spark, data_dir))


def latest_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, the edition of the largest year (smallest edition_id on equal years)."""
    w = Window.partitionBy("course_id").orderBy(F.col("year").desc(), F.col("edition_id"))
    return editions(spark, data_dir).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# ---- routes and elevation -----------------------------------------------------------

def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes_src.load_course_routes(table(spark, data_dir, "route_features")).clean


def draped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route vertices with ``z`` (NULL without a height) and an ``off_grid`` flag."""
    return elevation.drape(
        vertices(spark, data_dir),
        table(spark, data_dir, "courses"),
        table(spark, data_dir, "dem_grids"),
        table(spark, data_dir, "dem_cells"),
    )


@stored_stage("route_features", "courses", "dem_grids", "dem_cells")
def course_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course as one 3D line: draped vertices with a height, in (part, seq) order,
    with ``vidx``, ``d`` (2D distance along) and ``total``."""
    v = draped(spark, data_dir).where(F.col("z").isNotNull()).select("course_id", "part", "seq", "x", "y", "z")
    return lines.along(v, ["course_id"], ["part", "seq"])


@stored_stage("route_features", "courses", "dem_grids", "dem_cells", "aid_stations")
def located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.locate_stations(course_line(spark, data_dir), stations(spark, data_dir))


@stored_stage("route_features", "courses", "dem_grids", "dem_cells", "aid_stations")
def sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section vertices in published miles, with ``w`` and ``start_seq``."""
    return calibration.build_sections(course_line(spark, data_dir), located_stations(spark, data_dir)).clean


def calibrated_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.stitch(sections(spark, data_dir), ["course_id"])


@stored_stage("route_features", "courses", "dem_grids", "dem_cells", "aid_stations")
def looped_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections as above, for courses that may pass a station more than once."""
    line = course_line(spark, data_dir)
    return calibration.build_sections(line, calibration.choose_passes(line, located_stations(spark, data_dir))).clean
