"""Jobs for marshals and search teams: wrong turns, missing runners and trackers without a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.text import trimmed
from cairn.operators import lines
from cairn.operators.crossings import crossings
from cairn.plans import base, courses, pings

RUNNER = ["edition_id", "bib"]
TRACKER = ["edition_id", "device"]
# The next station lies at least this many miles beyond a runner's last known place.
AHEAD_MILES = 0.01
# Route vertices this close to an end of a stretch, in miles, are left out.
SAME_PLACE_MILES = 0.001
# Stations with both a recorded and a tracked time that a runner and a tracker need to be compared.
SHARED_STATIONS = 3


def course_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a course crosses itself or another course."""
    srids = base.table(spark, data_dir, "courses").select("course_id", "srid")
    line = ["srid", "course_id", "line_no"]
    vertices = courses.merge_route_sections(spark, data_dir).join(srids, "course_id")
    seg = lines.segments(lines.along(vertices, line, ["seq"]), line, ["seq"])
    found = crossings(seg, "srid", ["course_id", "line_no", "seq"])
    names = {"course_id": "course", "line_no": "line", "seq": "seq"}
    return found.select(
        *[F.col(f"{side}_{c}").alias(f"{name}_{side}") for side in "ab" for c, name in names.items()],
        "x", "y", F.col("a_at").alias("at_a_m"), F.col("b_at").alias("at_b_m"),
    )


def search_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route between the last known place of each runner who never finished and the next aid station.

    The last known place is the latest tracker position or the furthest station with a recorded
    time, whichever is further along the course.
    """
    missing = base.runners(spark, data_dir).where(F.col("finish_s").isNull()).select(*RUNNER)
    reached = base.station_times(spark, data_dir).where(F.col("split_s").isNotNull()).groupBy(*RUNNER).agg(F.max("miles").alias("_reached"))
    course = base.table(spark, data_dir, "race_editions").select("edition_id", "course_id")
    stations = base.stations(spark, data_dir).groupBy("course_id").agg(F.collect_set("miles").alias("_stations"))
    seen = pings.latest_runner_positions(spark, data_dir).join(missing, RUNNER).join(reached, RUNNER, "left")
    ahead = F.array_min(F.filter("_stations", lambda miles: miles - F.col("from_d") > AHEAD_MILES))
    ranges = seen.join(course, "edition_id").join(stations, "course_id").withColumn("from_d", F.greatest("mile", "_reached")).select(
        "course_id", *RUNNER, F.col("fix_time").alias("last_fix"), "from_d", ahead.alias("to_d")
    ).where(F.col("to_d").isNotNull())
    route = courses.measured_line(base.calibrated_route(spark, data_dir), ["course_id"])
    found = lines.slices(route.drop("m"), ranges, ["course_id"], [*RUNNER, "last_fix"], SAME_PLACE_MILES)
    return found.select(*RUNNER, "last_fix", "vseq", "x", "y", "z", F.col("d").alias("m"))


def _median(values: Column) -> Column:
    """The median of a sorted array, the mean of both middle values of an even number."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2.0


def identify_unpaired_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which runner most likely carried a tracker that was never paired with a bib.

    A tracker's passages of the aid stations are held against the recorded times of the
    edition's runners without a tracker of their own. ``misfit_s`` is the median difference,
    after each station's usual difference is taken off; ``next_misfit_s`` is that of the second
    best runner, so that a doubtful match shows.

    Each tracker meets the untracked runners of its edition with all their times in one row, and
    only the best two of each go on.
    """
    device = F.upper(trimmed("device_id")).alias("device")
    messages = pings.distinct_pings(base.table(spark, data_dir, "tracker_pings"))
    unpaired = messages.groupBy("edition_id", device).agg(F.count("bib").alias("_paired")).where("_paired = 0").select(*TRACKER)
    usable = pings.usable_pings(spark, data_dir)
    loose = usable.where(F.col("bib").isNull()).select("*", device).join(unpaired, TRACKER, "left_semi")
    snapped = pings.snap(pings.route_segments(spark, data_dir), loose, ["device"])
    passed = pings.passages(snapped, base.stations(spark, data_dir), base.editions(spark, data_dir), TRACKER)
    usual = pings.split_vs_ping_check(spark, data_dir).groupBy("edition_id", "seq").agg(F.median("diff_s").alias("_shift"))
    expected = F.col("elapsed_s") + F.coalesce("_shift", F.lit(0.0))
    trackers = passed.join(usual, ["edition_id", "seq"], "left").groupBy(*TRACKER).agg(
        F.map_from_entries(F.collect_list(F.struct("seq", expected))).alias("_expected")
    ).where(F.size("_expected") >= SHARED_STATIONS)

    tracked = usable.where(F.col("bib").isNotNull()).select(*RUNNER).distinct()
    runners = base.station_times(spark, data_dir).where(F.col("split_s").isNotNull()).join(tracked, RUNNER, "left_anti").groupBy(*RUNNER).agg(
        F.collect_list(F.struct("seq", "split_s")).alias("_recorded")
    ).where(F.size("_recorded") >= SHARED_STATIONS)
    apart = F.transform("_recorded", lambda r: F.abs(r["split_s"] - F.try_element_at("_expected", r["seq"])))
    pairs = trackers.join(runners, "edition_id").select(*TRACKER, "bib", F.array_sort(F.array_compact(apart)).alias("_apart"))
    fits = pairs.where(F.size("_apart") >= SHARED_STATIONS).select(*TRACKER, "bib", _median(F.col("_apart")).alias("misfit_s"))
    best = fits.withColumn("_rank", F.row_number().over(Window.partitionBy(*TRACKER).orderBy("misfit_s", "bib"))).where("_rank <= 2")
    return best.groupBy(*TRACKER).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("bib"))).alias("bib"),
        F.min("misfit_s").alias("misfit_s"),
        F.max(F.when(F.col("_rank") == 2, F.col("misfit_s"))).alias("next_misfit_s"),
    )
