"""Jobs over the satellite-tracker feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.instants import clock_reset_bound, epoch_seconds, plus_seconds, seconds_between
from cairn.functions.text import trimmed
from cairn.operators import calibration, lines
from cairn.operators.elevation import pixel_of
from cairn.operators.matching import match_fixes
from cairn.operators.nearest import nearest_points, passes
from cairn.operators.stops import detect_stops
from cairn.plans import base

RUNNER = ["edition_id", "bib"]
LATE_AFTER_S = 600
GAP_S = 1800
MEET_RADIUS_M = 50.0
MEET_WINDOW_S = 60
# Size of the cells in which meetings are sought, in times the radius and the window.
MEET_CELL = 3
OFF_COURSE_M = 200.0
SUSPECT_DIFF_S = 1800


def distinct_pings(pings: DataFrame) -> DataFrame:
    """Each message once; resent copies are identical rows sharing a ``ping_id``."""
    return pings.dropDuplicates(["ping_id"])


def in_race(pings: DataFrame, editions: DataFrame) -> DataFrame:
    """Pings with a fix, of a known edition, timed within the race window; resent ones as often as they came.

    Adds ``course_id`` and ``start_utc``. The window runs from the edition's start to
    start plus ``cutoff_hours``, both ends included.
    """
    e = editions.select("edition_id", "course_id", "start_utc", "cutoff_hours")
    fixed = pings.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # Editions are few, so the feed stays where it is read.
    return fixed.join(F.broadcast(e), "edition_id").where(
        (F.col("fix_time") >= F.col("start_utc"))
        & (F.col("fix_time") <= plus_seconds(F.col("start_utc"), F.col("cutoff_hours") * 3600.0))
    )


def usable(pings: DataFrame, editions: DataFrame) -> DataFrame:
    """Each ping of :func:`in_race` once."""
    return distinct_pings(in_race(pings, editions))


def usable_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(base.table(spark, data_dir, "tracker_pings"), base.editions(spark, data_dir))


def fixes_along(seg: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The pings of :func:`in_race` on courses that have a line in ``seg``.

    Resent pings are still among them: :func:`nearest_points` takes equal points once.
    """
    courses = F.broadcast(seg.select("course_id").distinct())
    editions = base.editions(spark, data_dir).join(courses, "course_id", "left_semi")
    return in_race(base.table(spark, data_dir, "tracker_pings"), editions)


def snap(route_seg: DataFrame, fixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Nearest calibrated-route place for each fix: ``sx, sy``, ``mile`` and ``offset_m``. ``carry`` names more columns to keep."""
    about = ["ping_id", "edition_id", "bib", "fix_time", *carry]
    pts = fixes.select("course_id", *about, F.col("x").alias("qx"), F.col("y").alias("qy"))
    near = nearest_points(route_seg, pts, ["course_id"], about)
    return near.select(*about, "course_id", "qx", "qy", "sx", "sy", F.col("m").alias("mile"), F.col("dist").alias("offset_m"))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the calibrated routes with 2D distance along them and published miles."""
    route = base.calibrated_route(spark, data_dir).select("course_id", "vseq", "x", "y", "m")
    return lines.segments(lines.along(route, ["course_id"], ["vseq"]), ["course_id"])


def snapped(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = route_segments(spark, data_dir)
    return snap(seg, fixes_along(seg, spark, data_dir))


def snap_pings_to_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable fix placed on its course's calibrated route."""
    return snapped(spark, data_dir).select("ping_id", "edition_id", "bib", "fix_time", "sx", "sy", "mile", "offset_m")


def latest_runner_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked runner's latest fix with its mileage and distance off course.

    Every fix has a place on the course, so the latest one is found first and it alone is placed.
    """
    seg = route_segments(spark, data_dir)
    fixes = fixes_along(seg, spark, data_dir).where(F.col("bib").isNotNull())
    last = fixes.groupBy(*RUNNER).agg(F.max(F.struct("fix_time", "ping_id", "course_id", "x", "y")).alias("_b"))
    return snap(seg, last.select(*RUNNER, "_b.*")).select(*RUNNER, "ping_id", "fix_time", "mile", "offset_m")


def ping_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fix as epoch seconds and as race time since the edition's start."""
    p = distinct_pings(base.table(spark, data_dir, "tracker_pings"))
    starts = base.editions(spark, data_dir).select("edition_id", "start_utc")
    return p.join(starts, "edition_id", "left").select(
        "ping_id", "edition_id", "bib", epoch_seconds(F.col("fix_time")).alias("epoch_s"),
        seconds_between(F.col("start_utc"), F.col("fix_time")).alias("elapsed_s"),
    )


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition: messages, resends, missing fixes, late arrivals, clock resets, devices."""
    raw = base.table(spark, data_dir, "tracker_pings")
    per_ping = raw.groupBy("edition_id", "ping_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("bib").alias("bib"),
        F.first("device_id").alias("device_id"),
        F.first("fix_time").alias("fix_time"),
        F.first("received_at").alias("received_at"),
        F.first(F.col("x").isNull() | F.col("y").isNull()).alias("_no_fix"),
    )
    late = seconds_between(F.col("fix_time"), F.col("received_at")) > LATE_AFTER_S
    return per_ping.groupBy("edition_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("pings"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resent"),
        F.count(F.when(F.col("_no_fix"), 1)).alias("no_fix"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(F.col("fix_time") < clock_reset_bound(), 1)).alias("clock_reset"),
        F.count(F.when(F.col("bib").isNull(), 1)).alias("unpaired"),
        F.count_distinct(F.lower(trimmed("device_id"))).alias("devices"),
        F.count_distinct("bib").alias("runners"),
    ).select("edition_id", F.col("rows").cast("bigint"), "pings", F.col("resent").cast("bigint"), "no_fix", "late",
             "clock_reset", "unpaired", "devices", "runners")


def ping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 30 minutes between a runner's consecutive usable fixes."""
    u = usable_pings(spark, data_dir).where(F.col("bib").isNotNull())
    w = Window.partitionBy(*RUNNER).orderBy("fix_time", "ping_id")
    prev = F.lag("fix_time").over(w)
    gaps = u.select(*RUNNER, prev.alias("gap_start"), F.col("fix_time").alias("gap_end")).withColumn(
        "gap_s", seconds_between(F.col("gap_start"), F.col("gap_end"))
    )
    return gaps.where(F.col("gap_s") > GAP_S)


def passages(snapped_fixes: DataFrame, stations: DataFrame, editions: DataFrame, keys: list[str] = RUNNER) -> DataFrame:
    """When each runner, or other mover named by ``keys``, passed each station, interpolated between the first two fixes around it."""
    w = Window.partitionBy(*keys).orderBy("fix_time", "ping_id")
    pairs = snapped_fixes.select(
        *keys, "course_id", "fix_time", "ping_id", "mile",
        F.lag("mile").over(w).alias("_prev_mile"), F.lag("fix_time").over(w).alias("_prev_time"),
    ).where(F.col("_prev_mile").isNotNull())
    st = stations.select("course_id", "seq", F.col("miles").alias("_st_miles"))
    crossing = pairs.join(st, "course_id").where(
        (F.col("_prev_mile") < F.col("_st_miles")) & (F.col("_st_miles") <= F.col("mile"))
    )
    share = (F.col("_st_miles") - F.col("_prev_mile")) / (F.col("mile") - F.col("_prev_mile"))
    passed = F.when(share == 1.0, F.col("fix_time")).otherwise(
        plus_seconds(F.col("_prev_time"), share * seconds_between(F.col("_prev_time"), F.col("fix_time")))
    )
    first = crossing.groupBy(*keys, "seq").agg(
        F.min(F.struct("fix_time", "ping_id", passed.alias("passed_at"))).alias("_f")
    )
    return first.join(editions.select("edition_id", "start_utc"), "edition_id").select(
        *keys, "seq", F.col("_f.passed_at").alias("passed_at"),
        seconds_between(F.col("start_utc"), F.col("_f.passed_at")).alias("elapsed_s"),
    )


def station_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = route_segments(spark, data_dir)
    s = snap(seg, fixes_along(seg, spark, data_dir).where(F.col("bib").isNotNull()))
    return passages(s, base.stations(spark, data_dir), base.editions(spark, data_dir))


def ping_station_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each runner passed each aid station, interpolated between straddling fixes."""
    return station_passages(spark, data_dir)


def split_vs_ping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded checkpoint times beside tracker-derived passages, flagging large differences."""
    rec = base.station_times(spark, data_dir).where(F.col("split_s").isNotNull()).select(
        *RUNNER, "seq", F.col("split_s").alias("recorded_s")
    )
    diff = F.col("recorded_s") - F.col("elapsed_s")
    return station_passages(spark, data_dir).join(rec, RUNNER + ["seq"]).select(
        *RUNNER, "seq", "recorded_s", "elapsed_s", diff.alias("diff_s"), (F.abs(diff) > SUSPECT_DIFF_S).alias("suspect")
    )


def ping_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable fixes per elevation-grid pixel, with distinct runners."""
    u = usable_pings(spark, data_dir)
    g = base.table(spark, data_dir, "dem_grids").select("area_id", "origin_x", "origin_y", "pixel_size", "width", "height")
    c = base.table(spark, data_dir, "courses").select("course_id", "area_id")
    placed = u.join(c, "course_id").join(g, "area_id")
    px, py = pixel_of(F.col("x"), F.col("y"))
    placed = placed.withColumn("px", px).withColumn("py", py).where(
        (F.col("px") >= 0) & (F.col("px") < F.col("width")) & (F.col("py") >= 0) & (F.col("py") < F.col("height"))
    )
    return placed.groupBy("area_id", "px", "py").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("edition_id", "bib").alias("runners")
    )


def meeting_cells(fixes: DataFrame, reach: bool) -> DataFrame:
    """Fixes with the cell ``ct cx cy`` of their time and place; with ``reach`` once in every cell that a meeting with them can lie in.

    Cells are three times as large as a meeting, so these are mostly one or two each way.
    """
    sizes = {"t": MEET_WINDOW_S * 1_000_000, "x": MEET_RADIUS_M, "y": MEET_RADIUS_M}
    place = {"t": F.unix_micros("fix_time"), "x": F.col("x"), "y": F.col("y")}

    def cell(axis: str, steps: int) -> Column:
        return F.floor((place[axis] + steps * sizes[axis]) / (MEET_CELL * sizes[axis])).cast("long")

    for axis in sizes:
        cells = F.explode(F.sequence(cell(axis, -1), cell(axis, 1))) if reach else cell(axis, 0)
        fixes = fixes.withColumn(f"c{axis}", cells)
    return fixes


def runner_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner pairs of one edition whose fixes came within 50 m inside the same minute.

    Fixes meet by edition and cell. One side is registered in every cell that a meeting with it
    can reach, so every close pair meets exactly once on an equi-join and no edition-wide pairing
    ever happens.
    """
    u = usable_pings(spark, data_dir).where(F.col("bib").isNotNull())
    keys = ["edition_id", "ct", "cx", "cy"]
    a, b = [
        meeting_cells(u, reach).select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in ("bib", "fix_time", "x", "y")])
        for side, reach in (("a", False), ("b", True))
    ]
    dist = F.hypot(F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y"))
    dt = F.abs(seconds_between(F.col("a_fix_time"), F.col("b_fix_time")))
    meets = a.join(b, keys).where(
        (F.col("a_bib") < F.col("b_bib")) & (dt <= MEET_WINDOW_S) & (dist <= MEET_RADIUS_M)
    )
    return meets.groupBy("edition_id", F.col("a_bib").alias("bib_a"), F.col("b_bib").alias("bib_b")).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.min(F.least("a_fix_time", "b_fix_time")).alias("first_at"),
        F.min(dist).alias("min_distance_m"),
    )


def off_course_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable fixes more than 200 m from the calibrated route beyond their reported accuracy."""
    seg = route_segments(spark, data_dir)
    s = snap(seg, fixes_along(seg, spark, data_dir), ["accuracy_m"])
    excess = F.col("offset_m") - F.lit(OFF_COURSE_M) - F.coalesce(F.col("accuracy_m").cast("double"), F.lit(0.0))
    return s.where(excess > 0).select(
        "ping_id", "edition_id", "bib", "fix_time", "offset_m", excess.alias("excess_m")
    )


def detect_runner_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where runners stood still: fixes within 50 m of a first fix for at least 10 minutes."""
    return detect_stops(usable_pings(spark, data_dir).where(F.col("bib").isNotNull()))


def device_battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery used and drain rate per tracker device and edition."""
    p = distinct_pings(base.table(spark, data_dir, "tracker_pings")).where(F.col("fix_time") >= clock_reset_bound())
    keyed = p.withColumn("device", F.upper(trimmed("device_id")))
    agg = keyed.groupBy("edition_id", "device").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min(F.struct("fix_time", "ping_id", "battery_pct")).alias("_first"),
        F.max(F.struct("fix_time", "ping_id", "battery_pct")).alias("_last"),
    )
    hours = seconds_between(F.col("_first.fix_time"), F.col("_last.fix_time")) / 3600.0
    used = (F.col("_first.battery_pct") - F.col("_last.battery_pct")).cast("int")
    return agg.select(
        "edition_id", "device", "pings", used.alias("used_pct"), hours.alias("hours"),
        F.when(hours != 0, used / hours).alias("pct_per_hour"),
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices and paired runners per edition (HyperLogLog++, 1% error)."""
    p = base.table(spark, data_dir, "tracker_pings")
    return p.groupBy("edition_id").agg(
        F.approx_count_distinct(F.lower(trimmed("device_id")), 0.01).cast("double").alias("devices"),
        F.approx_count_distinct("bib", 0.01).cast("double").alias("runners"),
    )


def goal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from cairn.plans.tracks import goal_tracks

    g = goal_tracks(spark, data_dir).select("course_id", "vseq", "x", "y", "m")
    return lines.segments(lines.along(g, ["course_id"], ["vseq"]), ["course_id"])


def score_against_plan(goal_seg: DataFrame, fixes: DataFrame) -> DataFrame:
    """Actual minus planned elapsed seconds for fixes with ``course_id`` and ``start_utc``."""
    pts = fixes.select("course_id", "ping_id", "edition_id", "bib", "fix_time", "start_utc",
                       F.col("x").alias("qx"), F.col("y").alias("qy"))
    near = nearest_points(goal_seg, pts, ["course_id"], ["ping_id", "edition_id", "bib", "fix_time", "start_utc"])
    actual = seconds_between(F.col("start_utc"), F.col("fix_time"))
    return near.select(
        "ping_id", "edition_id", "bib", "fix_time", actual.alias("actual_s"), F.col("m").alias("planned_s"),
        (actual - F.col("m")).alias("deviation_s"),
    )


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead of (negative) or behind (positive) the goal plan each tracked fix is."""
    goal = goal_segments(spark, data_dir)
    return score_against_plan(goal, fixes_along(goal, spark, data_dir).where(F.col("bib").isNotNull()))


def map_match_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each runner's fixes matched to one forward path along the calibrated route at a plausible speed.

    One row for each usable fix of a runner on a calibrated course. ``matched_mile`` and ``offset_m``
    are NULL where a fix is more than 200 metres off the course or fits no plausible path.
    """
    route = calibration.stitch(base.looped_sections(spark, data_dir), ["course_id"])
    seg = lines.segments(lines.along(route, ["course_id"], ["vseq"]), ["course_id"])
    about = [*RUNNER, "ping_id", "fix_time"]
    fixes = usable_pings(spark, data_dir).where(F.col("bib").isNotNull()).select(
        "course_id", *about, F.col("x").alias("qx"), F.col("y").alias("qy")
    )
    places = passes(seg, fixes, ["course_id"], about, OFF_COURSE_M)
    matched = match_fixes(places.select(*about, F.col("m").alias("mile"), F.col("dist").alias("offset_m")))
    on_route = fixes.join(route.select("course_id").distinct(), "course_id", "left_semi")
    return on_route.select(about).join(matched, [*RUNNER, "ping_id"], "left").select("ping_id", *RUNNER, "fix_time", "matched_mile", "offset_m")
