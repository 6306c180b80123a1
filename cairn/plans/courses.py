"""Jobs over routes, elevation grids and the calibrated course lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.numbers import plain_decimal, round_tenth
from cairn.functions.projection import PROJECTIONS, lon_lat
from cairn.operators import calibration, elevation, lines
from cairn.operators.elevation import FEET_PER_METRE, METRES_PER_MILE
from cairn.operators.features import collect_parts, part_vertices
from cairn.operators.measures import places_at_levels
from cairn.operators.simplify import simplify_lines
from cairn.plans import base
from cairn.sources import grids as grids_src
from cairn.session import work_dir
from cairn.sources import routes as routes_src
from cairn.sources.stores import Store
from cairn.sources.tables import Loaded

# Shares of a course line's length reported as landmarks: start, quarters, end.
LANDMARK_FRACTIONS = (0.0, 0.25, 0.5, 0.75, 1.0)
MARKER_SPACING_M = 10000.0
SIMPLIFY_TOLERANCE_M = 10.0
# Height between two neighbouring height lines.
CONTOUR_M = 50
PREVIEW_CHARS = 100


def load_course_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route feature parsed into one row per vertex."""
    return base.vertices(spark, data_dir)


def quarantined_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes_src.load_course_routes(base.table(spark, data_dir, "route_features")).quarantine


def tile_elevation_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each elevation grid cut into 100 x 100 pixel tiles of height arrays."""
    return grids_src.tile_elevation_grids(base.table(spark, data_dir, "dem_grids"), base.table(spark, data_dir, "dem_cells"))


def grid_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid: expected, present, no-data and out-of-range cells, and the height range."""
    g = base.table(spark, data_dir, "dem_grids")
    c = base.table(spark, data_dir, "dem_cells").join(g.select("area_id", "width", "height", "nodata"), "area_id")
    inside = (F.col("px") >= 0) & (F.col("px") < F.col("width")) & (F.col("py") >= 0) & (F.col("py") < F.col("height"))
    z = F.col("z").cast("double")
    real = F.when(inside & (z != F.col("nodata")), z)
    stats = c.groupBy("area_id").agg(
        F.count(F.when(inside, 1)).alias("present"),
        F.count(F.when(inside & (z == F.col("nodata")), 1)).alias("nodata"),
        F.count(F.when(~inside, 1)).alias("outside"),
        F.min(real).alias("min_z"),
        F.max(real).alias("max_z"),
    )
    return g.join(stats, "area_id", "left").select(
        "area_id",
        (F.col("width").cast("bigint") * F.col("height")).alias("expected"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce(stats["nodata"], F.lit(0)).cast("bigint").alias("nodata"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
        "min_z", "max_z",
    )


def drape_course_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route vertex with the height of the grid pixel holding it (a 3D line)."""
    return base.draped(spark, data_dir).select("course_id", "part", "seq", "x", "y", "z")


def elevation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex, the rounded change in height from the previous vertex of its part."""
    ch = elevation.height_changes(base.draped(spark, data_dir), ["course_id"], ["seq"])
    return ch.select("course_id", "part", "seq", "z", "change_m",
                     (F.lit(FEET_PER_METRE) * F.col("change_m")).alias("change_ft"))


def elevation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = base.draped(spark, data_dir)
    w = Window.partitionBy("course_id", "part").orderBy("seq")
    dx, dy = F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w)
    # The 3D line leaves out vertices without a height: each other one follows the last that has one.
    high = F.when(F.col("z").isNotNull(), F.struct("x", "y", "z"))
    last = F.last(high, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rise = [F.pow(F.col(c) - last[c], 2) for c in ("x", "y", "z")]
    steps = elevation.height_changes(d, ["course_id"], ["seq"]).select(
        "course_id", "z", "change_m", F.hypot(dx, dy).alias("_step"), F.sqrt(rise[0] + rise[1] + rise[2]).alias("_s3")
    )
    # One aggregation per course gives both lengths, the climb and the counts.
    return steps.groupBy("course_id").agg(
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("length_m"),
        F.coalesce(F.sum("_s3"), F.lit(0.0)).alias("length_3d_m"),
        (F.coalesce(F.sum("_step"), F.lit(0.0)) / METRES_PER_MILE).alias("miles"),
        (F.lit(FEET_PER_METRE) * F.sum(F.when(F.col("change_m") > 0, F.col("change_m")))).alias("gain_ft"),
        (F.lit(FEET_PER_METRE) * F.sum(F.when(F.col("change_m") < 0, F.col("change_m")))).alias("descent_ft"),
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("z").isNull(), 1)).alias("no_height"),
    )


def course_elevation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: 2D and 3D length, miles, climb and descent in feet, vertices without height."""
    return elevation_profile(spark, data_dir)


def segment_bearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of travel (degrees clockwise from grid north) and step length per vertex."""
    from cairn.functions.geometry import bearing_deg

    w = Window.partitionBy("course_id", "part").orderBy("seq")
    v = base.vertices(spark, data_dir)
    px, py = F.lag("x").over(w), F.lag("y").over(w)
    return v.select(
        "course_id", "part", "seq",
        bearing_deg(px, py, F.col("x"), F.col("y")).alias("bearing_deg"),
        F.hypot(F.col("x") - px, F.col("y") - py).alias("step_m"),
    )


def merge_route_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive touching parts of each course joined into as few lines as possible."""
    return merge_parts(base.vertices(spark, data_dir), ["x", "y"])


def merge_parts(v: DataFrame, ordinates: list[str]) -> DataFrame:
    """Vertices of lines without gaps: ``course_id, line_no, seq`` and the ordinates."""
    ends = v.groupBy("course_id", "part").agg(
        F.min_by(F.struct("x", "y"), "seq").alias("_first"),
        F.max_by(F.struct("x", "y"), "seq").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    w = Window.partitionBy("course_id").orderBy("part")
    parts = ends.withColumn(
        "_joined",
        F.coalesce(
            (F.col("_first.x") == F.lag("_last").over(w)["x"]) & (F.col("_first.y") == F.lag("_last").over(w)["y"]),
            F.lit(False),
        ),
    )
    parts = parts.withColumn("line_no", F.sum(F.when(F.col("_joined"), 0).otherwise(1)).over(w).cast("int"))
    in_line = Window.partitionBy("course_id", "line_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_n") - F.when(F.col("_joined"), 1).otherwise(0)).over(in_line), F.lit(0)),
    ).select("course_id", "part", "line_no", "_joined", "_offset")
    return (
        v.join(parts, ["course_id", "part"])
        .where(~(F.col("_joined") & (F.col("seq") == 1)))
        .select(
            "course_id", "line_no",
            (F.col("_offset") + F.col("seq") - F.when(F.col("_joined"), 1).otherwise(0)).cast("int").alias("seq"),
            *ordinates,
        )
    )


def route_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, the runs of route vertices without a height, with their length."""
    av = lines.along(base.draped(spark, data_dir).select("course_id", "part", "seq", "x", "y", "z"),
                     ["course_id"], ["part", "seq"])
    missing = av.where(F.col("z").isNull())
    run = Window.partitionBy("course_id").orderBy("vidx")
    grouped = missing.withColumn("_grp", F.col("vidx") - F.row_number().over(run))
    gaps = grouped.groupBy("course_id", "_grp").agg(
        F.min(F.struct("vidx", "part", "seq")).alias("_first"),
        F.count(F.lit(1)).alias("vertices"),
        (F.max("d") - F.min("d")).alias("length_m"),
    )
    order = Window.partitionBy("course_id").orderBy("_first.vidx")
    return gaps.select(
        "course_id", F.row_number().over(order).cast("int").alias("gap_no"),
        F.col("_first.part").alias("first_part"), F.col("_first.seq").alias("first_seq"),
        "vertices", "length_m",
    )


def simplify_course_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route part reduced to the vertices needed to stay within 10 metres of it."""
    v = base.vertices(spark, data_dir).select("course_id", "part", "seq", "x", "y")
    return simplify_lines(v, ["course_id", "part"], "seq", SIMPLIFY_TOLERANCE_M)


def _ewkt_coords(ordinates: list[str]) -> F.Column:
    return F.concat_ws(" ", *[plain_decimal(F.col(c)) for c in ordinates])


def export_route_ewkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's draped route as extended well-known text, with a short preview."""
    v = base.draped(spark, data_dir).where(F.col("z").isNotNull())
    text = v.select("course_id", "part", "seq", _ewkt_coords(["x", "y", "z"]).alias("_t"))
    per = text.groupBy("course_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "seq", "_t"))).alias("_v"), F.count(F.lit(1)).alias("vertices")
    ).where(F.col("vertices") >= 2)
    srid = base.table(spark, data_dir, "courses").select("course_id", "srid")
    ewkt = F.concat(
        F.lit("SRID="), F.col("srid").cast("string"), F.lit(";LINESTRING Z ("),
        F.array_join(F.transform("_v", lambda s: s["_t"]), ","), F.lit(")"),
    )
    return per.join(srid, "course_id").select(
        "course_id", ewkt.alias("ewkt"), F.substring(ewkt, 1, PREVIEW_CHARS).alias("preview"), "vertices"
    )


def course_features(spark: SparkSession, data_dir: str) -> Loaded:
    """Each course as one value of several lines, a new line at each gap; courses that can't be projected are set aside."""
    lines_of = merge_parts(base.draped(spark, data_dir).select("course_id", "part", "seq", "x", "y", "z"), ["x", "y", "z"])
    features = collect_parts(lines_of, ["course_id"], "line_no", "seq", ["x", "y", "z"]).join(
        base.table(spark, data_dir, "courses").select("course_id", "srid"), "course_id"
    )
    known = F.coalesce(F.col("srid").isin(*PROJECTIONS), F.lit(False))
    aside = features.where(~known).select("course_id", "srid", F.lit("unknown_coordinate_system").alias("reason"))
    return Loaded(features.where(known), aside)


def export_courses_lonlat(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every course in longitude and latitude, gaps kept as separate lines.

    The features and those set aside are stored as ``features`` and ``quarantine`` in ``folder``,
    a new one by default, and the vertices are read back from there.
    """
    folder = folder or work_dir(spark)
    stores = []
    for name, rows in zip(("features", "quarantine"), course_features(spark, data_dir), strict=True):
        stores.append(Store(spark, f"{folder}/{name}", rows.schema))
        stores[-1].write(rows)
    vertices = part_vertices(stores[0].newest(), "line_no", "seq")
    lon = lat = F.lit(None).cast("double")
    for srid, projection in PROJECTIONS.items():
        own = lon_lat(F.col("x"), F.col("y"), projection)
        lon, lat = (F.when(F.col("srid") == srid, new).otherwise(old) for new, old in zip(own, (lon, lat), strict=True))
    return vertices.select("course_id", "line_no", "seq", lon.alias("lon"), lat.alias("lat"), "z")


def validate_course_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: parts, broken joins, repeated vertices, vertices off the grid or without height."""
    d = base.draped(spark, data_dir)
    w = Window.partitionBy("course_id", "part").orderBy("seq")
    rep = d.withColumn(
        "_repeat", F.coalesce((F.col("x") == F.lag("x").over(w)) & (F.col("y") == F.lag("y").over(w)), F.lit(False))
    )
    counts = rep.groupBy("course_id").agg(
        F.count_distinct("part").alias("parts"),
        F.count(F.when(F.col("_repeat"), 1)).alias("repeats"),
        F.count(F.when(F.col("off_grid"), 1)).alias("off_grid"),
        F.count(F.when(F.col("z").isNull(), 1)).alias("no_height"),
    )
    ends = d.groupBy("course_id", "part").agg(
        F.min_by(F.struct("x", "y"), "seq").alias("_first"), F.max_by(F.struct("x", "y"), "seq").alias("_last")
    )
    pw = Window.partitionBy("course_id").orderBy("part")
    prev_last = F.lag("_last").over(pw)
    breaks = ends.withColumn(
        "_break", prev_last.isNotNull() & ((F.col("_first.x") != prev_last["x"]) | (F.col("_first.y") != prev_last["y"]))
    ).groupBy("course_id").agg(F.count(F.when(F.col("_break"), 1)).alias("breaks"))
    return counts.join(breaks, "course_id").select(
        "course_id", "parts", "breaks", "repeats", "off_grid", "no_height",
        ((F.col("breaks") == 0) & (F.col("no_height") == 0)).alias("ok"),
    )


# ---- course lines and linear referencing --------------------------------------------

def points_at_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, quarter, half, three-quarter and end points of every course line."""
    line = base.course_line(spark, data_dir)
    fractions = spark.createDataFrame([(f,) for f in LANDMARK_FRACTIONS], "fraction double")
    req = line.select("course_id", "total").distinct().crossJoin(F.broadcast(fractions)).select(
        "course_id", "fraction", (F.col("fraction") * F.col("total")).alias("at_d")
    )
    return lines.points_at(line, req, ["course_id"]).select("course_id", "fraction", "x", "y", "z")


def points_at_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker points every 10 km along every course line."""
    line = base.course_line(spark, data_dir)
    req = line.select("course_id", "total").distinct().select(
        "course_id",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("total") / MARKER_SPACING_M).cast("int"))).alias("_k"),
    ).select("course_id", (F.col("_k") * MARKER_SPACING_M).alias("distance_m"),
             (F.col("_k") * MARKER_SPACING_M).alias("at_d"))
    return lines.points_at(line, req, ["course_id"]).select("course_id", "distance_m", "x", "y", "z")


def contour_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a course reaches a height line, numbered along the way."""
    found = places_at_levels(base.course_line(spark, data_dir), ["course_id"], "z", CONTOUR_M)
    return found.select(
        "course_id", (F.col("level") * CONTOUR_M).cast("int").alias("height_m"), "place_no", F.col("d").alias("distance_m"), "x", "y"
    )


def aid_station_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published station mileage against the measured line: ratios, fraction, offset."""
    located = base.located_stations(spark, data_dir)
    official = base.table(spark, data_dir, "courses").select("course_id", "official_miles")
    measured = F.col("total") / METRES_PER_MILE
    return located.join(official, "course_id", "left").select(
        "course_id", "seq", "station_name", "miles",
        (F.col("miles") / measured).alias("ratio_measured"),
        F.try_divide(F.col("miles"), F.col("official_miles")).alias("ratio_official"),
        "fraction", "offset_m",
    )


def calibrate_course_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course line cut between its aid stations, vertices measured in published miles."""
    return base.sections(spark, data_dir).select("course_id", "seq", "station_name", "vseq", "x", "y", "z", "m")


def quarantined_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.build_sections(base.course_line(spark, data_dir), base.located_stations(spark, data_dir)).quarantine


def stitch_calibrated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's measured sections joined into one route carrying published miles."""
    return base.calibrated_route(spark, data_dir)


def calibrate_looped_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated routes, also of courses that pass the same place more than once."""
    return calibration.stitch(base.looped_sections(spark, data_dir), ["course_id"])


def measured_line(route: DataFrame, keys: list[str]) -> DataFrame:
    """A route with strictly increasing ``m`` prepared so that ``m`` plays the role of ``d``."""
    return (
        route.withColumnRenamed("vseq", "vidx")
        .withColumn("d", F.col("m"))
        .withColumn("total", F.max("m").over(Window.partitionBy(*keys)))
    )


def mile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    route = base.calibrated_route(spark, data_dir)
    bounds = route.groupBy("course_id").agg(F.min("m").alias("_lo"), F.max("m").alias("_hi"))
    req = bounds.where(F.ceil("_lo") <= F.floor("_hi")).select(
        "course_id", F.explode(F.sequence(F.ceil("_lo").cast("int"), F.floor("_hi").cast("int"))).alias("mile")
    ).withColumn("at_d", F.col("mile").cast("double"))
    pts = lines.points_at(measured_line(route, ["course_id"]), req, ["course_id"])
    return pts.select("course_id", "mile", "x", "y", "z")


def points_at_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every whole published mile falls on each calibrated route."""
    return mile_points(spark, data_dir)


def slice_course_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second half of every course line by 2D length."""
    return lines.slice_from(base.course_line(spark, data_dir), ["course_id"], 0.5).select(
        "course_id", "vseq", "x", "y", "z"
    )


def section_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course section: climb, descent and 2D length beside the median finisher pace."""
    from cairn.plans.results import section_pace_stats

    sv = base.sections(spark, data_dir)
    w = Window.partitionBy("course_id", "seq").orderBy("vseq")
    steps = sv.withColumn("change_m", round_tenth(F.col("z") - F.lag("z").over(w))).withColumn(
        "_step", F.hypot(F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w))
    )
    per = steps.groupBy("course_id", "seq").agg(
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("length_m"),
        (F.lit(FEET_PER_METRE) * F.coalesce(F.sum(F.when(F.col("change_m") > 0, F.col("change_m"))), F.lit(0.0))).alias("gain_ft"),
        (F.lit(FEET_PER_METRE) * F.coalesce(F.sum(F.when(F.col("change_m") < 0, F.col("change_m"))), F.lit(0.0))).alias("descent_ft"),
    )
    pace = section_pace_stats(spark, data_dir).select("course_id", "seq", "median_pace")
    return per.join(pace, ["course_id", "seq"], "left").select(
        "course_id", "seq", "length_m", "gain_ft", "descent_ft", "median_pace"
    )


def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue line per course: length, climb, stations, editions and finishers."""
    from cairn.plans.results import edition_summary

    courses = base.table(spark, data_dir, "courses").select(
        "course_id", F.trim("course_name").alias("course_name"), "official_miles"
    )
    profile = elevation_profile(spark, data_dir).select("course_id", "miles", "gain_ft", "descent_ft")
    stations = base.table(spark, data_dir, "aid_stations").groupBy("course_id").agg(F.count(F.lit(1)).alias("stations"))
    summary = edition_summary(spark, data_dir).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("editions"), F.sum("finishers").alias("finishers"), F.min("fastest_s").alias("best_finish_s")
    )
    return (
        courses.join(profile, "course_id", "left")
        .join(stations, "course_id", "left")
        .join(summary, "course_id", "left")
        .select(
            "course_id", "course_name", "official_miles", "miles", "gain_ft", "descent_ft",
            F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
            F.coalesce("editions", F.lit(0)).cast("bigint").alias("editions"),
            F.coalesce("finishers", F.lit(0)).cast("bigint").alias("finishers"),
            "best_finish_s",
        )
    )
