"""Calibrate a course line to its published mileage.

Stations are located on the line (nearest place, smallest fraction on ties), then the
line is cut between consecutive stations in mileage order. Each piece is named for the
station that ends it and measured in published miles: ``m`` grows linearly with 2D
distance from the previous station's miles to its own. ``w`` records the share of the
section's 2D length at each vertex, which later re-measures sections in elapsed time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geometry import lerp
from cairn.operators.lines import segments
from cairn.operators.nearest import nearest_points, passes
from cairn.sources.tables import Loaded


def locate_stations(line: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with their nearest line place: ``pos``, ``fraction``, ``offset_m`` and ``sx sy z``."""
    seg = segments(line, ["course_id"])
    pts = stations.select(
        "course_id", "seq", "station_name", "miles", F.col("x").alias("qx"), F.col("y").alias("qy")
    )
    near = nearest_points(seg, pts, ["course_id"], ["seq", "station_name", "miles"])
    totals = line.select("course_id", "total").distinct()
    return near.join(totals, "course_id").withColumn("fraction", F.col("pos") / F.col("total")).withColumnRenamed(
        "dist", "offset_m"
    )


# A line passes a station where it comes within this distance of it.
PASS_M = 100.0


def choose_passes(line: DataFrame, located: DataFrame, radius: float = PASS_M) -> DataFrame:
    """Located stations, moved to the pass that fits their mileage where the line passes them more than once.

    On courses with loops or an out-and-back the nearest place may belong to another lap. The
    fitting pass is the one whose fraction of the line's length is closest to the station's
    share of the largest mileage; the first one on ties.
    """
    seg, station = segments(line, ["course_id"]), ["course_id", "seq"]
    found = passes(seg, located.select(*station, "qx", "qy"), ["course_id"], ["seq"], radius).drop("qx", "qy")
    whole = located.select(*station, "total", "miles", F.max("miles").over(Window.partitionBy("course_id")).alias("_all"))
    fraction = F.col("pos") / F.col("total")
    off = F.abs(fraction - F.col("miles") / F.col("_all"))
    place = ["pos", "sx", "sy", "z"]
    best = found.join(whole, station).groupBy(*station).agg(
        F.count(F.lit(1)).alias("_passes"),
        F.min(F.struct(off, fraction.alias("fraction"), F.col("dist").alias("offset_m"), *place)).alias("_best"),
    ).where(F.col("_passes") > 1)
    moved = [F.coalesce(F.col(f"_best.{c}"), F.col(c)).alias(c) for c in ("fraction", "offset_m", *place)]
    return located.join(best, station, "left").select(*station, "station_name", "miles", *moved)


def build_sections(line: DataFrame, located: DataFrame) -> Loaded:
    """Section vertices of every course whose station fractions rise with mileage.

    Returns ``course_id, seq, station_name, start_seq, vseq, x, y, z, w, m`` rows and,
    as quarantine, the stations of courses whose order along the line disagrees with
    their mileage.
    """
    by_miles = Window.partitionBy("course_id").orderBy("miles", "seq")
    st = (
        located.withColumn("_prev_pos", F.lag("pos").over(by_miles))
        .withColumn("_prev_miles", F.lag("miles").over(by_miles))
        .withColumn("_prev_seq", F.lag("seq").over(by_miles))
        .withColumn("_px", F.lag("sx").over(by_miles))
        .withColumn("_py", F.lag("sy").over(by_miles))
        .withColumn("_pz", F.lag("z").over(by_miles))
        .withColumn(
            "_bad_course",
            F.max(F.coalesce(F.col("pos") <= F.col("_prev_pos"), F.lit(False))).over(Window.partitionBy("course_id")),
        )
    )
    quarantine = st.where("_bad_course").select(
        "course_id", "seq", "station_name", "miles", "fraction", F.lit("stations_out_of_order").alias("reason")
    )
    sections = st.where(~F.col("_bad_course") & F.col("_prev_pos").isNotNull()).select(
        "course_id", "seq", "station_name",
        F.col("_prev_seq").alias("start_seq"),
        F.col("_prev_pos").alias("d_start"), F.col("pos").alias("d_end"),
        F.col("_prev_miles").alias("m_start"), F.col("miles").alias("m_end"),
        "_px", "_py", "_pz", "sx", "sy", "z",
    )
    head = ["course_id", "seq", "station_name", "start_seq", "m_start", "m_end"]
    starts = sections.select(
        *head, F.lit(0).alias("_k"), F.col("d_start").alias("_d"),
        F.col("_px").alias("x"), F.col("_py").alias("y"), F.col("_pz").alias("z"), F.lit(0.0).alias("w"),
    )
    ends = sections.select(
        *head, F.lit(2).alias("_k"), F.col("d_end").alias("_d"),
        F.col("sx").alias("x"), F.col("sy").alias("y"), "z", F.lit(1.0).alias("w"),
    )
    inside = (
        line.select("course_id", "d", "x", "y", "z")
        .join(sections.select(*head, "d_start", "d_end"), "course_id")
        .where((F.col("d") > F.col("d_start")) & (F.col("d") < F.col("d_end")))
        .select(
            *head, F.lit(1).alias("_k"), F.col("d").alias("_d"), "x", "y", "z",
            ((F.col("d") - F.col("d_start")) / (F.col("d_end") - F.col("d_start"))).alias("w"),
        )
    )
    w = Window.partitionBy("course_id", "seq").orderBy("_k", "_d")
    verts = (
        starts.unionByName(inside).unionByName(ends)
        .withColumn("vseq", F.row_number().over(w))
        .withColumn("m", lerp(F.col("m_start"), F.col("m_end"), F.col("w")))
        .select("course_id", "seq", "station_name", "start_seq", "vseq", "x", "y", "z", "w", "m")
    )
    return Loaded(verts, quarantine)


def stitch(section_vertices: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One vertex per ``m`` value per line (smallest section ``seq``, then ``vseq``, wins),
    renumbered ``vseq`` from 1 in increasing ``m``. ``carry`` names more columns to keep."""
    first = Window.partitionBy(*keys, "m").orderBy("seq", "vseq")
    by_m = Window.partitionBy(*keys).orderBy("m")
    return (
        section_vertices.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .withColumn("vseq", F.row_number().over(by_m))
        .select(*keys, *carry, "vseq", "x", "y", "z", "m")
    )


def timed_sections(section_vertices: DataFrame, times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Section vertices re-measured in elapsed seconds.

    ``times`` holds ``keys`` (which include ``course_id``), the section's end station
    ``seq`` and ``t_from``/``t_to``; within a section ``m`` runs linearly in 2D distance
    from ``t_from`` to ``t_to``, so speed is constant there.
    """
    join_keys = sorted(set(["course_id", "seq"]) & set(section_vertices.columns) & set(times.columns))
    return section_vertices.drop("m").join(times, join_keys).withColumn(
        "m", lerp(F.col("t_from").cast("double"), F.col("t_to").cast("double"), F.col("w"))
    ).select(*keys, "seq", "vseq", "x", "y", "z", "m")
