"""Nearest point on a line for many query points, with a grid-cell candidate index.

A plain join of points to every segment of their line costs points x segments. Here
each segment is registered in every grid cell that its bounding box, widened by one
cell size ``r``, touches; each point looks only at the segments of its own cell. Any
segment closer than ``r`` to a point is then among its candidates, so whenever the best
candidate lies within ``r`` the answer is exact. Points with no candidate that close
(far off the line) are answered by a second join against their whole line. It comes in
blocks of neighbouring segments, and a point measures only blocks whose bounding box is no
farther than the nearest first vertex of any block. No point is ever capped or dropped.

A cell holds its segments in one array, so that a point stays one row: pairs of points and
segments are never sorted, shuffled or spilled.

Ties in distance go to the smallest position along the line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.geometry import lerp

DEFAULT_CELL_M = 100.0
# Segments of a block, and blocks that one array holds at most, where a point is compared with its whole line.
BLOCK_SEGMENTS = 32
PART_BLOCKS = 32
# Added to bounds so that rounding never leaves out a block, in units of the line.
SLACK = 0.001


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _gathered(seg: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The segments of each group of ``keys`` as the array ``_segments``, with ``ax ay`` from end to end and ``l2``, their length squared."""
    ax, ay = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    columns = ["vidx", "x0", "y0", "x1", "y1", "d0", "d1", "len"] + [f"{a}{i}" for a in attrs for i in (0, 1)]
    one = F.struct(*columns, ax.alias("ax"), ay.alias("ay"), (ax * ax + ay * ay).alias("l2"))
    return seg.groupBy(*keys).agg(F.collect_list(one).alias("_segments"))


def _share(s: Column) -> Column:
    """How far along the segment ``s`` the place nearest to the point ``qx qy`` lies, from 0 to 1."""
    raw = ((F.col("qx") - s["x0"]) * s["ax"] + (F.col("qy") - s["y0"]) * s["ay"]) / s["l2"]
    return F.when(s["l2"] > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))).otherwise(F.lit(0.0))


def _away(s: Column, u: Column) -> Column:
    """Distance of the point ``qx qy`` from the place at ``u`` on the segment ``s``."""
    return F.hypot(F.col("qx") - lerp(s["x0"], s["x1"], u), F.col("qy") - lerp(s["y0"], s["y1"], u))


def _in_blocks(seg: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Lines as arrays ``_blocks`` of neighbouring segments, each with its first vertex and its bounding box."""
    block = F.floor((F.col("vidx") - 1) / BLOCK_SEGMENTS)
    whole = _gathered(seg.withColumn("_part", F.floor(block / PART_BLOCKS)).withColumn("_block", block), [*keys, "_part", "_block"], attrs)

    def bound(pick: Callable[[Column], Column], axis: str) -> Column:
        return pick(F.concat(F.col(f"_segments.{axis}0"), F.col(f"_segments.{axis}1")))

    first = F.col("_segments")[0]
    sides = [bound(pick, axis).alias(f"{name}_{axis}") for axis in "xy" for name, pick in (("lo", F.array_min), ("hi", F.array_max))]
    one = F.struct(first["x0"].alias("x"), first["y0"].alias("y"), *sides, F.col("_segments").alias("segments"))
    return whole.select(*keys, "_part", one.alias("_b")).groupBy(*keys, "_part").agg(F.collect_list("_b").alias("_blocks"))


def _candidates() -> Column:
    """The segments of those ``_blocks`` that can hold the place nearest to the point ``qx qy``."""

    def apart(b: Column, axis: str) -> Column:
        q = F.col(f"q{axis}")
        return F.greatest(b[f"lo_{axis}"] - q, q - b[f"hi_{axis}"], F.lit(0.0))

    least = F.array_min(F.transform("_blocks", lambda b: F.hypot(F.col("qx") - b["x"], F.col("qy") - b["y"])))
    # As an element, the bound is found once for a point, not once for a block.
    near = F.transform(F.array(least), lambda m: F.filter("_blocks", lambda b: F.hypot(apart(b, "x"), apart(b, "y")) <= m + SLACK))
    return F.flatten(F.transform(F.flatten(near), lambda b: b["segments"]))


def _is_within(radius: float) -> Column:
    """Whether any of ``_segments`` comes within ``radius`` of the point ``qx qy``."""
    return F.exists("_segments", lambda s: _away(s, _share(s)) <= radius)


def _places(segments: Column) -> Column:
    """The place nearest to the point ``qx qy`` on each of ``segments``, ordered by distance, then by position."""

    def place(p: Column) -> Column:
        s, u = p["s"], p["u"]
        pos = F.when(u == 1.0, s["d1"]).otherwise(s["d0"] + u * s["len"])
        return F.struct(_away(s, u).alias("dist"), pos.alias("pos"), s["vidx"].alias("vidx"), u.alias("u"), s.alias("s"))

    return F.transform(F.transform(segments, lambda s: F.struct(s.alias("s"), _share(s).alias("u"))), place)


def _described(attrs: Sequence[str]) -> list[Column]:
    """The columns of the place ``best``."""
    s, u = F.col("best.s"), F.col("best.u")
    between = [lerp(s[f"{a}0"], s[f"{a}1"], u).alias(name) for a, name in [("x", "sx"), ("y", "sy"), *zip(attrs, attrs, strict=True)]]
    return [F.col(f"best.{c}") for c in ("dist", "pos", "vidx", "u")] + between


def _in_cells(seg: DataFrame, cell: float) -> DataFrame:
    """Each segment in every grid cell that its bounding box, widened by one cell, touches."""
    lo_x = F.least("x0", "x1") - F.lit(cell)
    hi_x = F.greatest("x0", "x1") + F.lit(cell)
    lo_y = F.least("y0", "y1") - F.lit(cell)
    hi_y = F.greatest("y0", "y1") + F.lit(cell)
    return (
        seg.withColumn("cx", F.explode(F.sequence(_cell(lo_x, cell), _cell(hi_x, cell))))
        .withColumn("cy", F.explode(F.sequence(_cell(lo_y, cell), _cell(hi_y, cell))))
    )


def _cells_of(points: DataFrame, seg: DataFrame, keys: Sequence[str], group: Sequence[str], cell: float, attrs: Sequence[str]) -> DataFrame:
    """Each distinct point once, with the segments of its cell as ``_segments`` (NULL without any)."""
    in_cell = [*keys, "cx", "cy"]
    pts = points.select(*group, _cell(F.col("qx"), cell).alias("cx"), _cell(F.col("qy"), cell).alias("cy"))
    # Only cells that hold points are filled; each task names its own once, so that few rows move.
    cells = _gathered(_in_cells(seg, cell).join(pts.select(in_cell).distinct(), in_cell, "left_semi"), in_cell, attrs)
    return pts.repartition(*in_cell).distinct().join(cells, in_cell, "left")


def nearest_points(
    seg: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    point_cols: Sequence[str],
    cell: float = DEFAULT_CELL_M,
) -> DataFrame:
    """For each point, the nearest place on its line.

    ``seg`` is a segment table (see :func:`cairn.operators.lines.segments`) keyed by
    ``keys``. ``points`` holds ``keys``, the point's identifying ``point_cols`` and its
    position ``qx``, ``qy`` (non-NULL). The result has ``keys``, ``point_cols``, ``qx``,
    ``qy`` and ``dist``, ``pos`` (2D distance along the line), ``vidx``/``u`` (segment
    and parameter), ``sx``, ``sy`` (the nearest place) and ``z``/``m`` interpolated there
    when the line carries them.
    """
    attrs = [a for a in ("z", "m") if f"{a}0" in seg.columns]
    group = [*keys, *point_cols, "qx", "qy"]
    placed = _cells_of(points, seg, keys, group, cell, attrs)
    # A filter on the best place would measure all segments again; an array that may be empty doesn't.
    best = F.filter(F.array(F.array_min(_places(F.col("_segments")))), lambda p: p["dist"] <= cell)
    near = placed.select(*group, F.explode(best).alias("best"))
    # The test ends at the first segment that is near, so most points cost little here.
    far = placed.where(~F.coalesce(_is_within(cell), F.lit(False))).select(*group)
    # Long lines come in several arrays, whose best places are few.
    far = far.join(_in_blocks(seg, keys, attrs), list(keys)).select(*group, F.array_min(_places(_candidates())).alias("best"))
    far = far.groupBy(*group).agg(F.min("best").alias("best"))
    return near.unionByName(far).select(*group, *_described(attrs))


def passes(seg: DataFrame, points: DataFrame, keys: Sequence[str], point_cols: Sequence[str], radius: float) -> DataFrame:
    """Each time that a line passes a point within ``radius``, with the nearest place of that pass.

    A pass is a stretch of the line that stays within the radius and can't be extended.
    Arguments and columns are those of :func:`nearest_points`; ``pass_no`` counts the passes of a
    point from 1 along the line.
    """
    attrs = [a for a in ("z", "m") if f"{a}0" in seg.columns]
    group = [*keys, *point_cols, "qx", "qy"]
    placed = _cells_of(points, seg, keys, group, radius, attrs).where(F.col("_segments").isNotNull())
    near = placed.select(*group, F.filter(_places(F.col("_segments")), lambda p: p["dist"] <= radius).alias("_near"))
    near = near.select(*group, F.sort_array(F.transform("_near", lambda p: F.struct(p["vidx"].alias("vidx"), p.alias("place")))).alias("_near"))

    # A pass goes on from one segment to the next where the vertex between them is within the radius.
    def begins(p: Column, i: Column) -> Column:
        s = p["place"]["s"]
        goes_on = (F.get("_near", i - 1)["vidx"] == p["vidx"] - 1) & (F.hypot(F.col("qx") - s["x0"], F.col("qy") - s["y0"]) <= radius)
        return F.when(~F.coalesce(goes_on, F.lit(False)), i)

    first = near.withColumn("_first", F.array_compact(F.transform("_near", begins)))

    def best(start: Column, n: Column) -> Column:
        end = F.coalesce(F.get("_first", n + 1), F.size("_near"))
        return F.array_min(F.transform(F.slice("_near", start + 1, end - start), lambda p: p["place"]))

    found = first.select(*group, F.posexplode(F.transform("_first", best)).alias("_n", "best"))
    return found.select(*group, (F.col("_n") + 1).cast("bigint").alias("pass_no"), *_described(attrs))
