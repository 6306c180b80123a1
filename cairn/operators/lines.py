"""Lines held as vertex rows: measures along them and points at given positions.

A line is the set of rows sharing ``keys``, ordered by ``order``. Every operator here
partitions by ``keys``, so work spreads over lines and one line never leaves its task.

``along`` adds:

* ``vidx`` - vertex number from 1 in line order,
* ``d``    - 2D distance along the line from its first vertex (running sum of steps),
* ``total``- the line's 2D length.

``segments`` turns those rows into one row per consecutive pair with ``x0 y0 z0 m0``,
``x1 y1 z1 m1``, ``d0 d1`` and ``len = d1 - d0``. Distances come from one running sum,
so the end of one segment is exactly the start of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geometry import lerp

ORDINATES = ("x", "y", "z", "m")


def _cols(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def along(v: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``vidx``, ``d`` and ``total`` to the vertex rows of each line."""
    w = Window.partitionBy(*keys).orderBy(*order)
    step = F.coalesce(F.hypot(F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w)), F.lit(0.0))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        v.withColumn("vidx", F.row_number().over(w))
        .withColumn("_step", step)
        .withColumn("d", F.sum("_step").over(running))
        .withColumn("total", F.max("d").over(Window.partitionBy(*keys)))
        .drop("_step")
    )


def segments(av: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Consecutive vertex pairs of lines prepared by :func:`along`.

    ``carry`` names extra per-vertex columns copied from the segment's first vertex.
    """
    w = Window.partitionBy(*keys).orderBy("vidx")
    ords = _cols(av, ORDINATES)
    nxt = [F.lead(c).over(w).alias(f"{c}1") for c in ords]
    seg = av.select(
        *keys, "vidx", "total", *carry,
        *[F.col(c).alias(f"{c}0") for c in ords], *nxt,
        F.col("d").alias("d0"), F.lead("d").over(w).alias("d1"),
    ).where(F.col("d1").isNotNull())
    return seg.withColumn("len", F.col("d1") - F.col("d0"))


def interpolate(seg_prefix: str, u: Column, names: Sequence[str]) -> list[Column]:
    """Ordinates at parameter ``u`` of a segment whose columns are ``<c>0``/``<c>1``."""
    return [lerp(F.col(f"{seg_prefix}{c}0"), F.col(f"{seg_prefix}{c}1"), u).alias(c) for c in names]


def points_at(av: DataFrame, requests: DataFrame, keys: Sequence[str], at: str = "at_d") -> DataFrame:
    """Points at 2D distances ``requests[at]`` along each line.

    A distance at or before the first vertex's ``d`` gives the first vertex; otherwise
    the point lies on the segment with ``d0 < at <= d1`` and positive length,
    interpolated linearly, so a zero-length segment never holds a point unless it is a
    vertex. Distances beyond the line's end give no row. ``requests`` holds ``keys``,
    ``at`` and any request columns. Any strictly increasing measure can stand in for
    ``d`` (for example published miles or elapsed seconds).
    """
    ords = _cols(av, ORDINATES)
    seg = segments(av, keys).where(F.col("len") > 0)
    req_cols = [c for c in requests.columns if c not in keys]
    inner = requests.join(seg, list(keys)).where(
        (F.col("d0") < F.col(at)) & (F.col(at) <= F.col("d1"))
    )
    u = (F.col(at) - F.col("d0")) / F.col("len")
    on_segments = inner.select(*keys, *req_cols, *[lerp(F.col(f"{c}0"), F.col(f"{c}1"), u).alias(c) for c in ords])
    first = av.where(F.col("vidx") == 1).select(*keys, F.col("d").alias("_d_first"), *ords)
    at_start = (
        requests.join(first, list(keys))
        .where(F.col(at) <= F.col("_d_first"))
        .select(*keys, *req_cols, *ords)
    )
    return on_segments.unionByName(at_start)


def slice_from(av: DataFrame, keys: Sequence[str], start_fraction: float) -> DataFrame:
    """The piece of each line from ``start_fraction`` of its 2D length to its end.

    Rows: first the interpolated point at the cut, then every vertex strictly beyond it,
    numbered ``vseq`` from 1. A vertex lying exactly at the cut appears once.
    Ordinates present among ``x y z m`` are interpolated.
    """
    ords = _cols(av, ORDINATES)
    req = av.select(*keys, "total").distinct().withColumn("at_d", F.col("total") * F.lit(start_fraction)).drop("total")
    cut = points_at(av, req, keys).select(*keys, F.lit(0).alias("_o"), F.col("at_d").alias("_pos"), *ords)
    rest = (
        av.join(req, list(keys))
        .where(F.col("d") > F.col("at_d"))
        .select(*keys, F.lit(1).alias("_o"), F.col("vidx").cast("double").alias("_pos"), *ords)
    )
    w = Window.partitionBy(*keys).orderBy("_o", "_pos")
    return cut.unionByName(rest).withColumn("vseq", F.row_number().over(w)).drop("_o", "_pos")


# Parts of a line by which pieces and segments find each other.
BLOCKS = 64


def slices(av: DataFrame, ranges: DataFrame, keys: Sequence[str], range_cols: Sequence[str], gap: float = 0.0) -> DataFrame:
    """The pieces of lines between any two places, many for each line.

    ``ranges`` holds ``keys``, identifying ``range_cols`` and the places ``from_d`` and ``to_d``
    along the line, in whatever rising measure serves as ``d``. A piece has the point at
    ``from_d``, the vertices between and the point at ``to_d``, numbered ``vseq`` from 1, with
    ``d`` and the ordinates, linear within segments. Vertices within ``gap`` of either end are
    left out. Places off the line move to its nearest end; a range without length gives no rows.

    Lines are cut into blocks, so a range meets only the segments near it.
    """
    ords = _cols(av, ORDINATES)
    ends = av.groupBy(*keys).agg(F.min("d").alias("_lo"), F.max("d").alias("_hi")).where(F.col("_lo") < F.col("_hi"))

    def block(d: Column) -> Column:
        return F.floor((d - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * BLOCKS)

    seg = segments(av, keys).join(ends, list(keys))
    seg = seg.withColumn("_first", block(F.col("d0"))).withColumn("_block", F.explode(F.sequence("_first", block(F.col("d1")))))
    asked = ranges.join(ends, list(keys)).select(
        *keys, *range_cols, "_lo", "_hi",
        F.greatest("from_d", "_lo").alias("from_d"), F.least("to_d", "_hi").alias("to_d"),
    ).where(F.col("from_d") < F.col("to_d")).withColumn("_start", block(F.col("from_d")))
    asked = asked.withColumn("_block", F.explode(F.sequence("_start", block(F.col("to_d"))))).drop("_lo", "_hi")
    # A range and a segment may share several blocks; the first of them counts.
    met = asked.join(seg.drop("_lo", "_hi"), [*keys, "_block"]).where(
        (F.col("d0") < F.col("to_d")) & (F.col("d1") > F.col("from_d")) & (F.col("_block") == F.greatest("_first", "_start"))
    )

    def point(d: Column) -> Column:
        u = (d - F.col("d0")) / F.col("len")
        return F.struct(d.alias("d"), "vidx", *[lerp(F.col(f"{c}0"), F.col(f"{c}1"), u).alias(c) for c in ords])

    vertex = F.struct(F.col("d1").alias("d"), "vidx", *[F.col(f"{c}1").alias(c) for c in ords])
    between = (F.col("d1") - F.col("from_d") > gap) & (F.col("to_d") - F.col("d1") > gap)
    found = F.array_compact(F.array(
        F.when(F.col("d0") <= F.col("from_d"), point(F.col("from_d"))),
        F.when(between, vertex),
        F.when(F.col("d1") >= F.col("to_d"), point(F.col("to_d"))),
    ))
    w = Window.partitionBy(*keys, *range_cols).orderBy("_p.d", "_p.vidx")
    points = met.select(*keys, *range_cols, F.explode(found).alias("_p"))
    return points.withColumn("vseq", F.row_number().over(w)).select(*keys, *range_cols, "vseq", "_p.d", *[f"_p.{c}" for c in ords])
