"""Places where lines cross themselves or each other.

Segments meet through a grid of square cells: each is listed in the cells that it runs through,
and only segments of one cell are compared. A pair that shares several cells counts in the cell
that holds the crossing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.geometry import lerp

CELL_M = 100.0
# Segments are listed in cells this close to them too, so that rounding never parts a pair.
MARGIN_M = 0.01


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / size).cast("long")


def _in_cells(seg: DataFrame, size: float) -> DataFrame:
    """Each segment in the cells that it runs through, column by column."""
    columns = F.sequence(_cell(F.least("x0", "x1") - MARGIN_M, size), _cell(F.greatest("x0", "x1") + MARGIN_M, size))
    listed = seg.withColumn("cx", F.explode(columns))

    def height(x: Column) -> Column:
        share = F.when(F.col("x0") == F.col("x1"), 0.0).otherwise((x - F.col("x0")) / (F.col("x1") - F.col("x0")))
        return lerp(F.col("y0"), F.col("y1"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))

    left, right = height(F.col("cx") * size - MARGIN_M), height((F.col("cx") + 1) * size + MARGIN_M)
    upright = F.col("x0") == F.col("x1")
    low = F.when(upright, F.least("y0", "y1")).otherwise(F.least(left, right))
    high = F.when(upright, F.greatest("y0", "y1")).otherwise(F.greatest(left, right))
    return listed.withColumn("cy", F.explode(F.sequence(_cell(low - MARGIN_M, size), _cell(high + MARGIN_M, size))))


def _side(line: str, x: str, y: str) -> Column:
    """Positive or negative by the side of the line through segment ``line`` on which a point lies; 0 on it."""
    x0, y0, x1, y1 = (F.col(f"{line}_{c}") for c in ("x0", "y0", "x1", "y1"))
    return (x1 - x0) * (F.col(y) - y0) - (y1 - y0) * (F.col(x) - x0)


def crossings(seg: DataFrame, plane: str, ids: Sequence[str], cell: float = CELL_M) -> DataFrame:
    """Pairs of segments that cross, with the point that they share.

    ``seg`` comes from :func:`cairn.operators.lines.segments`; only segments of an equal ``plane``
    (a coordinate system) can cross, and ``ids`` name one segment. Two segments cross when the
    ends of each lie strictly on opposite sides of the other's line: neither touching at an end
    nor running along each other counts. Each pair appears once, the smaller ids first, with
    columns ``a_`` and ``b_`` of the ids, ``x``, ``y``, and the distances ``a_at`` and ``b_at``
    along each line.
    """
    kept = [*ids, "x0", "y0", "x1", "y1", "d0", "len"]
    listed = _in_cells(seg.select(plane, *kept), cell)
    a, b = (listed.select(plane, "cx", "cy", *[F.col(c).alias(f"{side}_{c}") for c in kept]) for side in "ab")
    first, second = (F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ids]) for side in "ab")
    sides = {
        "_a0": _side("b", "a_x0", "a_y0"), "_a1": _side("b", "a_x1", "a_y1"),
        "_b0": _side("a", "b_x0", "b_y0"), "_b1": _side("a", "b_x1", "b_y1"),
    }
    met = a.join(b, [plane, "cx", "cy"]).where(first < second).withColumns(sides).where(
        (F.signum("_a0") * F.signum("_a1") < 0) & (F.signum("_b0") * F.signum("_b1") < 0)
    )
    share_a, share_b = (F.col(f"_{s}0") / (F.col(f"_{s}0") - F.col(f"_{s}1")) for s in "ab")
    x, y = (lerp(F.col(f"a_{c}0"), F.col(f"a_{c}1"), share_a) for c in "xy")
    placed = met.withColumn("x", x).withColumn("y", y).where((_cell(F.col("x"), cell) == F.col("cx")) & (_cell(F.col("y"), cell) == F.col("cy")))
    return placed.select(
        *[f"{side}_{c}" for side in "ab" for c in ids], "x", "y",
        (F.col("a_d0") + share_a * F.col("a_len")).alias("a_at"), (F.col("b_d0") + share_b * F.col("b_len")).alias("b_at"),
    )
