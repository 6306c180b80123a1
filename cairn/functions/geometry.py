"""Planar geometry formulas as Column expressions (coordinates in metres)."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F


def dist2d(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    return F.hypot(x1 - x0, y1 - y0)


def dist3d(x0: Column, y0: Column, z0: Column, x1: Column, y1: Column, z1: Column) -> Column:
    dx, dy, dz = x1 - x0, y1 - y0, z1 - z0
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def bearing_deg(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Direction from point 0 to point 1 in degrees clockwise from +y, in [0, 360).

    NULL when the points coincide, since a zero step has no direction.
    """
    dx, dy = x1 - x0, y1 - y0
    raw = F.degrees(F.atan2(dx, dy))
    wrapped = F.when(raw < 0, raw + F.lit(360.0)).otherwise(raw)
    return F.when((dx == 0) & (dy == 0), F.lit(None).cast("double")).otherwise(
        F.when(wrapped >= 360.0, wrapped - 360.0).otherwise(wrapped + F.lit(0.0))
    )


def lerp(a: Column, b: Column, u: Column) -> Column:
    """``a + u (b - a)``, returning ``b`` itself at ``u = 1`` so line ends stay exact."""
    return F.when(u == 1.0, b).otherwise(a + u * (b - a))


