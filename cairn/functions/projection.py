"""Longitude and latitude of transverse Mercator coordinates, as Column expressions.

The inverse projection by series in the third flattening n: from the plane to the conformal
sphere, and from its latitude to that of the ellipsoid. With four terms it is right to far less
than a millimetre within 1,500 km of the central meridian.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Projection(NamedTuple):
    """Ellipsoid and layout of a transverse Mercator projection whose latitude of origin is the equator."""

    semi_major_m: float
    inverse_flattening: float
    central_meridian_deg: float
    scale: float
    false_easting_m: float


# Projections by the number of their coordinate system.
PROJECTIONS = {26915: Projection(6378137.0, 298.257222101, -93.0, 0.9996, 500000.0)}

# Factors of n, n^2, n^3 and n^4 for the sines of 2, 4, 6 and 8 times an angle.
TO_SPHERE = ((1 / 2, -2 / 3, 37 / 96, -1 / 360), (0, 1 / 48, 1 / 15, -437 / 1440), (0, 0, 17 / 480, -37 / 840), (0, 0, 0, 4397 / 161280))
TO_LATITUDE = ((2, -2 / 3, -2, 116 / 45), (0, 7 / 3, -8 / 5, -227 / 45), (0, 0, 56 / 15, -136 / 35), (0, 0, 0, 4279 / 630))


def _terms(factors: tuple[tuple[float, ...], ...], n: float) -> list[float]:
    return [sum(f * n ** (k + 1) for k, f in enumerate(row)) for row in factors]


def lon_lat(x: Column, y: Column, projection: Projection) -> tuple[Column, Column]:
    """Degrees east and north of plane coordinates in metres."""
    n = 1 / (2 * projection.inverse_flattening - 1)
    radius = projection.scale * projection.semi_major_m / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    north, east = y / radius, (x - projection.false_easting_m) / radius
    up, across = north, east
    for k, term in enumerate(_terms(TO_SPHERE, n), 1):
        up = up - term * F.sin(2 * k * north) * F.cosh(2 * k * east)
        across = across - term * F.cos(2 * k * north) * F.sinh(2 * k * east)
    conformal = F.asin(F.sin(up) / F.cosh(across))
    latitude = conformal
    for k, term in enumerate(_terms(TO_LATITUDE, n), 1):
        latitude = latitude + term * F.sin(2 * k * conformal)
    return F.degrees(F.atan2(F.sinh(across), F.cos(up))) + projection.central_meridian_deg, F.degrees(latitude)
