"""Features of several lines, and their longitudes and latitudes against the forward projection."""

from __future__ import annotations

from math import asinh, atan2, atanh, cos, cosh, hypot, radians, sin, sinh, sqrt, tan

import pytest
from pyspark.sql import functions as F

from cairn.functions.projection import PROJECTIONS, lon_lat

# Factors of n to n^4 that lead from the conformal sphere to the plane.
FORWARD = ((1 / 2, -2 / 3, 5 / 16, 41 / 180), (0, 13 / 48, -3 / 5, 557 / 1440), (0, 0, 61 / 240, -103 / 140), (0, 0, 0, 49561 / 161280))


def projected(lon: float, lat: float) -> tuple[float, float]:
    """Plane coordinates of degrees, through the exact conformal latitude."""
    f = 1 / 298.257222101
    n, e = f / (2 - f), sqrt(f * (2 - f))
    phi, away = radians(lat), radians(lon + 93)
    t = sinh(asinh(tan(phi)) - e * atanh(e * sin(phi)))
    up, across = atan2(t, cos(away)), asinh(sin(away) / hypot(t, cos(away)))
    x, y = across, up
    for k, row in enumerate(FORWARD, 1):
        term = sum(c * n ** (i + 1) for i, c in enumerate(row))
        y += term * sin(2 * k * up) * cosh(2 * k * across)
        x += term * cos(2 * k * up) * sinh(2 * k * across)
    radius = 0.9996 * 6378137 / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    return 500000 + x * radius, y * radius


def meridian(lat: float, steps: int = 20000) -> float:
    """The length of the meridian from the equator, by adding up short pieces."""
    e2 = (2 - 1 / 298.257222101) / 298.257222101
    width = radians(lat) / steps
    return sum(6378137 * (1 - e2) / (1 - e2 * sin((k + 0.5) * width) ** 2) ** 1.5 * width for k in range(steps))


def test_projected_degrees_come_back(spark):
    degrees = [(lon, lat) for lon in (-93.0, -92.5, -99.0, -75.0) for lat in (0.0, 12.5, 46.8, 71.0, -33.0)]
    frame = spark.createDataFrame([(*d, *projected(*d)) for d in degrees], "lon double, lat double, x double, y double")
    lon, lat = lon_lat(F.col("x"), F.col("y"), PROJECTIONS[26915])
    for r in frame.select("lon", "lat", lon.alias("a"), lat.alias("b")).collect():
        assert (r["a"], r["b"]) == pytest.approx((r["lon"], r["lat"]), abs=1e-9)
    point = spark.createDataFrame([(500000.0, 0.9996 * meridian(46.8))], "x double, y double")
    assert point.select(lon, lat).first() == pytest.approx((-93.0, 46.8), abs=1e-9)
