"""Heights for route vertices from elevation grids, and climb measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.numbers import round_tenth
from cairn.sources.grids import valid_cells

FEET_PER_METRE = 3.28
METRES_PER_MILE = 1609.0


def pixel_of(x: F.Column, y: F.Column) -> tuple[F.Column, F.Column]:
    """Pixel column and row holding (x, y); edges belong to the pixel east / south."""
    px = F.floor((x - F.col("origin_x")) / F.col("pixel_size")).cast("int")
    py = F.floor((F.col("origin_y") - y) / F.col("pixel_size")).cast("int")
    return px, py


def drape(vertices: DataFrame, courses: DataFrame, grids: DataFrame, cells: DataFrame) -> DataFrame:
    """Vertices with ``z``: the height of the pixel of the course's grid that holds them.

    ``z`` is NULL off the grid, for absent cells and for no-data cells; vertices are never
    dropped. The lookup is an equi-join on ``(area_id, px, py)``.
    """
    g = grids.select("area_id", "origin_x", "origin_y", "pixel_size", "width", "height")
    placed = vertices.join(courses.select("course_id", "area_id"), "course_id", "left").join(g, "area_id", "left")
    px, py = pixel_of(F.col("x"), F.col("y"))
    placed = placed.withColumn("px", px).withColumn("py", py).withColumn(
        "off_grid",
        F.coalesce(
            (F.col("px") < 0) | (F.col("px") >= F.col("width")) | (F.col("py") < 0) | (F.col("py") >= F.col("height")),
            F.lit(True),
        ),
    )
    heights = valid_cells(grids, cells)
    return placed.join(heights, ["area_id", "px", "py"], "left").select(
        *vertices.columns, F.when(~F.col("off_grid"), F.col("z")).alias("z"), "off_grid"
    )


def height_changes(draped: DataFrame, keys: Sequence[str], order: Sequence[str], part_col: str | None = "part") -> DataFrame:
    """Add ``change_m``: rounded ``z`` minus the previous vertex's ``z`` within the part."""
    part_keys = list(keys) + ([part_col] if part_col else [])
    w = Window.partitionBy(*part_keys).orderBy(*order)
    return draped.withColumn("change_m", round_tenth(F.col("z") - F.lag("z").over(w)))


def climb(changes: DataFrame, keys: Sequence[str], zero_when_none: bool = False) -> DataFrame:
    """Per line: ``gain_ft`` and ``descent_ft`` from the rounded changes (descent negative)."""
    pos = F.sum(F.when(F.col("change_m") > 0, F.col("change_m")))
    neg = F.sum(F.when(F.col("change_m") < 0, F.col("change_m")))
    if zero_when_none:
        pos, neg = F.coalesce(pos, F.lit(0.0)), F.coalesce(neg, F.lit(0.0))
    return changes.groupBy(*keys).agg(
        (F.lit(FEET_PER_METRE) * pos).alias("gain_ft"), (F.lit(FEET_PER_METRE) * neg).alias("descent_ft")
    )
