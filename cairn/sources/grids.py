"""Elevation grids: cells keyed by pixel, cut into fixed-size tiles of height arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 100


def valid_cells(grids: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells inside their grid, with ``z`` as double and NULL for the no-data value."""
    g = grids.select("area_id", "width", "height", "nodata")
    return (
        cells.join(g, "area_id")
        .where((F.col("px") >= 0) & (F.col("px") < F.col("width")) & (F.col("py") >= 0) & (F.col("py") < F.col("height")))
        .select(
            "area_id", "px", "py",
            F.when(F.col("z").cast("double") == F.col("nodata"), F.lit(None).cast("double"))
            .otherwise(F.col("z").cast("double")).alias("z"),
        )
    )


def tile_elevation_grids(grids: DataFrame, cells: DataFrame, tile: int = TILE) -> DataFrame:
    """One row per tile of every grid, heights row-major (north row first), NULL for no data.

    Every pixel of the grid gets a slot: the grid's pixel space is generated from its
    size and left-joined to the cells, so absent cells become NULL entries. The tile
    arrays are then built by a grouped, sorted ``collect_list``; one tile holds at most
    ``tile * tile`` values.
    """
    dims = grids.select("area_id", "origin_x", "origin_y", "pixel_size", "width", "height")
    pixels = (
        dims.withColumn("px", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("py", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
    )
    heights = valid_cells(grids, cells)
    filled = pixels.join(heights, ["area_id", "px", "py"], "left").select(
        "area_id", "origin_x", "origin_y", "pixel_size", "width", "height", "px", "py", "z",
        F.floor(F.col("px") / tile).cast("int").alias("tile_x"),
        F.floor(F.col("py") / tile).cast("int").alias("tile_y"),
    )
    tiles = filled.groupBy("area_id", "tile_x", "tile_y").agg(
        F.first("origin_x").alias("g_origin_x"),
        F.first("origin_y").alias("g_origin_y"),
        F.first("pixel_size").alias("pixel_size"),
        F.first("width").alias("g_width"),
        F.first("height").alias("g_height"),
        F.array_sort(F.collect_list(F.struct("py", "px", "z"))).alias("_cells"),
    )
    return tiles.select(
        "area_id",
        "tile_x",
        "tile_y",
        (F.col("g_origin_x") + tile * F.col("tile_x") * F.col("pixel_size")).alias("origin_x"),
        (F.col("g_origin_y") - tile * F.col("tile_y") * F.col("pixel_size")).alias("origin_y"),
        "pixel_size",
        F.least(F.lit(tile), F.col("g_width") - tile * F.col("tile_x")).cast("int").alias("width"),
        F.least(F.lit(tile), F.col("g_height") - tile * F.col("tile_y")).cast("int").alias("height"),
        F.transform("_cells", lambda c: c["z"]).alias("cells"),
    )
