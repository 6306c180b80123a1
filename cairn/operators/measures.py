"""All places of a line that have a given value of a measure which may rise and fall, such as its height."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geometry import lerp


def places_at_levels(line: DataFrame, keys: Sequence[str], measure: str, step: float) -> DataFrame:
    """Every place at which ``measure`` is a whole multiple of ``step``, numbered along each line.

    ``line`` comes from :func:`cairn.operators.lines.along`; the measure changes linearly between
    vertices and is never NULL. A place that two segments share counts once, and so does a level
    stretch, at its first point. Columns: ``keys``, ``level`` (the multiple), ``place_no`` from 1,
    ``d`` and ``x y``.

    Each segment yields the levels between its ends, so the work follows the number of places and
    no level is looked up in lines that don't reach it.
    """
    w = Window.partitionBy(*keys).orderBy("vidx")
    here, ahead, behind = F.col(measure), F.lead(measure).over(w), F.lag(measure).over(w)
    pairs = line.select(
        *keys, "vidx", "x", "y", "d", here.alias("_a"), ahead.alias("_b"),
        *[F.lead(c).over(w).alias(f"{c}1") for c in ("x", "y", "d")],
        # A vertex at a level, unless the line has been there since the vertex before.
        ((here % step == 0) & ~F.coalesce(behind == here, F.lit(False))).alias("_on"),
    )
    vertices = pairs.where("_on").select(*keys, F.round(F.col("_a") / step).cast("bigint").alias("level"), "vidx", "d", "x", "y")
    # Levels strictly between both ends.
    low, high = F.floor(F.least("_a", "_b") / step) + 1, F.ceil(F.greatest("_a", "_b") / step) - 1
    inside = pairs.withColumn("_low", low).withColumn("_high", high).where(F.col("_low") <= F.col("_high"))
    share = (F.col("level") * step - F.col("_a")) / (F.col("_b") - F.col("_a"))
    crossed = inside.select("*", F.explode(F.sequence("_low", "_high")).alias("level")).withColumn("_u", share).select(
        *keys, "level", "vidx", *[lerp(F.col(c), F.col(f"{c}1"), F.col("_u")).alias(c) for c in ("d", "x", "y")]
    )
    along = Window.partitionBy(*keys, "level").orderBy("vidx", "d")
    return vertices.unionByName(crossed).withColumn("place_no", F.row_number().over(along)).select(*keys, "level", "place_no", "d", "x", "y")
