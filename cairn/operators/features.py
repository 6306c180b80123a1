"""Lines of several parts held as one value: one row for each feature, for storage and exchange."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_parts(vertices: DataFrame, keys: Sequence[str], part: str, seq: str, ordinates: Sequence[str]) -> DataFrame:
    """One row for each ``keys`` with ``parts``: its lines in order of ``part``, each an array of vertices in order of ``seq``."""
    line = F.transform(F.array_sort(F.collect_list(F.struct(seq, *ordinates))), lambda v: F.struct(*[v[c].alias(c) for c in ordinates]))
    lines = vertices.groupBy(*keys, part).agg(line.alias("_line"))
    ordered = F.array_sort(F.collect_list(F.struct(part, "_line")))
    return lines.groupBy(*keys).agg(F.transform(ordered, lambda p: p["_line"]).alias("parts"))


def nth_part(parts: Column | str, n: Column | int) -> Column:
    """The n-th line of a feature, from 1; NULL where it has fewer."""
    return F.get(parts, (F.lit(n) if isinstance(n, int) else n) - 1)


def part_vertices(features: DataFrame, part: str, seq: str) -> DataFrame:
    """One row for each vertex of all features, with the numbers of its line and of the vertex in it, both from 1."""
    others = [c for c in features.columns if c != "parts"]
    lines = features.select(*others, F.explode(F.sequence(F.lit(1), F.size("parts"))).alias(part), "parts").where(F.size("parts") > 0)
    inside = lines.select(*others, part, F.posexplode(nth_part("parts", F.col(part))).alias("_at", "_vertex"))
    return inside.select(*others, part, (F.col("_at") + 1).alias(seq), "_vertex.*")
