"""Douglas-Peucker simplification of route parts.

The farthest-point recursion is sequential within one line, so it runs as a grouped
pandas function: Spark groups the vertex rows by line (``keys``), and each group - one
route part, bounded by the size of a single feature - is simplified with numpy.
Lines never span groups, and no group ever holds more than one part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _keep_mask(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    n = len(x)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        xs, ys = x[a + 1:b], y[a + 1:b]
        dx, dy = x[b] - x[a], y[b] - y[a]
        l2 = dx * dx + dy * dy
        if l2 == 0:
            dist = np.hypot(xs - x[a], ys - y[a])
        else:
            # distance to the chord segment: project, clamp to its ends, measure
            u = np.clip(((xs - x[a]) * dx + (ys - y[a]) * dy) / l2, 0.0, 1.0)
            dist = np.hypot(xs - (x[a] + u * dx), ys - (y[a] + u * dy))
        i = int(np.argmax(dist))  # first maximum: ties go to the lower seq
        if dist[i] > tolerance:
            k = a + 1 + i
            keep[k] = True
            stack.append((a, k))
            stack.append((k, b))
    return keep


def simplify_lines(v: DataFrame, keys: Sequence[str], order: str = "seq", tolerance: float = 10.0) -> DataFrame:
    """Keep the vertices Douglas-Peucker needs for each line to stay within ``tolerance``.

    Rows keep their original columns; the first and last vertex of each line are kept.
    """
    schema: StructType = v.schema

    def simplify_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        mask = _keep_mask(pdf["x"].to_numpy(float), pdf["y"].to_numpy(float), tolerance)
        return pdf[mask]

    return v.groupBy(*keys).applyInPandas(simplify_group, schema=schema)
