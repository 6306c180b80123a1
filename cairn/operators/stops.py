"""Stops in a runner's fixes: runs that stay within a radius for a minimum time.

The scan is greedy and sequential (a stop found at fix i resumes the scan after it), so
it runs as a grouped pandas function over one runner's fixes - a group bounded by one
race's tracking - while Spark partitions the runners.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STOP_RADIUS_M = 50.0
STOP_MIN_S = 600.0

STOP_SCHEMA = (
    "edition_id bigint, bib int, stop_start timestamp, stop_end timestamp, fixes bigint, cx double, cy double"
)


def _stops(pdf: pd.DataFrame, radius: float, min_s: float) -> pd.DataFrame:
    pdf = pdf.sort_values(["fix_time", "ping_id"], kind="mergesort")
    x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
    t = pdf["fix_time"]
    secs = (t - t.iloc[0]).dt.total_seconds().to_numpy() if len(pdf) else np.array([])
    out = []
    i, n = 0, len(pdf)
    while i < n:
        j = i
        while j + 1 < n and np.hypot(x[j + 1] - x[i], y[j + 1] - y[i]) <= radius:
            j += 1
        if j > i and secs[j] - secs[i] >= min_s:
            out.append((t.iloc[i], t.iloc[j], j - i + 1, float(x[i:j + 1].mean()), float(y[i:j + 1].mean())))
            i = j + 1
        else:
            i += 1
    res = pd.DataFrame(out, columns=["stop_start", "stop_end", "fixes", "cx", "cy"])
    res.insert(0, "bib", pdf["bib"].iloc[0] if n else None)
    res.insert(0, "edition_id", pdf["edition_id"].iloc[0] if n else None)
    return res


def detect_stops(fixes: DataFrame, radius: float = STOP_RADIUS_M, min_s: float = STOP_MIN_S) -> DataFrame:
    """One row per stop of every runner; ``fixes`` holds edition_id, bib, ping_id, fix_time, x, y."""

    def per_runner(pdf: pd.DataFrame) -> pd.DataFrame:
        return _stops(pdf, radius, min_s)

    cols = fixes.select("edition_id", "bib", "ping_id", "fix_time", "x", "y")
    return cols.groupBy("edition_id", "bib").applyInPandas(per_runner, schema=STOP_SCHEMA)
