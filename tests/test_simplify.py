"""Douglas-Peucker simplification against a plain recursive version."""

from __future__ import annotations

import math

from cairn.operators.simplify import simplify_lines


def _point_segment(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    if l2 == 0:
        return math.hypot(px - ax, py - ay)
    u = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + u * dx), py - (ay + u * dy))


def _recursive(points, tol):
    if len(points) < 3:
        return list(points)
    a, b = points[0], points[-1]
    best, idx = -1.0, 0
    for i in range(1, len(points) - 1):
        d = _point_segment(points[i][1], points[i][2], a[1], a[2], b[1], b[2])
        if d > best:
            best, idx = d, i
    if best <= tol:
        return [a, b]
    return _recursive(points[: idx + 1], tol)[:-1] + _recursive(points[idx:], tol)


def test_matches_recursive_version(spark):
    rows = []
    for line in (1, 2):
        for s in range(60):
            x = s * 7.0
            y = 25.0 * math.sin(s / (3.0 + line)) + (4.0 if s % 5 == 0 else 0.0)
            rows.append((line, s, x, y))
    # a line with a repeated vertex and one with only two vertices
    rows += [(3, 0, 0.0, 0.0), (3, 1, 0.0, 0.0), (3, 2, 50.0, 30.0), (3, 3, 100.0, 0.0)]
    rows += [(4, 0, 0.0, 0.0), (4, 1, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "line int, seq int, x double, y double")
    got = {
        (r["line"], r["seq"]) for r in simplify_lines(df, ["line"], tolerance=10.0).collect()
    }
    want = set()
    for line in (1, 2, 3, 4):
        pts = sorted((s, x, y) for (ln, s, x, y) in rows if ln == line)
        want |= {(line, p[0]) for p in _recursive(pts, 10.0)}
    assert got == want
