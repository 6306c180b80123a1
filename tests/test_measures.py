"""Places at whole levels of a measure, on small made-up lines."""

from __future__ import annotations

import pytest

from cairn.operators.lines import along
from cairn.operators.measures import places_at_levels
from cairn.plans import courses


def test_crossings_vertices_and_level_stretches_count_once(spark):
    heights = [-60, 0, 60, 50, 50, 50, 120, 50, 49, -50, -50, -100, 200]
    rows = [(1, k, 10.0 * k, 3.0, float(z)) for k, z in enumerate(heights)] + [(2, 0, 0.0, 0.0, 100.0), (3, 0, 0.0, 0.0, 1.0)]
    line = along(spark.createDataFrame(rows, "k long, seq long, x double, y double, z double"), ["k"], ["seq"])
    found = {}
    for r in places_at_levels(line, ["k"], "z", 50).orderBy("k", "level", "place_no").collect():
        assert r["x"] == pytest.approx(r["d"])
        found.setdefault((r["k"], r["level"]), []).append(round(r["d"], 4))
    assert found == {
        (1, -2): [110.0],
        (1, -1): [1.6667, 90.0, 111.6667],
        (1, 0): [10.0, 84.9495, 113.3333],
        (1, 1): [18.3333, 30.0, 70.0, 115.0],
        (1, 2): [57.1429, 62.8571, 116.6667],
        (1, 3): [118.3333],
        (1, 4): [120.0],
        (2, 2): [0.0],
    }


def test_height_lines_of_a_course(spark, race_dir):
    rows = courses.contour_crossings(spark, race_dir).orderBy("height_m").collect()
    # The ground rises by a metre each hundred metres, from 300 to 461.
    assert [(r["height_m"], r["place_no"]) for r in rows] == [(300, 1), (350, 1), (400, 1), (450, 1)]
    assert rows[0]["distance_m"] == 0
