"""Courses that pass a place more than once, and replays of races on them."""

from __future__ import annotations

import pytest

from cairn.plans import courses
from tests.race import METRES


def test_each_station_takes_the_pass_of_its_mileage(spark, loop_dir):
    assert courses.stitch_calibrated_routes(spark, loop_dir).count() == 0
    route = courses.calibrate_looped_courses(spark, loop_dir).orderBy("vseq").collect()
    assert [r["vseq"] for r in route] == list(range(1, len(route) + 1))
    for r in route:
        assert r["x"] == pytest.approx(METRES * min(r["m"], 10 - r["m"]), abs=1e-6)
    assert (route[0]["m"], route[-1]["m"], len(route)) == (0.0, 10.0, 21)


def test_courses_without_loops_are_calibrated_as_before(spark, race_dir):
    plain, looped = (sorted(map(tuple, f(spark, race_dir).collect())) for f in (courses.stitch_calibrated_routes, courses.calibrate_looped_courses))
    assert plain == looped and plain
