"""Nearest points, 3D length and stored stages on small made-up routes."""

from __future__ import annotations

import math
import re

import pytest

from cairn.functions.text import fold_text
from cairn.operators.lines import along, segments
from cairn.operators.nearest import nearest_points
from cairn.plans import base, courses, pings


def test_each_point_is_answered_once(spark):
    line = spark.createDataFrame([(1, k, 100.0 * k, 0.0) for k in range(20)], "course_id long, seq long, x double, y double")
    seg = segments(along(line, ["course_id"], ["seq"]), ["course_id"])
    # Near and far points, with and without a runner.
    points = [(1, k, bib, 950.0, y) for k, (bib, y) in enumerate([(7, 10.0), (None, 10.0), (7, 9000.0), (None, 9000.0)])]
    frame = spark.createDataFrame(points, "course_id long, ping_id long, bib int, qx double, qy double")
    found = {r["ping_id"]: r for r in nearest_points(seg, frame, ["course_id"], ["ping_id", "bib"]).collect()}
    assert nearest_points(seg, frame, ["course_id"], ["ping_id", "bib"]).count() == 4
    assert [found[k]["dist"] for k in range(4)] == [10.0, 10.0, 9000.0, 9000.0]
    assert all(r["pos"] == pytest.approx(950.0) for r in found.values())


def test_pairs_of_points_and_near_segments_are_no_rows(spark):
    line = spark.createDataFrame([(1, k, 100.0 * k, 0.0) for k in range(20)], "course_id long, seq long, x double, y double")
    seg = segments(along(line, ["course_id"], ["seq"]), ["course_id"])
    # Two points near the line and one far off it.
    distances = [10.0, 200.0, 9000.0]
    frame = spark.createDataFrame([(1, k, 950.0, y) for k, y in enumerate(distances)], "course_id long, ping_id long, qx double, qy double")
    near = nearest_points(seg, frame, ["course_id"], ["ping_id"])
    assert [r["dist"] for r in near.orderBy("ping_id").collect()] == distances
    # The best of a cell's segments is found without grouping rows by cell.
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate" in step and "cx#" in step and "min(" in step]


def test_places_on_long_lines_are_the_nearest(spark):
    # A winding line of many blocks of segments.
    xy = [(20.0 * k, 700.0 * math.sin(k / 40)) for k in range(1500)]
    line = spark.createDataFrame([(1, k, x, y) for k, (x, y) in enumerate(xy)], "course_id long, seq long, x double, y double")
    seg = segments(along(line, ["course_id"], ["seq"]), ["course_id"])
    points = [(1, k, 1499.0 * k, 300.0 * (k % 9) ** 2 - 4000.0) for k in range(22)]
    frame = spark.createDataFrame(points, "course_id long, ping_id long, qx double, qy double")

    def apart(x: float, y: float, k: int) -> float:
        (x0, y0), (x1, y1) = xy[k : k + 2]
        u = min(1.0, max(0.0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / ((x1 - x0) ** 2 + (y1 - y0) ** 2)))
        return math.hypot(x - x0 - u * (x1 - x0), y - y0 - u * (y1 - y0))

    near = nearest_points(seg, frame, ["course_id"], ["ping_id"])
    found = {r["ping_id"]: r["dist"] for r in near.collect()}
    assert found == pytest.approx({k: min(apart(x, y, s) for s in range(len(xy) - 1)) for _, k, x, y in points})
    # The distances of a cell's segments are no condition of a join, which would measure them twice.
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Join " in step and "array_min" in step]


def test_only_the_latest_fix_of_each_runner_is_placed(spark, race_dir, monkeypatch):
    placed, place = [], pings.snap
    monkeypatch.setattr(pings, "snap", lambda seg, fixes, *more: placed.append(fixes) or place(seg, fixes, *more))
    found = pings.latest_runner_positions(spark, race_dir).count()
    assert found == placed[0].count() > 0


@pytest.mark.parametrize("job", [
    pings.snap_pings_to_course, pings.ping_station_passages, pings.split_vs_ping_check, pings.off_course_pings, pings.schedule_deviation,
])
def test_messages_move_to_their_cell_alone(spark, race_dir, job):
    found = job(spark, race_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    by_message = [step for step in plan.splitlines() if re.search(r"Aggregate \[ping_id#\d+L\],|Join Inner, \(ping_id#", step)]
    assert not by_message
    assert found.count() == found.distinct().count()


@pytest.fixture(scope="module")
def flat_dir(spark, tmp_path_factory) -> str:
    """A straight course over three pixels, of which the middle one has no height."""
    folder = str(tmp_path_factory.mktemp("routes"))

    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("courses", [(1, 1, "A", 1.0, 26915)], "course_id long, area_id long, course_name string, official_miles double, srid int")
    write("route_features", [(1, 1, 1, "LINESTRING (5 5, 15 5, 25 5)")], "feature_id long, course_id long, feature_no int, geom_wkt string")
    write(
        "dem_grids",
        [(1, 0.0, 10.0, 10.0, 3, 1, 26915, -9999.0)],
        "area_id long, origin_x double, origin_y double, pixel_size double, width int, height int, srid int, nodata double",
    )
    write("dem_cells", [(1, 0, 0, 100.0), (1, 1, 0, -9999.0), (1, 2, 0, 115.0)], "area_id long, px int, py int, z float")
    return folder


def test_the_3d_line_skips_vertices_without_height(spark, flat_dir):
    row = courses.course_elevation_profile(spark, flat_dir).first()
    assert row["length_m"] == 20.0
    assert row["length_3d_m"] == pytest.approx(math.hypot(20, 15))
    assert (row["vertices"], row["no_height"], row["gain_ft"]) == (3, 1, None)


def test_a_stage_is_stored_once_and_made_again_for_new_files(spark, flat_dir):
    first = base.course_line(spark, flat_dir)
    assert first.inputFiles() == base.course_line(spark, flat_dir).inputFiles()
    assert first.count() == 2
    more = spark.createDataFrame([(2, 1, 2, "LINESTRING (25 5, 26 5)")], "feature_id long, course_id long, feature_no int, geom_wkt string")
    more.write.mode("append").parquet(f"{flat_dir}/route_features.parquet")
    assert base.course_line(spark, flat_dir).count() > 2


def test_names_are_folded_in_all_scripts():
    assert fold_text("  Ｊosé ŁÜ ﬁ ") == "jose łu fi"
    assert fold_text(None) is None
