"""Fixes matched to a course that leads past the same places twice."""

from __future__ import annotations

from cairn.plans import pings, results
from tests.race import METRES, ping, write_race


def test_a_wild_fix_does_not_hold_the_runner(spark, loop_dir, tmp_path):
    # A made-up runner, an hour a mile, out to mile 5 and back; one fix falls miles ahead, one far off the course.
    rows = [ping(k, 11, 4, 3600 * k, min(k, 10 - k)) for k in range(1, 10)]
    wild = [ping(20, 11, 4, 9000, 4.9), ping(21, 11, 4, 9500, 2.6, y=5000.0), ping(22, 11, 4, 3660, 0.99)]
    tables = {n: [tuple(r) for r in spark.read.parquet(f"{loop_dir}/{n}.parquet").collect()] for n in ("route_features", "aid_stations", "race_results")}
    data_dir = write_race(spark, str(tmp_path / "race"), tracker_pings=rows + wild, **tables)
    found = {r["ping_id"]: r["matched_mile"] for r in pings.map_match_pings(spark, data_dir).collect()}
    assert found.pop(20) is None and found.pop(21) is None
    assert round(found.pop(22), 3) == 1.0
    assert {k: round(v, 6) for k, v in found.items()} == {k: float(k) for k in range(1, 10)}


def test_names_lose_all_white_space_around_them(spark, tmp_path):
    rows = [(1, 0, "\tStart ", 0.0, 0.0, 0.0), (1, 1, " The\tEnd \n", 1.0, METRES, 0.0)]
    data_dir = write_race(spark, str(tmp_path), aid_stations=rows)
    assert [(r["station_name"], r["name_key"]) for r in results.load_aid_stations(spark, data_dir).orderBy("seq").collect()] == [
        ("Start", "start"), ("The\tEnd", "the\tend")
    ]
