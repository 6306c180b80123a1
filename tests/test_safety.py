"""Crossing courses, stretches to search, trackers without a bib, and pieces of lines, on small made-up data."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cairn.operators.crossings import crossings
from cairn.operators.lines import along, segments, slices
from cairn.plans import base, safety
from tests.race import METRES, even, ping, race_pings, write_race


def plain_crossings(parts: list[tuple]) -> set[tuple]:
    def side(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    found = set()
    for (i, a, b), (k, c, d) in combinations(sorted(parts), 2):
        if side(c, a, b) * side(d, a, b) < 0 and side(a, c, d) * side(b, c, d) < 0:
            found.add((*i, *k))
    return found


def test_crossings_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for line in range(4):
        x, y = 0.0, 0.0
        for seq in range(60):
            rows.append((1, line, seq, x, y))
            # Short and very long steps, some upright or level, on whole metres so that ends often touch.
            reach = rng.choice([20, 150, 3000])
            x, y = x + rng.choice([0, rng.randint(-reach, reach)]), y + rng.choice([0, rng.randint(-reach, reach)])
    rows += [(2, 9, 0, -5000.0, -5000.0), (2, 9, 1, 5000.0, 5001.0)]
    vertices = spark.createDataFrame([tuple(map(float, r[3:])) + r[:3] for r in rows], "x double, y double, srid long, line long, seq long")
    seg = segments(along(vertices, ["srid", "line"], ["seq"]), ["srid", "line"], ["seq"])
    parts = [((a[1], a[2]), a[3:], b[3:]) for a, b in zip(rows, rows[1:], strict=False) if a[:2] == b[:2] == (1, a[1])]
    found = crossings(seg, "srid", ["line", "seq"]).collect()
    pairs = [(r["a_line"], r["a_seq"], r["b_line"], r["b_seq"]) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == plain_crossings(parts) and len(pairs) > 50


def test_a_course_that_crosses_itself(spark, tmp_path):
    folder = write_race(spark, str(tmp_path), route_features=[(1, 1, 1, "LINESTRING (0 0, 100 0, 100 100, 50 100, 50 -50)")])
    rows = safety.course_crossings(spark, folder).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 1, 1, 4, 50.0, 0.0, 50.0, 350.0)]


def test_pieces_between_any_two_places(spark):
    # One vertex is repeated.
    points = [(1, k, x, 2 * x) for k, x in enumerate([0.0, 10.0, 20.0, 20.0, 30.0])]
    line = along(spark.createDataFrame(points, "id long, seq long, x double, z double").selectExpr("*", "0D y"), ["id"], ["seq"])
    asked = [(1, 1, 5.0, 25.0), (1, 2, 10.0, 20.0), (1, 3, 12.0, 13.0), (1, 4, -7.0, 99.0), (1, 5, 4.0, 4.0), (1, 6, 9.5, 30.0), (2, 7, 0.0, 1.0)]
    ranges = spark.createDataFrame(asked, "id long, piece long, from_d double, to_d double")

    def pieces(gap: float) -> dict[int, list[float]]:
        found: dict[int, list[float]] = {}
        for r in slices(line, ranges, ["id"], ["piece"], gap).orderBy("piece", "vseq").collect():
            places = found.setdefault(r["piece"], [])
            places.append(r["x"])
            assert (r["vseq"], r["z"], r["d"]) == (len(places), 2 * r["x"], r["x"])
        return found

    whole = {1: [5, 10, 20, 20, 25], 2: [10, 20], 3: [12, 13], 4: [0, 10, 20, 20, 30], 6: [9.5, 10, 20, 20, 30]}
    assert pieces(0.0) == whole
    assert pieces(0.5) == {**whole, 6: [9.5, 20, 20, 30]}


def test_stretches_lead_from_the_last_known_place_to_the_next_station(spark, tmp_path):
    # Bib 20 was last seen beyond Saddle; bib 21 was timed at Creek after its last fix.
    feed = [ping(k, 13, 20, 10000 * k, 0.75 * k) for k in range(1, 9)] + [ping(50, 13, 20, 88000, 6.5), ping(60, 13, 21, 20000, 2.0)]
    folder = write_race(spark, str(tmp_path), tracker_pings=[*race_pings(), *reversed(feed), feed[-2]])
    found: dict[int, list] = {}
    for r in safety.search_stretches(spark, folder).orderBy("bib", "vseq").collect():
        found.setdefault(r["bib"], []).append(r)
        assert r["x"] == pytest.approx(r["m"] * METRES) and r["vseq"] == len(found[r["bib"]])
    miles = {bib: [pytest.approx(r["m"]) for r in rows] for bib, rows in found.items()}
    assert miles == {20: [6.5 + k / 2 for k in range(8)], 21: [3 + k / 2 for k in range(7)]}


def test_a_tracker_without_a_bib_finds_its_runner(spark, tmp_path):
    finish = 126000 + 600 * 5 + 780
    carried = [ping(8000 + k, 13, None, 7200 * k, 10 * 7200 * k / finish) for k in range(1, 19)] + [ping(8100, 13, None, finish, 10.02)]
    folder = write_race(spark, str(tmp_path), tracker_pings=[*[p for p in race_pings() if p[0] != 9004], *carried])
    row, = safety.identify_unpaired_trackers(spark, folder).collect()
    # Bibs 1 to 4 have trackers; bib 6 was 180, 360 and 600 seconds behind bib 5.
    assert (row["edition_id"], row["device"], row["bib"]) == (13, "TRK-NONE", 5)
    assert row["misfit_s"] < 2 and row["next_misfit_s"] == pytest.approx(360, abs=2)


def test_runners_are_numbered_by_edition_and_bib(spark, tmp_path):
    bibs = [(e, b) for e in (11, 12, 13) for b in (1, 4095, 4096, 9000)]
    folder = write_race(spark, str(tmp_path), race_results=[even(e, b, 130000) for e, b in reversed(bibs)])
    rows = base.runners(spark, folder).select("runner_id", "edition_id", "bib").orderBy("runner_id").collect()
    assert [tuple(r) for r in rows] == [(k, *key) for k, key in enumerate(bibs, 1)]


def test_trackers_stay_with_their_messages(spark, race_dir):
    plan = safety.identify_unpaired_trackers(spark, race_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Placed messages keep their device; none is looked up again by number.
    assert "Join Inner, (ping_id#" not in plan
