"""Shared Spark session and test-table folder for the test suite."""

from __future__ import annotations

import os

import pytest

from cairn.session import build_session
from tests.race import METRES, even, write_race


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cairn-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def race_dir(spark, tmp_path_factory) -> str:
    """Tables of a small made-up race."""
    return write_race(spark, str(tmp_path_factory.mktemp("race")))


@pytest.fixture(scope="session")
def loop_dir(spark, tmp_path_factory) -> str:
    """A made-up out-and-back course: five miles east and back, past the same station on both ways."""
    out = [k * METRES / 2 for k in range(11)]
    line = ", ".join(f"{x} 50" for x in [*out, *out[-2::-1]])
    places = [(0, "Start", 0.0, 0.0), (1, "Ford", 2.0, 2.0), (2, "Turn", 5.0, 5.0), (3, "Ford", 8.0, 2.0), (4, "Finish", 10.0, 0.0)]
    return write_race(
        spark, str(tmp_path_factory.mktemp("loop")),
        route_features=[(1, 1, 1, f"LINESTRING ({line})")],
        aid_stations=[(1, seq, name, miles, place * METRES, 58.0) for seq, name, miles, place in places],
        race_results=[(11, 4, *even(11, 4, 36000)[2:9], "2:00:00", "5:00:00", "8:00:00", *[None] * 12, "10:00:00")],
    )
