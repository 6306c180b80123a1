"""Reading elapsed-time text the way timing crews type it."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.functions.durations import duration_seconds, is_unreadable


def test_duration_layouts(spark):
    rows = [
        ("31:02:13", 31 * 3600 + 2 * 60 + 13),
        ("  7:05:00 ", 7 * 3600 + 5 * 60),
        ("1:05", 3600 + 5 * 60),
        ("1 day 07:02:13", 24 * 3600 + 7 * 3600 + 2 * 60 + 13),
        ("2 days 00:00:01", 48 * 3600 + 1),
        ("--", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want long")
    got = df.select("want", duration_seconds(F.col("t")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["want"]


def test_unreadable_is_flagged_but_missing_is_not(spark):
    df = spark.createDataFrame([("abc",), ("12:3x:00",), ("--",), ("",), (None,), ("3:00:00",)], "t string")
    flags = [r[0] for r in df.select(is_unreadable(F.col("t"))).collect()]
    assert flags == [True, True, False, False, False, False]


def test_typed_times_are_catalogued(spark, tmp_path):
    from cairn.plans import results
    from tests.race import frame, result

    # Made-up fields, some with odd white space and capitals.
    typed = {
        "1 day": 86400, "35.5 HOURS": 127800, " 31:02:13\t": 111733, "31:02:13": 111733, "7:05": 25500, "1 Day  07:02:13": 111733,
        "2 days 1:00": 176400, "90 minutes": 5400, "1 second": 1, "12:60": None, "soon": None, "1:2": None, ".5 hours": None, "1 day ": 86400,
        "٣:00": None, "": None, "--": None, " ": None,
    }
    rows = [(*result(13, k, None)[:-1], text) for k, text in enumerate(typed)]
    frame(spark, "race_results", rows + rows[:3]).write.parquet(f"{tmp_path}/race_results.parquet")
    found = {r["time_text"]: (r["seconds"], r["uses"]) for r in results.typed_time_catalogue(spark, str(tmp_path)).collect()}
    expected = {}
    for text, seconds in typed.items():
        tidy = " ".join(text.lower().split())
        if tidy not in ("", "--"):
            expected[tidy] = seconds, expected.get(tidy, (0, 0))[1] + 1
    assert found == expected
