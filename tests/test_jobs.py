"""Jobs over the stored tables, checked for internal consistency."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cairn.plans import courses, pings, results


def test_fastest_finishers_are_ranked(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = results.fastest_finishers(spark, d).orderBy("edition_id", "place").collect()
    assert rows
    by_edition = {}
    for r in rows:
        by_edition.setdefault(r["edition_id"], []).append(r)
    for group in by_edition.values():
        assert len(group) <= 10
        times = [r["finish_s"] for r in group]
        assert times == sorted(times)


def test_results_keep_one_row_per_bib(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    clean = results.load_race_results(spark, d)
    dup = clean.where(F.col("bib").isNotNull()).groupBy("edition_id", "bib").count().where("count > 1")
    assert dup.count() == 0


def test_edition_summary_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for r in results.edition_summary(spark, d).collect():
        assert 0 <= r["finishers"] <= r["starters"]


def test_ping_quality_counts_add_up(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "tracker_pings.parquet"))
    report = pings.ping_quality_report(spark, d)
    assert report.agg(F.sum("rows")).first()[0] == raw.count()


def test_course_profile_lengths(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for r in courses.course_elevation_profile(spark, d).collect():
        assert r["length_3d_m"] > 0 and r["length_m"] > 0
