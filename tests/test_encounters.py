"""Cells in which the positions of runners meet, on made-up positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.plans import pings


def test_a_position_is_registered_in_few_cells_and_reaches_all_neighbours(spark):
    fixes = spark.range(2000).select(
        "id", F.timestamp_seconds(F.col("id") * 37).alias("fix_time"), (F.col("id") * 13.0).alias("x"), (F.col("id") * -7.0).alias("y")
    )
    cells = ["ct", "cx", "cy"]
    reached = pings.meeting_cells(fixes, reach=True)
    assert reached.groupBy("id").count().agg(F.max("count")).first()[0] <= 8
    moved = fixes.withColumn("x", F.col("x") + 50.0).withColumn("y", F.col("y") - 50.0).withColumn("fix_time", F.expr("fix_time + interval 60 seconds"))
    assert pings.meeting_cells(moved, reach=False).join(reached, ["id", *cells]).count() == 2000
