"""Tables that a job writes in the cluster's shared folder to cut its lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``, or below the warehouse if that is unset.

    Both are shared by the driver and all executors, so a table written there outlives
    any executor. The name is new at each call: no run reads what another has left.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/work"
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and return the table as read back."""
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep_rows(documents: DataFrame, kept: DataFrame, row: Column) -> DataFrame:
    """The rows of ``documents`` whose hash ``row`` stands in the ``row`` column of ``kept``, each hash once."""
    hashed = documents.withColumn("_row", row)
    found = hashed.join(kept.select(kept["row"].alias("_row")), "_row", "left_semi")
    return found.dropDuplicates(["_row"]).select(documents.columns)
