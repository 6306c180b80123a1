"""Access to the race tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Loaded(NamedTuple):
    """A cleaned table together with the input rows set aside while cleaning it."""

    clean: DataFrame
    quarantine: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))
