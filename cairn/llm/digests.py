"""Exact duplicates: a lasting index of text digests, bucketed and sorted by digest.

A crawl arrives in batches. The index holds one row for each distinct text seen so far,
so a new batch needs one sort-merge anti-join to tell new texts from known ones, and the
index side of that join is neither shuffled nor sorted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import keep_rows, shared_folder
from cairn.sources.tables import read_table

# Buckets of a new index. Each bucket of an index over 10**11 texts holds about 10**8 rows.
BUCKETS = 64


class DigestIndex:
    """Distinct texts by digest, each with the key of the row that stays and its copies.

    The files below ``path`` outlive the session. Bucketed tables need a name in the catalog,
    so a session that opens an index again gives them one: ``name``.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, key_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id {key_type}, group_size BIGINT) USING parquet"
            f" CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def groups(self) -> DataFrame:
        """The rows of the index."""
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a batch (``text_sha256``, ``keep_id``, ``group_size``) not yet known."""
        new = digests.join(self.groups().hint("merge"), "text_sha256", "left_anti")
        new = new.select("text_sha256", "keep_id", "group_size").repartition(self.buckets, "text_sha256")
        new.write.insertInto(self.name)


def with_digest(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_sha256``, the lowercase hex SHA-256 of the UTF-8 text; null counts as empty."""
    return documents.withColumn("text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def find_copies(documents: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the texts of ``documents`` to the index and say of each row which row stays.

    Returns ``key``, ``keep_id``, ``group_size`` (rows with this text in the batch that
    brought it), ``kept`` and ``text_sha256``. Of equal texts within a batch the row with
    the largest key stays; a text that an earlier batch held keeps that batch's row. Null
    and empty texts are equal. Rows that repeat the kept key with the same text are all
    marked kept, since nothing tells them apart. A group of any size is counted before the
    shuffle, and adaptive execution may split its rows when they are joined.
    """
    digests = with_digest(documents.select(key, text), text).select(key, "text_sha256")
    index.add(digests.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size")))
    # Read as plain files: a bucketed side would keep a large group's rows in one task.
    groups = index.spark.read.schema(index.groups().schema).parquet(index.path)
    return digests.join(groups, "text_sha256").select(
        key,
        "keep_id",
        "group_size",
        F.coalesce(F.col(key) == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def new_index(spark: SparkSession, key_type: str = "bigint") -> DigestIndex:
    """An empty index in the shared folder, under a name that no other run uses."""
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", shared_folder(spark), key_type)


def copies_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say of every document which one of its exact copies stays, starting from an empty index."""
    return find_copies(read_table(spark, data_dir, "documents"), new_index(spark))


def drop_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, with all its columns."""
    row = F.xxhash64("doc_id", "text_sha256")
    found = find_copies(documents, new_index(spark)).where("kept").select(row.alias("row"))
    return keep_rows(with_digest(documents), found, row).select(documents.columns)
