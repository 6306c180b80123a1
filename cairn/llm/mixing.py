"""Mixing of sources to target weights, with DataFrame functions only.

A mix states what share of the training words each source gives. Small sources repeat,
up to a limit, and large ones are cut. Each row gets a random key from its hash; within
a source, rows are taken in key order until the budget is used up, so the choice is
uniform and a rerun makes the same one. The keys are uniform, so equal ranges of keys
split even the largest source into even parts: sums by range give each range the count of
words before it, and only the rows of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.sources.tables import read_table

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
# A source gives at most so many times its own words.
MOST_EPOCHS = 3
# Each source's rows are split by key into 2**RANGE_BITS parts.
RANGE_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def set_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    All targets are a common level times the source's weight, cut at ``epochs`` times its
    size, and add up to the size of all sources. That is where resharing any excess by
    weight ends. The level follows from sorting the sources by the level at which each
    is cut; sources are few, so that one sort is small.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * epochs)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = limits.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / F.sum("weight").over(onward),
    )
    # The first source that its level doesn't reach the limit of sets the level for the rest.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
    common = free.over(everything)["level"]
    return levels.select("source", "source_size", F.least(F.col("most").cast("double"), common * F.col("weight")).alias("target"))


def mix_sources(rows: DataFrame) -> DataFrame:
    """Decide how many words the mix takes of each row of ``row_key``, ``source`` and ``size``.

    Adds ``source_size``, ``target`` and ``taken`` (long). Every row of a source is taken
    whole as often as the target holds the source; the rest of the target is taken in the
    order of the random keys, and the row at its end gives only the words still needed.
    So a source's taken words miss its target by less than one. Null is a source of its own. Rows of
    size 0 are taken 0 times; equal keys are ordered by size, and an empty table gives an
    empty result. Other columns stay.
    """
    keyed = rows.withColumn("_random", F.xxhash64("row_key", F.lit(7)))
    keyed = keyed.withColumn("_range", F.shiftright("_random", 64 - RANGE_BITS))
    # One null-safe name for each source, as joins and equality drop null.
    keyed = keyed.withColumn("_name", F.struct("source"))
    ranges = keyed.groupBy("_name", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("_name").agg(F.sum("_words").alias("source_size"))
    targets = set_targets(sizes.select("_name.source", "source_size"))
    parts = ranges.join(targets.withColumn("_name", F.struct("source")).drop("source"), "_name").drop("_words")
    within = Window.partitionBy("_name", "_range").orderBy("_random", "row_key", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["_name", "_range"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("_before") - F.col("_at")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.withColumn("taken", taken.cast("long")).drop("_random", "_range", "_name", "_before", "_at")


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: how many words of each one the training set takes."""
    size = count_words(F.col("text")).alias("size")
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("row_key"), "source", size)
    mixed = mix_sources(stored(documents))
    return mixed.select(F.col("row_key").alias("doc_id"), "size", "source_size", "target", "taken")


def apply_mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Return the mixed documents: each as often as it is taken whole, then cut where its budget ends.

    Documents are told apart by ``doc_id`` and text. Only the last document of a source is
    cut, after a word. A document taken twice stands in two rows.
    """
    row = F.xxhash64("doc_id", "source", "text")
    sizes = stored(documents.select(row.alias("row_key"), "source", count_words(F.col("text")).alias("size")))
    taken = mix_sources(sizes).where("taken > 0").dropDuplicates(["row_key"])
    taken = taken.select(F.col("row_key").alias("_row"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    # Words of each copy: whole ones first, then what is left.
    copies = F.expr("transform(sequence(0, (_taken - 1) div _size), i -> least(_size, _taken - i * _size))")
    copied = documents.withColumn("_row", row).join(taken, "_row").withColumn("_words", F.explode(copies))
    # Possessive, so that the matcher neither goes back nor nests calls on long texts.
    start = r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', _words, '}+'), 0)"
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(F.expr(start))
    return copied.withColumn("text", text).select(documents.columns)
