"""Lines that other documents hold already: menus, banners, licence lines.

An index says which document was the first to hold a line. It grows by batches and is
kept as runs in levels: a batch adds one small run, and when a level has ``FANOUT`` runs
they are merged into one run of the next level. So each line's hash is rewritten only a
few times, however many batches come, and a new batch is compared with a handful of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.sources.tables import read_table

# Shortest line, in characters after stripping, that counts as a repeat.
SHORTEST_LINE = 10
# Runs of one level before they are merged.
FANOUT = 3
# Batches that a whole table is added in.
BATCHES = 4
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A line is known by two hashes, 128 bits together.
KEY = ["hash_1", "hash_2"]


class LineRuns:
    """For each line seen so far, the smallest key of the first batch that held it."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def holders(self) -> DataFrame | None:
        """All runs as one table of ``hash_1``, ``hash_2`` and ``holder``; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the lines (``hash_1``, ``hash_2``, ``row_key``) of a batch that no run holds yet."""
        new = lines.where("row_key is not null").groupBy(KEY).agg(F.min("row_key").alias("holder"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run.hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._sorted(new))
        for depth, level in enumerate(self.levels):
            if len(level) == FANOUT:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._sorted(reduce(DataFrame.unionAll, level)))
                level.clear()

    @staticmethod
    def _sorted(run: DataFrame) -> DataFrame:
        return stored(run.repartition(*map(F.col, KEY)).sortWithinPartitions(*KEY))


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _batches(lines: DataFrame, count: int) -> list[Column]:
    """Conditions that cut a table into ranges of about as many keys each, in ascending order."""
    cuts = lines.approxQuantile("row_key", [i / count for i in range(1, count)], 0.01)
    cuts = sorted({int(x) for x in cuts})
    low = [None, *cuts]
    high = [*cuts, None]
    key = F.col("row_key")
    return [
        (F.lit(True) if a is None else key > a) & (F.lit(True) if b is None else key <= b)
        for a, b in zip(low, high, strict=True)
    ]


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Drop lines that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``n_lines`` and ``n_dropped`` (long) and ``text``, the other lines
    joined by newlines. Lines are equal if they are so without white space at both ends and
    without regard to A-Z or a-z; lines under ``SHORTEST_LINE`` characters always stay, and
    so do all lines of the first document that holds them. Null and empty texts are one
    empty line. Rows with one ``doc_id`` are one document. Rows without ``doc_id`` lose the
    lines that others hold, but take none from them.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    split = keyed.select(F.col("doc_id").alias("row_key"), "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = split.withColumn("line", _key(F.col("line"))).where(F.length("line") >= SHORTEST_LINE)
    hashes = F.xxhash64("line").alias(KEY[0]), F.xxhash64(F.lit(1), "line").alias(KEY[1])
    lines = stored(line.select("row_key", "row", "line_no", *hashes))
    runs = LineRuns()
    # In ascending order of keys, so that the first holder has the smallest key.
    for batch in _batches(lines, BATCHES):
        runs.add(lines.where(batch))
    repeats = lines.join(runs.holders(), KEY).where(~F.col("holder").eqNullSafe(F.col("row_key")))
    # A sorted list of positions for each document, turned into a flag for each line.
    dropped = repeats.groupBy("row").agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    joined = keyed.join(dropped, "row", "left").withColumn("lines", F.split("text", "\n"))
    none = F.array().cast("array<int>")
    gaps = F.expr(
        "transform(dropped, (d, i) -> slice(lines, if(i = 0, 0, dropped[i - 1] + 1) + 1,"
        " d - if(i = 0, 0, dropped[i - 1] + 1)))"
    )
    rest = F.expr("slice(lines, element_at(dropped, -1) + 2, size(lines))")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.concat(F.flatten(gaps), rest), "\n")
    )
    return joined.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.coalesce("dropped", none)).cast("long").alias("n_dropped"),
        kept.alias("text"),
    )


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each document loses, with a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
