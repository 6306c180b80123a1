"""Reply trees formatted as conversations.

A message may have several replies, so a thread is a tree, and each way from its root to
a leaf is a conversation. The best-scored ways of each tree, as many as wanted, become
training texts, each with a mask of the characters a model learns from: those of the
assistant's messages.

Trees may be deep, so ways are followed by doubling: each round joins the table of jumps
with itself and makes the jumps twice as long. A tree of depth d takes log2(d) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored

# Control strings of the template. All begin with OPENING, which no escaped text holds.
OPENING = "<|"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, also where there are some already."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    parts = text.split("|")
    for i, part in enumerate(parts[:-1]):
        if part.endswith("\\") and part.rstrip("\\").endswith("<"):
            parts[i] = part[:-1]
    return "|".join(parts)


def choose_paths(messages: DataFrame, ways: int | None = 1) -> DataFrame:
    """Keep the messages on the best ``ways`` through each tree, or on all if None.

    Adds ``leaf``, the last ``message`` of the way, and ``depth`` from 1. A message that several
    ways share stands once in each.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent`` (null at a
    root), ``score`` and any other columns. A way counts by the sum of its scores, null as
    0; of equal ways the longer stays, then the one whose leaf has the largest ``message``.
    The ways of a tree of several roots are ranked together. Messages whose ancestors are missing or form a
    ring belong to no way from a root and are left out.
    """
    start = messages.select(
        "tree", "message", F.col("parent").alias("above"), F.coalesce("score", F.lit(0.0)).alias("sum"), F.lit(1).cast("long").alias("steps")
    )
    jumps = [stored(start)]
    left, before = jumps[-1].where("above is not null").count(), None
    # Once a round reaches no more roots, only rings are left.
    while left and left != before:
        upper = jumps[-1].select(
            "tree", F.col("message").alias("above"), F.col("above").alias("next"), F.col("sum").alias("more"), F.col("steps").alias("further")
        )
        far = jumps[-1].join(upper, ["tree", "above"], "left")
        # A missing ancestor ends the way outside any root.
        lost = F.col("above").isNotNull() & F.col("further").isNull()
        jumps.append(
            stored(
                far.where(~lost).select(
                    "tree",
                    "message",
                    F.col("next").alias("above"),
                    (F.col("sum") + F.coalesce("more", F.lit(0.0))).alias("sum"),
                    (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
                )
            )
        )
        left, before = jumps[-1].where("above is not null").count(), left
    parents = start.select("tree", F.col("above").alias("message"))
    rooted = jumps[-1].where("above is null")
    leaves = rooted.join(parents, ["tree", "message"], "left_anti")
    if ways is not None:
        ranked = Window.partitionBy("tree").orderBy(F.desc("sum"), F.desc("steps"), F.desc("message"))
        leaves = leaves.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= ways)
    # From the leaf upwards, the longest jumps first, every ancestor is reached.
    way = leaves.select("tree", F.col("message").alias("leaf"), "message")
    for jump in reversed(jumps):
        above = way.join(jump.where("above is not null"), ["tree", "message"])
        way = stored(way.unionAll(above.select("tree", "leaf", F.col("above").alias("message"))).distinct())
    way = way.join(rooted.select("tree", "message", F.col("steps").alias("depth")), ["tree", "message"])
    return messages.join(way, ["tree", "message"])


def format_replies(messages: DataFrame, ways: int | None = 1) -> DataFrame:
    """Format each of the best ``ways`` through each tree, or all if None, as one conversation.

    ``messages`` as for ``choose_paths``, with ``role`` and ``text``; null counts as empty.
    Returns ``tree``, ``leaf``, ``formatted`` and ``trained``: an array of (start, length) in code
    points of ``formatted``, one for each message of the assistant, in order.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    turns = choose_paths(messages, ways).select(
        "tree", "leaf", "depth", F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"), (F.col("role") == TRAINED_ROLE).alias("learn")
    )
    ahead = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(ahead), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("at").cast("int").alias("start"), F.length("body").alias("length"))
    grouped = placed.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("trained"),
    )
    return grouped.select("tree", "leaf", F.array_join(F.col("turns.turn"), "").alias("formatted"), "trained")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of each turn of a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def digest_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and return counts and digests of their turns and trained text.

    ``formatted`` has ``key``, ``formatted`` and ``trained``. Digests are lowercase hex
    SHA-256: of role, newline, text, newline for each turn, and of all trained text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in spans)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                rows.append((name, len(turns), digests[0], len(loss), digests[1], len(text)))
            names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kind = formatted.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(key, "formatted", "trained").mapInArrow(read, schema)


def thread_of(conversations: DataFrame) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into trees in which each row answers the one before.

    Rows with equal ``turn`` follow each other by role, then text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = conversations.withColumn("tree", F.struct("conv_id")).withColumn("message", F.row_number().over(order))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return rows.select("tree", "message", parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def digests_of_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation of a table, read it back and return its counts and digests."""
    formatted = format_replies(thread_of(conversations))
    return digest_conversations(formatted.select("tree.conv_id", "formatted", "trained"))
