"""Stretches of a text that repeat the same few words over and over.

Generated and scraped text often falls into a loop: "and then and then and then ...". A
run is a stretch of consecutive words in which words ``period`` apart are identical. This
module finds all runs that are long enough and, on request of the caller, writes each text
with every run cut down to one turn of its loop.

Two suffixes of a text belong to one class of depth d when they share their first d words.
The classes are built from the deepest to the shallowest, by joining neighbours in the
suffix order with union-find. Each class keeps its positions in order. Where a join makes
two positions neighbours whose distance is at most their common prefix, the words between
them are a period, and the common prefix says where the run ends.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import Slice, find_words, mixed, slices, span_hashes, window_hashes

# A run has at least this many words and this many turns of its loop.
FEWEST_WORDS = 6
FEWEST_TURNS = 4

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _least_prefix(words: int, turns: int) -> int:
    """The shortest common prefix that the first two turns of a run can have."""
    return min(max(words, turns * period) - period for period in range(1, words + 1))


def _texts_with_loops(hashes: np.ndarray, rows: np.ndarray, width: int, turns: int) -> np.ndarray:
    """Rows of the texts that may hold a run, by their n-grams alone.

    Inside a run every n-gram comes again within one period. So a run lies in a stretch of
    coming-again n-grams that is long compared with the nearest return in it.
    """
    keys, first = window_hashes(hashes, rows, width)
    keys = keys ^ mixed(rows[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    place = first[order]
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    gap = np.zeros(len(hashes), np.int64)
    gap[place[again]] = place[again + 1] - place[again]
    found = np.flatnonzero(gap)
    if not len(found):
        return found
    begins = np.flatnonzero(np.diff(found, prepend=-2) > 1)
    lengths = np.diff(begins, append=len(found))
    nearest = np.minimum.reduceat(gap[found], begins)
    return np.unique(rows[found[begins[(turns - 1) * nearest <= lengths + width - 1]]])


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """The rank of each suffix, by sorting groups of equal prefixes at doubling lengths."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.flatnonzero(np.diff(words[order], prepend=-1))
    rank = np.empty(count, np.int64)
    rank[order] = np.repeat(heads, np.diff(heads, append=count))
    todo, step = order, 1
    while len(todo):
        after = todo + step
        following = np.where(after < count, rank[np.minimum(after, count - 1)] + 1, 0)
        key = rank[todo] * (count + 1) + following
        order = np.argsort(key, kind="stable")
        todo, key = todo[order], key[order]
        group = rank[todo]
        index = np.arange(len(todo))
        new = np.diff(key, prepend=-1) != 0
        old = np.diff(group, prepend=-1) != 0
        rank[todo] = group + np.maximum.accumulate(index * new) - np.maximum.accumulate(index * old)
        alone = new & np.append(new[1:], True)
        todo, step = todo[~alone], step * 2
    return rank


def _common_prefixes(words: list[int], rank: list[int], order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in the suffix order."""
    shared = [0] * len(words)
    words = [*words, -1]
    length = 0
    for start, place in enumerate(rank):
        if place:
            other = order[place - 1]
            while words[start + length] == words[other + length]:
                length += 1
            shared[place] = length
            length -= length > 0
        else:
            length = 0
    return shared


def _runs(words: np.ndarray, fewest: int, turns: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in an array of word numbers from 0."""
    rank = _suffix_order(words)
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    shared = np.array(_common_prefixes(words.tolist(), rank.tolist(), order.tolist()))
    joins = np.flatnonzero(shared >= _least_prefix(fewest, turns))
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    parent = list(range(len(words)))
    members: dict[int, list[int]] = {}
    # The first position seen of each run, by its end and period.
    found: dict[tuple[int, int], int] = {}

    def root(item: int) -> int:
        while parent[item] != item:
            parent[item] = parent[parent[item]]
            item = parent[item]
        return item

    def seed(left: int, right: int, prefix: int) -> None:
        period = right - left
        if period * (turns - 1) <= prefix:
            run = right + prefix, period
            if found.get(run, right) > left:
                found[run] = left

    for left, right, prefix in zip(order[joins - 1].tolist(), order[joins].tolist(), shared[joins].tolist(), strict=True):
        into, other = root(left), root(right)
        large = members.pop(into, None) or [into]
        small = members.pop(other, None) or [other]
        if len(large) < len(small):
            into, other, large, small = other, into, small, large
        parent[other] = into
        # Pairs of neighbours that come from different classes; those inside one were met before.
        last = -1
        for number, item in enumerate(small):
            spot = bisect_left(large, item)
            if spot and large[spot - 1] > last:
                seed(large[spot - 1], item, prefix)
            if spot < len(large) and (number + 1 == len(small) or small[number + 1] > large[spot]):
                seed(item, large[spot], prefix)
            last = item
        if len(small) * 16 > len(large):
            large = sorted(large + small)
        else:
            for item in small:
                insort(large, item)
        members[into] = large
    runs = ((start, end - start, period) for (end, period), start in found.items())
    return sorted((s, n, p) for s, n, p in runs if n >= max(fewest, turns * p))


def _runs_by_text(part: Slice, fewest: int, turns: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text of a slice that has any; words are numbered within their text."""
    words = find_words(part)
    hashes = span_hashes(part.data, words.starts, words.ends)
    texts = _texts_with_loops(hashes, words.rows, _least_prefix(fewest, turns), turns)
    chosen = np.flatnonzero(np.isin(words.rows, texts))
    if not len(chosen):
        return {}
    rows = words.rows[chosen]
    # Equal words of different texts differ, so that no common prefix leaves its text.
    numbers = np.unique(hashes[chosen] ^ mixed(rows.astype(np.uint64) + np.uint64(1)), return_inverse=True)[1]
    begins = np.searchsorted(rows, np.arange(len(part.bounds)))
    out = defaultdict(list)
    for start, length, period in _runs(numbers, fewest, turns):
        row = int(rows[start])
        out[row].append((start - int(begins[row]), length, period))
    return out


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that only repeat the first turn of a run."""
    words = text.split()
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [words[k] for k in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words)


def find_runs(
    documents: DataFrame, key: str = "doc_id", text: str = "text", fewest: int = FEWEST_WORDS, turns: int = FEWEST_TURNS
) -> DataFrame:
    """Return for each row its key, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start (a word number from 0), length and period in words of every stretch
    with at least ``fewest`` words and ``turns`` turns (2 or more) that no neighbouring word
    extends, in order. ``collapsed`` is the text with each run cut to its first turn and
    words joined by one space.

    One pass without a shuffle; texts are handled whole. A null, empty or blank text has no
    words and no runs. Rows with equal keys are handled each on its own, a null key stays
    null, and other columns are left out.
    """
    if turns < 2:
        raise ValueError("a run has at least two turns")
    kind = documents.schema[key].dataType.simpleString()
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                runs = _runs_by_text(part, fewest, turns)
                data, bounds = part.data.tobytes(), part.bounds.tolist()
                texts = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                found = [runs.get(k, []) for k in range(len(texts))]
                kept = [_collapsed(*both) for both in zip(texts, found, strict=True)]
                rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in f] for f in found]
                columns = [
                    batch.column(0).slice(part.first, len(texts)),
                    pa.array([len(t.split()) for t in texts], pa.int64()),
                    pa.array(rows, run),
                    pa.array(kept, pa.binary()).view(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "runs", "collapsed"])

    return documents.select(key, text).mapInArrow(find, f"`{key}` {kind}, n_words bigint, runs array<{RUN}>, collapsed string")


def digests_of_runs(documents: DataFrame) -> DataFrame:
    """For each document the number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; on ties the first, then
    the one of the smallest period. Its columns are null where a text has no run.
    """
    found = find_runs(documents)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Lengths are compared as whole fractions: a/b > c/d where a * d > c * b.
    best = F.reduce(
        "runs",
        F.lit(None).cast(RUN),
        lambda a, b: F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a),
    )
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

