"""Long passages that occur more than once, in any documents and at any place.

Every byte inside a string of ``LENGTH`` bytes that also starts elsewhere is removed, as
training on repeated passages makes a model recite them. Suffix arrays find such strings,
but one array of a whole corpus fits nowhere, so the text is dealt into shards:

1. Each window of ``LENGTH`` bytes has an anchor: of the ``GRAM``-byte strings in it, the one
   with the smallest hash. Equal windows have equal anchors at the same place.
2. Windows whose anchor occurs once in the corpus cannot repeat. The stretches of text
   around all other anchors go to the shard of their anchor's hash, each distinct one once
   for each task.
3. A shard sorts the suffixes of its stretches. Neighbours that share ``LENGTH`` bytes are
   repeats. As equal windows always meet in one shard, no two shards need merging.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.parts import at_most_twice, cut, known, merged, part_bits, repeated_keys
from cairn.llm.words import BASE, BASE_INVERSE, SLICE_BYTES, Slice, mixed, powers, slices, span_hashes
from cairn.sources.tables import read_table

# Bytes in a repeated string, and in the strings that anchor it.
LENGTH, GRAM = 200, 32
# Bits of an anchor's place within a run of windows; the rest of 64 bits orders the anchors.
PLACE_BITS = 22


class Stretches(NamedTuple):
    """For each anchor the windows that it stands for: their text, first and last start, and the anchor's hash."""

    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _anchored(part: Slice) -> Stretches:
    """The stretches of all texts of a slice, with places counted from the slice's start."""
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    ends = np.repeat(part.bounds[1:], np.diff(part.bounds))
    for begin in range(0, len(part.data) - LENGTH + 1, SLICE_BYTES):
        data = part.data[begin : begin + SLICE_BYTES + LENGTH - 1]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(BASE, len(data)), dtype=np.uint64, out=total[1:])
        grams = mixed((total[GRAM:] - total[:-GRAM]) * powers(BASE_INVERSE, len(data) - GRAM + 1))
        place = np.arange(len(grams), dtype=np.uint64)
        order = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
        anchors = smallest(order, LENGTH - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)
        starts = np.arange(begin, begin + len(anchors))
        inside = starts + LENGTH <= ends[starts]
        starts, anchors = starts[inside], anchors[inside].astype(np.int64)
        if len(starts):
            change = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1))
            first, last = starts[np.append(0, change + 1)], starts[np.append(change, len(starts) - 1)]
            rows = np.searchsorted(part.bounds, first, "right") - 1
            found.append((rows, first, last, mixed(grams[anchors[np.append(0, change + 1)]])))
    return Stretches(*(np.concatenate(x) for x in zip(*found, strict=True)))


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces data[start:start + size], one after the other."""
    shift = starts - np.cumsum(sizes) + sizes
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """The suffix array of ``data`` by Larsson and Sadakane's refinement.

    Suffixes are sorted by their first 8 bytes; then those still tied are sorted by the
    rank of what follows, which doubles the sorted length in each round.
    """
    size = len(data)
    lead = leading_bytes(data)
    order = np.argsort(lead)
    lead = lead[order]
    new = np.ones(size, bool)
    new[1:] = lead[1:] != lead[:-1]
    # A suffix's rank is the first place of those it ties with; 0 is left for the end.
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0)) + 1
    length = 8
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        suffixes = order[tied]
        follow = suffixes + length
        # Past the end, the shorter suffix comes first.
        own, next_rank = rank[suffixes], np.where(follow > size, size - follow, rank[np.minimum(follow, size)])
        # Both ranks in one number, of which the second is at least -length.
        both = own * (size + length + 2) + next_rank + length
        again = np.argsort(both)
        suffixes, both = suffixes[again], both[again]
        order[tied] = suffixes
        new = np.ones(len(tied), bool)
        new[1:] = both[1:] != both[:-1]
        rank[suffixes] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """For each suffix its first 8 bytes as one number, with zeros past the end."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    lead = np.zeros(len(data), np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | padded[k : k + len(data)]
    return lead


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of a suffix array the bytes that its suffix shares with the one before.

    By Kasai's rule, a suffix shares one byte less than the suffix that starts a byte
    earlier, if the same byte stands before both neighbours. Only other suffixes are compared.
    """
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(size)
    follows = (place > 0) & (before > 0)
    follows[follows] = data[place[follows] - 1] == data[before[follows] - 1]
    left = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(size, np.int64)
    right, active, lead, offset = before[left], left, leading_bytes(data), 0
    while len(active):
        a, b = active + offset, right + offset
        whole = np.maximum(a, b) + 8 <= size
        same = np.zeros(len(active), bool)
        same[whole] = lead[a[whole]] == lead[b[whole]]
        for k in np.flatnonzero(~whole):
            # At the end of the data, byte by byte.
            tail, other = data[a[k] :], data[b[k] :]
            n = min(len(tail), len(other))
            shared[active[k]] = offset + (np.append(tail[:n] == other[:n], False).argmin())
        ended = whole & ~same
        differ = lead[a[ended]] ^ lead[b[ended]]
        # Each higher byte without a difference is one more leading byte that is equal.
        shared[active[ended]] = offset + sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(1, 8))
        active, right, offset = active[same], right[same], offset + 8
    start = np.maximum.accumulate(np.where(follows, 0, place))
    return np.maximum(shared[start] - (place - start), 0)[order]


def repeated_windows(data: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """True at each start of ``LENGTH`` bytes of one stretch that occur in another place too.

    Stretch i is data[bounds[i]:bounds[i + 1]] and occurs ``counts[i]`` times.
    """
    order = sort_suffixes(data)
    group = np.cumsum(common_prefixes(data, order) < LENGTH)
    weight = np.repeat(counts, np.diff(bounds))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    weight[np.arange(len(data)) + LENGTH > ends] = 0
    total = np.bincount(group, weight[order])
    found = np.zeros(len(data), bool)
    found[order] = (total[group] > 1) & (weight[order] > 0)
    return found


def _distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each set of stretches with equal hashes, and for each stretch the number of its set."""
    _, first, number = np.unique(names, return_index=True, return_inverse=True)
    return first, number


def _search(part: int, rows: list[tuple]) -> Iterator[tuple]:
    """Find the repeats of one shard; give each text's as pairs of start and end."""
    texts, sizes, numbers, owners, begins = ([np.frombuffer(r[k], t) for r in rows] for k, t in enumerate(_STRETCH))
    shift = np.repeat(np.cumsum([0, *map(len, sizes[:-1])]), [len(x) for x in numbers])
    data, size, number = np.concatenate(texts), np.concatenate(sizes).astype(np.int64), np.concatenate(numbers) + shift
    owner, begin = np.concatenate(owners), np.concatenate(begins)
    starts = np.cumsum(size) - size
    first, same = _distinct(span_hashes(data, starts, starts + size))
    number = same[number]
    data, size = gathered(data, starts[first], size[first]), size[first]
    bounds = np.append(0, np.cumsum(size))
    found = repeated_windows(data, bounds, np.bincount(number, minlength=len(size)))
    edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # Spans of each stretch; none crosses to the next, as its last windows start too late.
    at = np.searchsorted(low, bounds)
    many = np.diff(at)[number]
    span = np.repeat(at[number] - np.cumsum(many) + many, many) + np.arange(many.sum())
    moved = np.repeat(begin - bounds[number], many)
    spans = np.stack([low[span] + moved, high[span] - 1 + LENGTH + moved], 1)
    owner = np.repeat(owner, many)
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(owner[own[0]]), spans[own].tobytes()


# Types of: bytes, their lengths, and for each place of a stretch its number, text and start.
_STRETCH = (np.uint8, np.int32, np.int32, np.int64, np.int64)


def find_passages(texts: DataFrame) -> DataFrame:
    """Return ``row`` and ``spans`` (int64 pairs of start and end) of the repeats in ``row`` and ``text``.

    A text has a row for each shard in which it has repeats; spans may overlap.
    """
    bits = part_bits(texts.sparkSession)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                keys = at_most_twice(np.sort(_anchored(part).keys))
                parts = [(k, keys[s].tobytes()) for k, s in cut(keys, bits)]
                columns = [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "keys"])

    repeated = repeated_keys(texts.select("text").mapInArrow(anchors, "part int, keys binary"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                found = _anchored(part)
                asked = np.flatnonzero(known(repeated.value, found.keys))
                asked = asked[np.argsort(found.keys[asked], kind="stable")]
                rows, first, last, keys = (x[asked] for x in found)
                sizes = last - first + LENGTH
                hashes = span_hashes(part.data, first, first + sizes)
                out = []
                for k, s in cut(keys, bits):
                    own, number = _distinct(hashes[s])
                    columns = (
                        gathered(part.data, first[s][own], sizes[s][own]),
                        sizes[s][own],
                        number,
                        names[part.first + rows[s]],
                        first[s] - part.bounds[rows[s]],
                    )
                    out.append((k, *(x.astype(t).tobytes() for x, t in zip(columns, _STRETCH, strict=True))))
                columns = list(zip(*out, strict=True)) or [()] * 6
                types = [pa.int32(), *[pa.binary()] * 5]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["part", "data", "sizes", "numbers", "owners", "begins"])

    schema = "part int, data binary, sizes binary, numbers binary, owners binary, begins binary"
    dealt = texts.select("row", "text").mapInArrow(deal, schema)
    return merged(dealt, _search, "row long,spans binary")


def remove_passages(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of whole texts, taken as UTF-8 bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes; they need not be valid UTF-8, as a passage may begin inside a
    character. Null counts as empty. Two equal rows are copies of each other.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    spans = find_passages(texts).groupBy("row").agg(F.collect_list("spans").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            out = []
            for text, found in zip(texts, batch.column(2).to_pylist(), strict=True):
                text = text or b""
                kept, removed, runs, at = [], 0, 0, 0
                pairs = np.frombuffer(b"".join(found or []), np.int64).reshape(-1, 2)
                for start, end in pairs[np.argsort(pairs[:, 0])].tolist():
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs, at, removed = runs + 1, start, removed
                    removed += max(0, end - at)
                    at = max(at, end)
                kept.append(text[at:])
                out.append((len(text), removed, runs, b"".join(kept)))
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each document loses to repeated passages, with a digest of what stays."""
    kept = remove_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
