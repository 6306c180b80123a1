"""Arrays of 64-bit keys dealt out by their leading bits, and filters made of them.

A task sorts the keys it has found and cuts them into parts by their leading bits, so
that Spark moves a few long byte strings in place of many short rows. All equal keys meet
in one part, and as keys are hashes, all parts are about as long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cairn.llm.words import marked, mixed

# A filter of keys has 2**FILTER_BITS bits (16 MB), however many keys it is asked to hold.
FILTER_BITS = 27
# Bytes that a task gathers before it passes them on.
BATCH_BYTES = 1 << 22
# Bits set for each key.
PROBES = 4


def part_bits(spark: SparkSession) -> int:
    """Leading bits that give each shuffle partition a few parts."""
    return max(4, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length() + 2


def cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted keys that are not empty, with their places."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    places = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for part, (start, end) in enumerate(zip(places[:-1], places[1:], strict=True)):
        if end > start:
            yield part, slice(start, end)


def merged(parts: DataFrame, merge: Callable[[int, list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Call ``merge`` with each ``part`` and the rest of its rows, all in memory; return the rows it yields."""

    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple]:
            part, rows = None, []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if row[0] != part and rows:
                        yield from merge(part, rows)
                        rows = []
                    part = row[0]
                    rows.append(row[1:])
            if rows:
                yield from merge(part, rows)

        held, size = [], 0
        for row in runs():
            held.append(dict(zip(names, row, strict=True)))
            size += 100 + sum(len(x) for x in row if isinstance(x, bytes))
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema=kinds)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=kinds)

    spark = parts.sparkSession
    kinds = pa.schema([(n, _KINDS[k]) for n, k in (field.split() for field in schema.split(","))])
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(count, "part").sortWithinPartitions("part").mapInArrow(run, schema)


_KINDS = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys, each at most twice."""
    return keys[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]


def place(keys: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The bit that a probe of each key looks at in a region of ``size`` bits, a power of two."""
    spread = mixed(keys)
    return (spread + np.uint64(probe) * ((spread >> np.uint64(32)) | np.uint64(1))) & np.uint64(size - 1)


def are_set(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True for the places whose bit is set in a table of bytes."""
    return (table[bits >> np.uint64(3)] >> (np.uint8(7) - (bits & np.uint64(7)).astype(np.uint8))) & 1 > 0


def repeated_keys(parts: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast a filter of the keys that stand at least twice in ``part`` and ``keys`` (sorted uint64).

    ``parts`` is cut by ``part_bits``. The filter is bits as bytes, with the number of leading
    bits that choose a key's region among them. It has a fixed size: it knows every repeated
    key, and wrongly knows a share of the others that grows with the number of repeated
    keys. Users must check what it lets pass.
    """
    spark = parts.sparkSession
    leading = part_bits(spark)
    size = 1 << (bits - leading)

    def mark(part: int, rows: list[tuple]) -> Iterator[tuple]:
        keys = np.sort(np.concatenate([np.frombuffer(row[0], np.uint64) for row in rows]))
        cells = np.zeros(size, bool)
        again = keys[1:][keys[1:] == keys[:-1]]
        for probe in range(PROBES):
            cells[place(again, probe, size)] = True
        yield part, np.packbits(cells).tobytes()

    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in merged(parts, mark, "part int,cells binary").toLocalIterator():
        table[row["part"] * size // 8 : (row["part"] + 1) * size // 8] = np.frombuffer(row["cells"], np.uint8)
    return spark.sparkContext.broadcast((table, leading))


def known(repeated: tuple[np.ndarray, int], keys: np.ndarray) -> np.ndarray:
    """True for the keys that a filter of ``repeated_keys`` holds."""
    table, leading = repeated
    size = len(table) * 8 >> leading
    region = (keys >> np.uint64(64 - leading)) * np.uint64(size)
    found = np.arange(len(keys))
    for probe in range(PROBES):
        found = found[are_set(table, region[found] + place(keys[found], probe, size))]
    return marked(found, len(keys))
