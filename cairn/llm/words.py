"""Bytes, words and word hashes of a column of texts, computed on whole Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters. All these and
the letters A-Z are single bytes in UTF-8, so texts are cut and lower-cased as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that part words.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 21
# An odd multiplier of the polynomial hash, its inverse modulo 2**64, and the first
# multiplier of the bit mixer.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = 0xBF58476D1CE4E5B9


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 1`` of a batch; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte positions of words and the row of the slice that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits; a bijection."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(MIX)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(BASE)
    return values ^ (values >> np.uint64(31))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of about ``size`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def lower_cased(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned to a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def marked(positions: np.ndarray, length: int) -> np.ndarray:
    """Flags of ``length`` entries, true at ``positions`` inside the range."""
    flags = np.zeros(length, bool)
    flags[positions[positions < length]] = True
    return flags


def find_words(part: Slice) -> Words:
    """All words of a slice, in order; no word crosses from one text to the next."""
    table = np.zeros(256, bool)
    table[list(WHITE_SPACE)] = True
    space = table[part.data]
    if not len(space):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    begins = marked(part.bounds, len(space))
    before = np.ones(len(space), bool)
    before[1:] = space[:-1] | begins[1:]
    after = np.ones(len(space), bool)
    after[:-1] = space[1:] | begins[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(starts, ends, np.searchsorted(part.bounds, starts, "right") - 1)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1) modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[start:end]; equal strings have equal hashes."""
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(BASE, len(data)), dtype=np.uint64, out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of one text, and the index of each one's first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k : k + count]
    whole = np.flatnonzero(rows[:count] == rows[width - 1 :])
    return mixed(out[whole]), whole


def sums_by_text(part: Slice, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[part.bounds])
