"""Quality rules on repetition: how much of a text lies in n-grams and lines it has already used.

Texts that repeat themselves (menus, keyword lists, failed page extractions) teach a
model to loop. Rolling hashes of word n-grams of several lengths find repeated passages
of any phrasing; the rules compare the share of characters inside them with a limit for
each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cairn.llm.words import (
    Slice,
    find_words,
    marked,
    mixed,
    slices,
    span_hashes,
    sums_by_text,
    window_hashes,
)
from cairn.sources.tables import read_table

# Largest share of word characters inside repeated n-grams, by n-gram length.
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of word characters inside lines that repeat an earlier line.
LINE_SHARE = 0.20
# Base rules: fewest words, and the largest percentage of words inside repeated 5-word windows.
FEWEST_WORDS = 10
REPEATED_PERCENT = 20
# Characters that are common in markup and code but rare in prose.
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " dup_ngram_share double, dup_line_share double, base_failed boolean, kept boolean"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """True where an equal key stands earlier."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


def _measure(part: Slice) -> dict[str, np.ndarray]:
    texts = len(part.bounds) - 1
    words = find_words(part)
    inside = np.zeros(len(part.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # Every character has one byte that is no continuation byte.
    counted = inside & ((part.data & 0xC0) != 0x80)
    chars = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(counted, out=chars[1:])
    word_chars = np.diff(chars[part.bounds])
    length = chars[words.ends] - chars[words.starts]

    # Hashes of words, salted by text so that only repeats inside one text are equal.
    hashes = span_hashes(part.data, words.starts, words.ends)
    salt = mixed(np.arange(1, texts + 1, dtype=np.uint64))
    n_repeat = np.zeros(texts, np.int64)
    worst = np.zeros(texts)
    failed = np.zeros(texts, bool)
    covered = None
    for width, share in NGRAM_SHARES.items():
        keys, first = window_hashes(hashes, words.rows, width)
        keys = keys ^ salt[words.rows[first]]
        if covered is not None:
            # A longer n-gram can only repeat where its first words repeat.
            keep = covered[first]
            keys, first = keys[keep], first[keep]
        begins = first[_repeated(keys)]
        covered = marked(begins, len(hashes))
        edge = np.zeros(len(hashes) + 1, np.int32)
        edge[begins] += 1
        edge[begins + width] -= 1
        within = np.cumsum(edge[:-1]) > 0
        if width == 5:
            n_repeat = np.bincount(words.rows[within], minlength=texts)
        found = np.bincount(words.rows[within], length[within], texts) / np.maximum(word_chars, 1)
        worst = np.maximum(worst, found)
        failed |= found > share

    # Lines: from each text's start or a newline to the next newline or the text's end.
    breaks = np.flatnonzero(part.data == 10)
    starts = np.sort(np.concatenate([part.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([part.bounds[1:], breaks]), kind="stable")
    rows = np.repeat(np.arange(texts), 1 + sums_by_text(part, part.data == 10))
    size = chars[ends] - chars[starts]
    starts, ends, rows, size = (x[size > 0] for x in (starts, ends, rows, size))
    again = _later(span_hashes(part.data, starts, ends) ^ salt[rows])
    line_share = np.bincount(rows[again], size[again], texts) / np.maximum(word_chars, 1)

    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    n_words = np.bincount(words.rows, minlength=texts)
    base_failed = (n_words < FEWEST_WORDS) | (100 * n_repeat > REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sums_by_text(part, symbols[part.data]),
        "n_dup_lines": np.bincount(rows[again], minlength=texts),
        "n_repeat_words": n_repeat,
        "dup_ngram_share": worst,
        "dup_line_share": line_share,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed | (line_share > LINE_SHARE)),
    }


def measure_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return for each row its key, counts of words, symbols and repeats, and whether it is kept.

    One pass without a shuffle. A null or empty text has no words and is not kept. Rows
    with equal keys are measured each on its own; a null key stays null; other columns
    are left out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = {k: pa.array(v) for k, v in _measure(part).items()}
                keys = batch.column(0).slice(part.first, len(part.bounds) - 1)
                yield pa.RecordBatch.from_arrays([keys, *found.values()], [key, *found])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(measure, f"`{key}` {kind}, {SCHEMA}")


def repetition_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repetition rules to all documents."""
    return measure_repetition(read_table(spark, data_dir, "documents"))
