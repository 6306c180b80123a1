"""Embedding vectors as whole numbers, packed into blocks of rows for matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole numbers are steps of 1 / SCALE.
SCALE = 256


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``: each component c, read as a double, as the whole number floor(256 c).

    Rows whose vector is null or holds a null, an infinite value or none that is a number are
    left out. Other columns are left out too.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    number = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    return table.where(F.col(vector).isNotNull() & finite).select(key, number.alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a column of integer lists as a matrix of ``width`` columns; shorter rows end in zeros."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def row_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, ``rows`` at a time; the last block may be shorter."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - size)
            batch = batch.slice(part.num_rows)
            held.append(part)
            size += part.num_rows
            if size == rows:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)
