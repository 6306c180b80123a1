"""Principal components of embeddings, and embeddings whitened along them.

Whitening turns the directions in which embeddings vary most into coordinates of unit
variance without correlation, so that distances no longer follow a few dominant directions.

The covariance matrix is never formed. Its product with a few vectors is one pass over the
centred rows, summed block by block. The Jacobi-Davidson method finds the eigenvectors from
such products alone: it keeps a small subspace, takes the best eigenpairs inside it, and adds
for each one a correction that solves an equation projected away from all vectors found. MINRES
solves that equation, again by products alone. Finished eigenvectors are locked and left out
of all later work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.vectors import matrix, row_blocks, whole_vectors
from cairn.sources.tables import read_table

COMPONENTS = 4
# Rows in a block.
BLOCK = 4096
# Tasks of one pass, each of which sends one small matrix to the driver.
TASKS = 2048
# Steps of MINRES for a correction, and the share of its equation's error at which it ends.
INNER_STEPS = 3
INNER_ERROR = 0.2
# Columns of the subspace, beyond those asked for, at which it shrinks to its best ones.
SUBSPACE = 80
# Rounds without any gain after which residuals have met the rounding of the products.
PATIENCE = 4

Product = Callable[[np.ndarray], np.ndarray]


def fit_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Each distinct vector of column ``x`` once, filled up with zeros to ``width``, as stored blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, BLOCK):
            data = matrix(block.column(0), width)
            kind = np.min_scalar_type(min(int(data.min()), -int(data.max()) - 1))
            columns = [pa.array([kind.str]), pa.array([data.astype(kind).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "data"])

    filled = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    return stored(vectors.select(filled.alias("x")).distinct().mapInArrow(pack, "kind string, data binary"))


def summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``measure`` over all blocks; it takes a block's rows and returns an array of fixed shape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = measure(np.frombuffer(data, kind).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()], pa.binary()), pa.array([list(total.shape)])], names)

    names = ["kind", "total", "shape"]
    parts = blocks.coalesce(TASKS).mapInArrow(run, "kind string, total binary, shape array<bigint>").collect()
    return sum(np.frombuffer(r["total"], r["kind"]).reshape(r["shape"]) for r in parts)


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the columns with all ``others`` taken out; dependent columns vanish."""
    known = np.concatenate(others, axis=1) if others else np.zeros((len(columns), 0))
    out = []
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - known @ (known.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            out.append(column / left)
            known = np.concatenate([known, out[-1][:, None]], axis=1)
    return np.stack(out, axis=1) if out else np.zeros((len(columns), 0))


def minres(apply: Product, right: np.ndarray) -> np.ndarray:
    """Solve one symmetric equation for each column of ``right``; all share every product."""
    tiny = np.finfo(float).tiny
    before, now = np.zeros_like(right), right
    size = np.linalg.norm(right, axis=0) + tiny
    error = start = size
    way, way_before, answer = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine = cosine_before = np.ones(right.shape[1])
    sine = sine_before = np.zeros(right.shape[1])
    for _ in range(INNER_STEPS):
        now = now / size
        image = apply(now)
        own = (now * image).sum(axis=0)
        following = image - own * now - size * before
        next_size = np.linalg.norm(following, axis=0) + tiny
        # A plane rotation takes the new row of the tridiagonal matrix to triangular form.
        diagonal = cosine * own - cosine_before * sine * size
        turned = np.hypot(diagonal, next_size)
        above = sine * own + cosine_before * cosine * size
        way, way_before = (now - sine_before * size * way_before - above * way) / turned, way
        cosine_before, sine_before = cosine, sine
        cosine, sine = diagonal / turned, next_size / turned
        answer = answer + cosine * error * way
        error = -sine * error
        before, now, size = now, following, next_size
        if (np.abs(error) <= INNER_ERROR * start).all():
            break
    return answer


def largest_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix known by its products.

    Residuals reach the rounding of double precision before an eigenvector is locked.
    """
    count = min(count, width)
    basis = orthonormal(np.random.default_rng(0).standard_normal((width, min(width, 2 * count))))
    image = product(basis)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    least, waited = np.inf, 0
    while True:
        inside = basis.T @ image
        ritz, turn = np.linalg.eigh((inside + inside.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        sizes = np.linalg.norm(residual, axis=0)
        limit = width * np.finfo(float).eps * max(np.abs(ritz).max(), *values, 0.0)
        # Without a gain for some rounds, or with nothing left to add, the rounding is reached.
        gained = sizes[0] < least / 2
        least, waited = (sizes[0], 0) if gained else (least, waited + 1)
        complete = basis.shape[1] + len(values) == width
        ready = wanted if complete else int(np.argmin(np.append(sizes <= limit, False)))
        if not ready and waited >= PATIENCE and sizes[0] <= 100 * limit:
            ready = 1
        if ready:
            locked = orthonormal(np.concatenate([locked, basis[:, :ready]], axis=1))
            values = np.append(values, ritz[:ready])
            basis, image = basis[:, ready:], image[:, ready:]
            least, waited = np.inf, 0
            if len(values) == count:
                order = np.argsort(-values, kind="stable")
                return values[order], locked[:, order]
            continue
        if basis.shape[1] > SUBSPACE + count:
            basis, image = basis[:, : 3 * count], image[:, : 3 * count]
        apart = np.concatenate([locked, basis[:, :wanted]], axis=1)
        shift = ritz[:wanted]

        def corrected(
            columns: np.ndarray, apart: np.ndarray = apart, shift: np.ndarray = shift
        ) -> np.ndarray:
            columns = columns - apart @ (apart.T @ columns)
            columns = product(columns) - shift * columns
            return columns - apart @ (apart.T @ columns)

        new = orthonormal(minres(corrected, -residual), locked, basis)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(len(values)).standard_normal((width, 1)), locked, basis)
        basis, image = np.concatenate([basis, new], axis=1), np.concatenate([image, product(new)], axis=1)


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id") -> DataFrame:
    """Each row of ``key`` and ``x`` (see ``whole_vectors``) along the largest principal components.

    The components belong to the distinct vectors: copies count once. Returned for each row and
    component, numbered from 1 by falling variance: ``n`` distinct vectors, ``deviation`` (the
    squared distance from the mean times n squared, exact; null if it exceeds 63 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (the largest difference between the covariance of whitened vectors and the identity).

    Shorter vectors count as if they ended in zeros. There are no more components than
    coordinates. ``whitened`` is null along components without variance, and ``explained`` and
    ``identity_error`` are null if there is no variance at all. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    blocks = fit_blocks(vectors, width)
    sums = summed(blocks, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), width)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    trace = float(summed(blocks, lambda x: np.square(x - mean).sum(axis=0), width).sum() / n)

    def product(columns: np.ndarray) -> np.ndarray:
        def centred(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ columns)

        return summed(blocks, centred, width) / n

    values, axes = largest_eigenpairs(product, width, components)
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0) < 0, -1, 1)
    varies = values > width * np.finfo(float).eps * trace
    scaled = axes[:, varies] / np.sqrt(values[varies])
    error = None
    if varies.any():
        centre = summed(blocks, lambda x: ((x - mean) @ scaled).sum(axis=0), width) / n

        def spread(x: np.ndarray) -> np.ndarray:
            x = (x - mean) @ scaled - centre
            return x.T @ x

        error = float(np.abs(summed(blocks, spread, width) / n - np.eye(int(varies.sum()))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            apart = n * x - sums
            deviation = np.square(apart).sum(axis=1)
            too_large = np.square(n * x.astype(float) - sums).sum(axis=1) >= float(1 << 63)
            whitened = np.full((len(x), len(values)), np.nan)
            whitened[:, varies] = (x - mean) @ scaled
            count = len(values)
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(deviation, mask=too_large).take(rows),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(values / trace if trace else np.full(count, np.nan), len(x)), from_pandas=True),
                    pa.array([error] * len(rows), pa.float64()),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(key, "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four largest principal components."""
    return whiten(whole_vectors(read_table(spark, data_dir, "embeddings")))
