"""Exact search for the vectors of largest inner product with each query vector.

An inner product is |q| |v| cos(q, v). Vectors are sorted by length and cut into buckets of
similar length. Once a query knows k products, a vector must beat the smallest of them, which
sets the least cosine it needs inside a bucket:

* above 1, no vector of the bucket can qualify, nor any of the shorter ones behind it;
* close to 1, a vector must have almost the query's own share of every coordinate, so only a
  short interval of the bucket's vectors sorted by the query's largest coordinates is opened;
* otherwise the vectors that are long enough are opened.

What is opened is verified by its exact product. Groups of buckets are searched in separate
tasks and each query visits the groups that it can still gain from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.vectors import matrix, row_blocks, whole_vectors
from cairn.sources.tables import read_table

# Vectors in a bucket, and queries that are searched together.
BUCKET = 1024
# Bytes of vectors, at eight for each component, that one task searches at a time.
GROUP_BYTES = 1 << 25
# Least local cosine from which coordinates prune better than lengths.
COORDINATE_FROM = 0.7
# Coordinates looked at to prune a bucket for one query.
COORDINATES = 3
# Room for the rounding of cosines, so that pruning never drops a vector that qualifies.
SLACK = 1e-9
# Below every product; products and places in a bucket share 62 bits.
NOTHING = -(1 << 62)
# Largest sum that doubles hold exactly.
EXACT = 1 << 53

PACKED = "grp int, kind int, longest double, ids binary, data binary, least binary"


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, data: np.ndarray) -> None:
        self.ids, self.data = ids, data
        self.lengths = lengths_of(data)
        # A product and the place of its id in one number: the larger is the better, smaller ids first.
        self.by_id = np.argsort(ids, kind="stable")
        self.places = np.empty(len(ids), np.int64)
        self.places[self.by_id] = np.arange(len(ids) - 1, -1, -1)
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def directions(self) -> np.ndarray:
        return self.data / np.maximum(self.lengths, SLACK)[:, None]

    def coordinate(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows sorted by one coordinate of their direction, and these coordinates."""
        if axis not in self._sorted:
            order = np.argsort(self.directions[:, axis])
            self._sorted[axis] = order, self.directions[order, axis]
        return self._sorted[axis]

    def ranked(self, products: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return products.astype(np.int64) * len(self.ids) + self.places[rows]

    def read(self, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products and ids of ranked numbers; nothing stays nothing."""
        products, places = np.divmod(ranked, len(self.ids))
        empty = ranked == NOTHING
        return np.where(empty, NOTHING, products), np.where(empty, np.iinfo(np.int64).max, self.ids[self.by_id[len(self.ids) - 1 - places]])


class Search:
    """The best products found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, least: np.ndarray, count: int) -> None:
        self.ids, self.data, self.count = ids, data, count
        self.lengths = np.maximum(lengths_of(data), SLACK)
        self.floor = least
        self.products = np.full((len(ids), count), NOTHING, np.int64)
        self.found = np.full((len(ids), count), np.iinfo(np.int64).max, np.int64)

    @property
    def least(self) -> np.ndarray:
        """The product that a vector must reach to matter to each query."""
        return np.maximum(self.floor, self.products[:, -1])

    def visit(self, bucket: Bucket) -> bool:
        """Search a bucket; false if no query can gain from it or from shorter vectors."""
        least = self.least
        needed = least / self.lengths
        cosine = needed / max(bucket.lengths[0], SLACK)
        open_to = (least <= 0) | (cosine <= 1 + SLACK)
        by_coordinate = open_to & (cosine >= COORDINATE_FROM)
        by_length = np.flatnonzero(open_to & ~by_coordinate)
        if len(by_length):
            # Lengths fall, so the vectors that are long enough stand first.
            enough = np.searchsorted(-bucket.lengths, -needed[by_length].min() + SLACK * bucket.lengths[0], "right")
            enough = max(int(enough), 1) if needed[by_length].min() > 0 else len(bucket.ids)
            products = self.data[by_length] @ bucket.data[:enough].T
            ranked = bucket.ranked(products, slice(0, enough))
            ranked[self.ids[by_length, None] == bucket.ids[None, :enough]] = NOTHING
            if enough > self.count:
                ranked = np.partition(ranked, enough - self.count, axis=1)[:, -self.count :]
            self.offer(by_length, *bucket.read(ranked))
        for row in np.flatnonzero(by_coordinate).tolist():
            rows = self.near(row, cosine[row], bucket)
            rows = rows[bucket.ids[rows] != self.ids[row]]
            if len(rows):
                ranked = bucket.ranked(bucket.data[rows] @ self.data[row], rows)
                if len(rows) > self.count:
                    ranked = np.partition(ranked, len(rows) - self.count)[-self.count :]
                self.offer(np.array([row]), *bucket.read(ranked[None, :]))
        return bool(open_to.any())

    def near(self, row: int, cosine: float, bucket: Bucket) -> np.ndarray:
        """Rows of a bucket whose largest coordinates allow the cosine with a query."""
        direction = self.data[row] / self.lengths[row]
        angle = np.arccos(min(cosine, 1.0))
        rows = None
        for axis in np.argsort(-np.abs(direction))[:COORDINATES].tolist():
            own = np.arccos(np.clip(direction[axis], -1, 1))
            low = np.cos(min(own + angle, np.pi)) - SLACK * 100
            high = np.cos(max(own - angle, 0.0)) + SLACK * 100
            if rows is None:
                order, values = bucket.coordinate(axis)
                rows = order[np.searchsorted(values, low, "left") : np.searchsorted(values, high, "right")]
            else:
                value = bucket.directions[rows, axis]
                rows = rows[(value >= low) & (value <= high)]
        return rows

    def offer(self, rows: np.ndarray, products: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of what each row has and is offered: large products, then small ids."""
        products = np.concatenate([self.products[rows], products], axis=1)
        ids = np.concatenate([self.found[rows], ids], axis=1)
        best = np.lexsort((ids, -products), axis=1)[:, : self.count]
        self.products[rows] = np.take_along_axis(products, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def lengths_of(data: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(data, dtype=np.float64).sum(axis=1))


def _unpacked(data: bytes, kind: str, width: int, exact: bool) -> np.ndarray:
    """Packed whole numbers as doubles where these hold all sums exactly, as integers otherwise."""
    return np.frombuffer(data, kind).reshape(-1, width).astype(np.float64 if exact else np.int64)


def largest_products(vectors: DataFrame, queries: DataFrame, count: int, key: str = "vec_id") -> DataFrame:
    """For each query the ``count`` vectors of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``key`` and ``x``, an array of whole numbers (see ``whole_vectors``). A
    row is no partner of queries with its own key. Equal products go to the smaller key. A
    query with fewer partners than ``count`` gets all of them. Shorter vectors count as if
    they ended in zeros. Rows with equal keys are vectors, and queries, of their own. An
    empty table gives no rows. A ValueError is raised if products may exceed 62 bits less
    those that number a bucket.
    """
    spark = vectors.sparkSession
    size = F.max(F.size("x"))
    largest = F.max(F.greatest(F.abs(F.array_max("x")), F.abs(F.array_min("x"))))
    facts = [t.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0)), F.coalesce(largest, F.lit(0))).first() for t in (vectors, queries)]
    rows, width = facts[0][0], max(1, facts[0][1], facts[1][1])
    top = max(1, facts[0][2], facts[1][2])
    if width * top * top * BUCKET >= 1 << 62:
        raise ValueError(f"products of {width} components up to {top} do not fit in 62 bits")
    exact = width * top * top < EXACT
    kind = np.min_scalar_type(-top).str
    groups = max(-(-rows * width * 8 // GROUP_BYTES), min(spark.sparkContext.defaultParallelism, rows // BUCKET), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, BUCKET):
            data = matrix(block.column(1), width)
            packed = [block.column(0).to_numpy().astype(np.int64).tobytes(), data.astype(kind).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(lengths_of(data[:1])[0])]), *(pa.array([p], pa.binary()) for p in packed)], ["longest", "ids", "data"]
            )

    # The key keeps vectors of one length from meeting in one group.
    length = F.aggregate("x", F.lit(0.0), lambda a, c: a + c.cast("double") * c.cast("double"))
    by_length = vectors.select(F.col(key).alias("id"), "x", length.alias("length"))
    order = [F.col("length").desc(), F.col("id")]
    sorted_rows = by_length.repartitionByRange(groups, *order).sortWithinPartitions(*order).select("id", "x")
    buckets = stored(
        sorted_rows.mapInArrow(pack, "longest double, ids binary, data binary").select(F.spark_partition_id().alias("grp"), "*")
    )
    # A few numbers for each group, and one bucket: the longest vectors give every query a first bound.
    reach = [(r["grp"], r["longest"]) for r in buckets.groupBy("grp").agg(F.max("longest").alias("longest")).collect()]
    first = buckets.orderBy(F.col("longest").desc(), "grp").limit(1).collect()

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = Bucket(np.frombuffer(first[0]["ids"], np.int64), _unpacked(first[0]["data"], kind, width, exact))
        for block in row_blocks(batches, BUCKET):
            data = matrix(block.column(1), width)
            ids = block.column(0).to_numpy().astype(np.int64)
            search = Search(ids, data.astype(seed.data.dtype), np.full(len(ids), NOTHING), count)
            search.visit(seed)
            needed = np.where(search.least > 0, search.least / search.lengths, 0).min()
            open_groups = [g for g, longest in reach if longest >= needed * (1 - SLACK)]
            packed = [ids.tobytes(), data.astype(kind).tobytes(), search.least.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([open_groups], pa.list_(pa.int32())), *(pa.array([p], pa.binary()) for p in packed)],
                ["groups", "ids", "data", "least"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != group:
                    group, held = row[0], []
                ids, data = np.frombuffer(row[3], np.int64), _unpacked(row[4], kind, width, exact)
                if row[1] == 0:
                    held.append(Bucket(ids, data))
                    continue
                asked = Search(ids, data, np.frombuffer(row[5], np.int64), count)
                for bucket in held:
                    if not asked.visit(bucket):
                        break
                query, place = np.nonzero((asked.products > NOTHING) & (asked.products >= asked.floor[:, None]))
                columns = [np.full(len(query), row[2], np.int64), query, ids[query], asked.found[query, place], asked.products[query, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["block", "place", "query_id", "vec_id", "score"]
    if not first:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    blocks = stored(
        queries.select(key, "x").mapInArrow(begin, "groups array<int>, ids binary, data binary, least binary")
        .select(F.monotonically_increasing_id().alias("block"), "*")
    )
    asked = blocks.select(F.explode("groups").alias("grp"), F.lit(1).alias("kind"), F.col("block").cast("double").alias("mark"), "ids", "data", "least")
    held = buckets.select("grp", F.lit(0).alias("kind"), (-F.col("longest")).alias("mark"), "ids", "data", F.lit(None).cast("binary").alias("least"))
    tasks = held.unionAll(asked).repartition(groups, "grp").sortWithinPartitions("grp", "kind", "mark")
    found = tasks.mapInArrow(search, ", ".join(f"{n} bigint" for n in names))
    best = Window.partitionBy("block", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


# The registered search: each vector whose id is a multiple of this asks for so many partners.
EVERY = 50
PARTNERS = 5


def partners_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of largest inner product for each whose id is divisible by 50, among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0), PARTNERS)
