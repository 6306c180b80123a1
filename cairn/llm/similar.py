"""Documents that are almost the same: equal but for a few words.

A document's set holds its word shingles. Two documents link when their sets' Jaccard
similarity reaches a threshold; linked documents form groups. The join works on a matrix
that says which sets belong to which groups of similar sets:

1. A set is cut by hash into more parts than two linked sets can differ in, so they agree in
   at least one. Each part gives a signature; sets without a common signature never meet.
2. Equal sets become one. Each signature belongs to the group that its smallest set is in,
   and all sets with the signature are members of that group too.
3. A group's task holds the union of its members' shingles. A set is compared with the other
   members only if its overlap with that union is large enough. Groups of more than
   ``GROUP`` sets are cut into chunks, and all chunks are first compared with one of them;
   the others meet only where that has left sets with a common signature apart.

Only links that join what was apart leave a task, so a group of n copies costs about n
links, and the groups follow from the links by repeated joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.parts import at_most_twice, cut, known, part_bits, repeated_keys
from cairn.llm.storage import keep_rows, stored
from cairn.llm.words import Slice, find_words, lower_cased, mixed, slices, span_hashes, window_hashes
from cairn.sources.tables import read_table

# Words in a shingle and the least similarity in percent.
WIDTH, PERCENT = 5, 80
# Sets in one chunk of a group.
GROUP = 512


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text and hash, and the bounds of each text's hashes.

    A text with fewer than ``width`` words has all its words as its only shingle.
    """
    words = find_words(part)
    hashes = span_hashes(lower_cased(part.data), words.starts, words.ends)
    keys, first = window_hashes(hashes, words.rows, width)
    rows = words.rows[first]
    counts = np.bincount(words.rows, minlength=len(part.bounds) - 1)
    for short in range(1, width):
        few, first = window_hashes(hashes, words.rows, short)
        whole = counts[words.rows[first]] == short
        keys = np.concatenate([keys, mixed(few[whole] + np.uint64(short))])
        rows = np.concatenate([rows, words.rows[first[whole]]])
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.searchsorted(rows[new], np.arange(len(part.bounds)))


def signatures(keys: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets of sorted shingles, and the number of each one's set.

    Sets whose similarity is at least ``percent`` have a signature in common. Sizes fall into
    classes in which the largest is 100 / ``percent`` times the smallest, so linked sets are
    of one class or of neighbours. A set has signatures for both pairs of neighbours.
    """
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    least = percent / 100
    of_size = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(least) + 1e-9).astype(np.int64) if percent < 100 else sizes
    found = []
    for level in (of_size, of_size + 1):
        largest = np.floor(least ** -(level + 1.0) * (1 + 1e-9)) if percent < 100 else sizes
        differ = np.floor((1 - least) / (1 + least) * 2 * largest + 1e-9).astype(np.int64)
        # So many parts may be empty without being the ones that agree.
        spare = -(-differ // 8)
        parts = differ + 1 + spare
        part = (((keys >> np.uint64(32)) * parts[rows].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(part) != 0))[: len(keys)])
        owner, part = rows[first], part[first]
        total = np.add.reduceat(mixed(keys), first) if len(first) else keys
        filled = np.bincount(owner, minlength=len(sizes))
        scarce = np.flatnonzero((parts - filled > spare) & (sizes > 0))
        # Sets with more empty parts have signatures for these too.
        every = np.repeat(scarce, parts[scarce])
        place = np.arange(len(every)) - np.repeat(np.cumsum(parts[scarce]) - parts[scarce], parts[scarce])
        empty = ~np.isin(every << 32 | place, owner << 32 | part)
        owner, part = np.append(owner, every[empty]), np.append(part, place[empty])
        total = np.append(total, np.zeros(empty.sum(), np.uint64))
        found.append((mixed(total + mixed((level[owner] << 32 | part).astype(np.uint64))), owner))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _fingerprints(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row its set's size and name (``node``) and, if it may link, its shingles and shared signatures."""
    bits = part_bits(texts.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = at_most_twice(np.sort(signatures(*shingle_sets(part, width), percent)[0]))
                parts = [(k, found[s].tobytes()) for k, s in cut(found, bits)]
                columns = [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "keys"])

    shared = repeated_keys(texts.select("text").mapInArrow(sign, "part int, keys binary"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                keys, bounds = shingle_sets(part, width)
                signed, owners = signatures(keys, bounds, percent)
                asked = known(shared.value, signed)
                signed, owners = signed[asked], owners[asked]
                signed = signed[np.argsort(owners, kind="stable")]
                at = np.append(0, np.cumsum(np.bincount(owners, minlength=len(bounds) - 1)))
                total = np.zeros((2, len(keys) + 1), np.uint64)
                for k, x in enumerate((keys, mixed(keys))):
                    np.cumsum(x, dtype=np.uint64, out=total[k, 1:])
                one, two = np.diff(total[:, bounds], axis=1)
                names, tokens, common = [], [], []
                for k in range(len(bounds) - 1):
                    names.append(one[k].tobytes() + two[k].tobytes() if bounds[k + 1] > bounds[k] else None)
                    some = at[k + 1] > at[k]
                    tokens.append(keys[bounds[k] : bounds[k + 1]].tobytes() if some else None)
                    common.append(signed[at[k] : at[k + 1]].view(np.int64) if some else None)
                ids = [c.slice(part.first, len(names)) for c in batch.columns[:2]]
                made = [pa.array(names, pa.binary()), pa.array(tokens, pa.binary()), pa.array(common, pa.list_(pa.int64()))]
                fields = ["doc_id", "row", "n_shingles", "node", "shingles", "signatures"]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(np.diff(bounds)), *made], fields)

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row long, n_shingles long, node binary, shingles binary, signatures array<long>"
    return stored(texts.select("doc_id", "row", "text").mapInArrow(describe, schema))


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of sorted shingles that join what was apart, as pairs of their numbers."""
    sizes = np.array([len(x) for x in sets])
    union = np.concatenate(sets)
    order = np.argsort(union, kind="stable")
    union, owners = union[order], np.repeat(np.arange(len(sets)), sizes)[order]
    label = np.arange(len(sets))
    links = []
    for k, own in enumerate(sets):
        if (label == label[k]).all():
            break
        start, end = np.searchsorted(union, own), np.searchsorted(union, own, "right")
        count = end - start
        # Shingles that another member has too.
        if 100 * (count > 1).sum() < percent * len(own):
            continue
        places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        overlap = np.bincount(owners[places], minlength=len(sets))
        for other in np.flatnonzero(100 * overlap >= percent * (len(own) + sizes - overlap)):
            if label[other] != label[k]:
                links.append((k, int(other)))
                label[label == label[other]] = label[k]
    return links


def _compare(members: DataFrame, sets: DataFrame, percent: int, all_chunks: bool) -> DataFrame:
    """Links (``a``, ``b``) between the sets of each group in ``members`` (``team``, ``node``).

    Each chunk of a large group is compared with its first one only, or with all others.
    """
    sizes = members.groupBy("team").agg(F.ceil(F.count("*") / GROUP).alias("chunks"))
    placed = members.join(sizes, "team").withColumn("own", F.pmod(F.xxhash64("node"), "chunks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    alone = F.array(F.lit(0).cast("long"))
    partners = F.when(F.col("chunks") == 1, alone).when(F.lit(all_chunks) | (F.col("own") == 0), F.array_except(every, F.array("own")))
    met = placed.withColumn("other", F.explode(partners.otherwise(alone)))
    met = met.select("node", "team", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = list(frame["node"])
        links = _links([np.frombuffer(x, np.uint64) for x in frame["shingles"]], percent)
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["a", "b"])

    whole = met.join(sets.select("node", "shingles"), "node")
    return whole.groupBy("team", "low", "high").applyInPandas(compare, "a binary, b binary")


def _link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links between distinct sets (``node``, ``shingles``, ``signatures``) that are similar, enough to join all groups."""
    # Similar sets mostly have the same smallest shingle.
    likeness = F.expr("substring(shingles, 1, 8)").alias("likeness")
    signed = stored(sets.select("node", likeness, F.explode("signatures").alias("signature")))
    homes = signed.groupBy("signature").agg(F.min(F.struct("node", "likeness"))["likeness"].alias("team"), F.count("*").alias("n"))
    matrix = signed.drop("likeness").join(homes.where("n > 1").drop("n"), "signature")
    links = stored(_compare(matrix.select("team", "node").distinct(), sets, percent, all_chunks=False))
    # Groups of several chunks, and in them the signatures whose sets are not all joined yet.
    large = matrix.select("team", "node").distinct().groupBy("team").count().where(F.col("count") > GROUP).select("team")
    rest = matrix.join(large, "team").join(connect(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rest.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = stored(rest.join(apart.select("signature"), "signature").select("team", "node").distinct())
    return links.unionAll(_compare(rest, sets, percent, all_chunks=True))


def connect(links: DataFrame) -> DataFrame:
    """Give each linked ``node`` the smallest node (``root``) that it reaches through links ``a``-``b``.

    Each round ties the neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller, until only stars are left: about log2(n) rounds.
    """
    edges, before = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a != b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct())


def group_similar(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group the documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Returns ``doc_id``, ``row`` (a hash of key and text), ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` of the group) and ``first``, true for one text of each group.
    A-Z count as a-z. Texts without words, null or empty ones among them, link with
    nothing; equal rows are one document. The group of rows that have no ``doc_id`` has none.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    described = _fingerprints(texts, width, percent)
    # Copies have equal sets; one row of each is enough.
    sets = described.where("shingles is not null").select("node", "shingles", "signatures").dropDuplicates(["node"])
    roots = connect(_link_sets(stored(sets), percent))
    # A text without words is a group of its own.
    own = F.coalesce("node", F.encode(F.col("row").cast("string"), "UTF-8"))
    rooted = described.drop("shingles", "signatures").join(roots, "node", "left").withColumn("root", F.coalesce("root", own))
    smallest = rooted.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("least"), F.min("doc_id").alias("component_id"))
    joined = rooted.join(smallest, "root")
    first = F.struct("doc_id", "row") == F.col("least")
    return joined.select("doc_id", "row", "n_shingles", "component_id", first.alias("first"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    grouped = group_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return grouped.select("doc_id", "n_shingles", "component_id")


def drop_similar(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, with all its columns."""
    return keep_rows(documents, group_similar(documents).where("first").select("row"), F.xxhash64("doc_id", "text"))
