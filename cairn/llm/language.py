"""Language identification: the language family first, then the language within it.

Related languages share most of their letter sequences, so one classifier for all spends
its weights on telling families apart. Here linear support vector machines first tell
the families; within the chosen family, one machine for each pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import lower_cased, slices
from cairn.sources.tables import read_table

# Families of ISO 639-1 codes; a language that stands nowhere is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "turkic": "az kk ky tr tt ug uz",
    "indic": "bn gu hi mr ne or pa sa si ur",
    "uralic": "et fi hu",
}
# The classifier learns from about so many different texts of each language, chosen by hash.
LEARNED_DOCUMENTS = 400
# Sequences of one to three bytes are counted in so many cells.
CELLS = 2048
# Texts whose cells are held at once.
TEXTS = 512
UNKNOWN = "und"


class Machines(NamedTuple):
    """Languages, the family number of each, and weights (with the offset last) for families and pairs."""

    languages: list[str]
    families: np.ndarray
    by_family: np.ndarray
    pairs: list[tuple[int, int]]
    by_pair: np.ndarray


def count_sequences(column: pa.Array) -> Iterator[np.ndarray]:
    """For runs of consecutive texts, a row of scaled counts for each text with a 1 at its end."""
    for part in slices(column):
        data = lower_cased(part.data).astype(np.uint32)
        # Capitals of the Latin-1 letters, whose first byte is 0xC3.
        capital = np.zeros(len(data), bool)
        capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        data[capital] += 32
        for first in range(0, len(part.bounds) - 1, TEXTS):
            bounds = part.bounds[first : first + TEXTS + 1]
            run = data[bounds[0] : bounds[-1]]
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            counts = np.zeros((len(bounds) - 1) * CELLS)
            key = np.zeros(len(run), np.uint32)
            for width in (1, 2, 3):
                if len(run) < width:
                    break
                key = key[: len(run) - width + 1] * np.uint32(257) + run[width - 1 :] + np.uint32(1)
                cell = (key * np.uint32(2654435761)) >> np.uint32(21)
                whole = rows[: len(key)] == rows[width - 1 :]
                counts += np.bincount((rows[: len(key)] * CELLS + cell)[whole], minlength=len(counts))
            counts = np.sqrt(counts.reshape(-1, CELLS))
            counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
            yield np.hstack([counts, np.ones((len(counts), 1))])


def separate(features: np.ndarray, sides: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine for sides 1 and -1, by subgradient steps over all rows."""
    weights, mean = np.zeros(features.shape[1]), np.zeros(features.shape[1])
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())) * sides
    for step in range(1, rounds + 1):
        inside = sides * (features @ weights) < 1
        weights += 20 / np.sqrt(step) * ((share * inside) @ features - penalty * weights)
        mean += (weights - mean) * 2 / (step + 1)
    return mean


def fit(features: np.ndarray, labels: list[str]) -> Machines:
    """Train one machine for each family against the rest and one for each pair within a family."""
    languages = sorted(set(labels))
    family = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    names = sorted({family.get(x, x) for x in languages})
    families = np.array([names.index(family.get(x, x)) for x in languages], int)
    label = np.array([languages.index(x) for x in labels], int)
    by_family = [separate(features, np.where(families[label] == k, 1, -1)) for k in range(len(names))]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if families[a] == families[b]]
    by_pair = []
    for a, b in pairs:
        both = (label == a) | (label == b)
        by_pair.append(separate(features[both], np.where(label[both] == a, 1, -1)))
    width = features.shape[1]
    return Machines(
        languages, families, np.reshape(by_family, (-1, width)), pairs, np.reshape(by_pair, (-1, width))
    )


def predict(machines: Machines, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's language and a score between 0 and 1."""
    sure = 1 / (1 + np.exp(-2 * np.clip(features @ machines.by_family.T, -20, 20)))
    chosen = sure.argmax(1)
    votes = np.where(machines.families == chosen[:, None], 0.0, -np.inf)
    margins = 1 / (1 + np.exp(-2 * np.clip(features @ machines.by_pair.T, -20, 20)))
    for k, (a, b) in enumerate(machines.pairs):
        votes[:, a] += margins[:, k]
        votes[:, b] += 1 - margins[:, k]
    rivals = np.bincount(machines.families)[chosen] - 1
    best = votes.argmax(1)
    within = np.where(rivals > 0, votes.max(1) / np.maximum(rivals, 1), 1.0)
    return best, sure.max(1) * within


def learn(documents: DataFrame, limit: int = LEARNED_DOCUMENTS) -> Machines | None:
    """Train on about ``limit`` different labelled texts of each ``lang``; None if there are none.

    Copies of a text count once. Only the counts of the chosen texts reach the driver.
    """
    usable = documents.where(F.col("lang").isNotNull() & _has_letter(F.col("text"))).select("lang", "text")
    key = F.xxhash64("text")
    sizes = F.broadcast(usable.select("lang", key.alias("key")).distinct().groupBy("lang").count())
    chance = F.pmod(key, F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = usable.join(sizes, "lang").where(chance * F.col("count") < limit).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float32).tobytes() for part in count_sequences(batch.column(1)) for row in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    rows = chosen.mapInArrow(count, "lang string, counts binary").collect()
    if not rows:
        return None
    rows.sort()
    return fit(np.array([np.frombuffer(r["counts"], np.float32) for r in rows], float), [r["lang"] for r in rows])


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, machines: Machines | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row of ``documents``, from its whole ``text``.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if
    nothing was learned. Columns of ``documents`` with the new names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    names = documents.columns
    place = names.index("text")
    asked = documents.withColumn("_letter", _has_letter(F.col("text")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch.column(len(names)).to_pylist(), bool)
            languages, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if machines and len(known):
                found = [predict(machines, x) for x in count_sequences(batch.column(place))]
                best, sure = (np.concatenate(x) for x in zip(*found, strict=True))
                languages[known] = np.array(machines.languages, object)[best[known]]
                scores[known] = sure[known]
            added = [pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*names, "lang_pred", "score"])

    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return asked.mapInArrow(answer, schema)


def held_out(key: Column) -> Column:
    """True for the quarter of the documents that is never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, having learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    machines = learn(documents.where(~held_out(F.col("doc_id"))))
    found = identify(documents.select("doc_id", "text"), machines)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def drop_unreadable(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose text has a letter, with all their columns; a null ``lang`` becomes the predicted one.

    If no document has a ``lang`` to learn from, it stays null.
    """
    machines = learn(documents.where(~held_out(F.col("doc_id"))))
    readable = documents.where(_has_letter(F.col("text")))
    if not machines:
        return readable
    return identify(readable, machines).withColumn("lang", F.coalesce("lang", "lang_pred")).select(documents.columns)
