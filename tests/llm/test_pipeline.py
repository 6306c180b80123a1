"""The corpus pipeline: each stage on what its predecessor kept."""

from __future__ import annotations

import os

import pytest
from cairn.llm import digests, language, mixing, similar

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")


def test_stages_keep_whole_rows(spark, documents, documents_dir):
    table = spark.read.parquet(f"{documents_dir}/documents.parquet")
    texts = {r[0]: r[1] for r in documents}
    readable = language.drop_unreadable(spark, table, documents_dir)
    assert readable.columns == table.columns
    kept = {r["doc_id"] for r in readable.collect()}
    assert kept == {k for k, t in texts.items() if any(c.isalpha() for c in t or "")}
    distinct = digests.drop_copies(spark, readable, documents_dir).collect()
    assert sorted(r["text"] for r in distinct) == sorted({texts[k] for k in kept})


def test_one_of_each_group_of_near_copies_stays(spark):
    # Invented words: a text of 200 with one word changed each time, and texts of other words.
    words = [f"word{k}" for k in range(200)]
    rows = [(k, " ".join([*words[: 9 * k], "other", *words[9 * k + 1 :]]), "a", "b") for k in range(12)]
    rows += [(k, " ".join(f"{w}x{k}" for w in words), None, None) for k in range(20, 25)] + [(30, None, "a", None), (31, "", "a", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id string")
    different = similar.drop_similar(spark, table, "")
    assert different.columns == table.columns
    assert sorted(r["doc_id"] for r in different.collect()) == [0, 20, 21, 22, 23, 24, 30, 31]


def test_the_mix_cuts_and_repeats_texts(spark, documents, documents_dir):
    table = spark.read.parquet(f"{documents_dir}/documents.parquet")
    mixed = mixing.apply_mix(spark, table, documents_dir)
    assert mixed.columns == table.columns
    size = mixing.count_words(mixed["text"]).alias("n")
    found = {}
    for row in mixed.select("source", size).collect():
        found[row["source"]] = found.get(row["source"], 0) + row["n"]
    targets = {r["source"]: r["target"] for r in _targets(spark, documents_dir)}
    assert all(abs(found.get(s, 0) - t) <= 1 for s, t in targets.items())


def _targets(spark, folder):
    taken = mixing.mix_of_documents(spark, folder)
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return taken.join(table, "doc_id").select("source", "target").distinct().collect()
