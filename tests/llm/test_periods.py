"""Runs of repeated words against a plain search of every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from cairn.llm.periods import digests_of_runs, find_runs
from tests.llm.conftest import GAP


def runs_of(text: str | None, fewest: int = 6, turns: int = 4) -> list[tuple[int, int, int]]:
    """All runs by trying every period from the shortest and every start."""
    words = GAP.findall(text or "")
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // turns + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            # A stretch with a shorter period was found with that one.
            if end - start >= max(fewest, turns * period) and (start, end) not in found:
                found[start, end] = period
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping_texts() -> list[str | None]:
    """Made-up texts over few words, in which runs touch, overlap and hold shorter runs."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "x " * 400, "a b " * 3, "a b " * 4, "é\tb\x0bc\n" * 9 + "é"]
    for _ in range(300):
        text: list[str] = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices("abc", k=rng.randint(1, 6))
            text += (unit * rng.randint(1, 7))[: rng.randint(1, 40)]
        texts.append(" ".join(text))
    unit = [f"w{k}" for k in range(700)]
    return [*texts, " ".join(unit * 5 + unit[:99]), " ".join((["a"] * 7 + ["b"]) * 6 + ["a"] * 3)]


def test_runs_and_collapsed_texts(spark, documents):
    texts = [*looping_texts(), *[d[1] for d in documents if len(d[1] or "") < 20000]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in find_runs(frame).collect()}
    assert len(rows) == len(texts)
    for key, text in enumerate(texts):
        expected = runs_of(text)
        assert [tuple(r) for r in rows[key]["runs"]] == expected, text
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        words = GAP.findall(text or "")
        assert rows[key]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[key]["n_words"] == len(words)
    assert sum(len(r["runs"]) for r in rows.values()) > 200


def test_two_turns_are_enough_on_request(spark):
    texts = looping_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_runs(frame, fewest=4, turns=2).collect():
        assert [tuple(x) for x in r["runs"]] == runs_of(texts[r["doc_id"]], 4, 2)
    with pytest.raises(ValueError, match="two turns"):
        find_runs(frame, turns=1)


def test_digests_name_the_most_repetitive_run(spark):
    # Equal ratios 8/2 and 4/1 would tie; the longest by period wins, else the first.
    frame = spark.createDataFrame([(1, "a b a b a b a b c d c d c d c d"), (2, "q " * 12 + "a b " * 4), (3, None), (3, "once")], "doc_id long, text string")
    rows = digests_of_runs(frame).orderBy("doc_id", "n_runs").collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 2, 0, 8, 2, 4000), (2, 2, 0, 12, 1, 12000)] + [(3, 0, None, None, None, None)] * 2
    digest = [hashlib.sha256(x).hexdigest() for x in (b"0,8,2\n8,8,2\n", b"a b c d", b"", b"once")]
    assert tuple(rows[0])[6:] == (digest[0], digest[1])
    assert {tuple(r)[6:] for r in rows[2:]} == {(digest[2], digest[2]), (digest[2], digest[3])}


def test_an_empty_table_gives_no_rows(spark):
    assert digests_of_runs(spark.createDataFrame([], "doc_id long, text string, runs int, best string")).count() == 0
