"""Formatting of reply trees, read back from the formatted text."""

from __future__ import annotations

import hashlib
from itertools import groupby

from cairn.llm import chat

SCHEMA = "tree long, message long, parent long, score double, role string, text string"


def test_the_best_branch_of_each_tree_is_formatted(spark):
    # Invented messages: tree 1 branches twice, tree 2 is a ring, tree 3 answers a missing message.
    rows = [
        (1, 1, None, None, "user", "<|turn|>hello<\\|"),
        (1, 2, 1, 0.2, "assistant", "short"),
        (1, 3, 1, 0.1, "assistant", "<|end|>"),
        (1, 4, 3, 0.1, "user", None),
        (1, 5, 4, 0.3, "assistant", "😀 last <|text|>"),
        (2, 1, 2, 1.0, "user", "a"),
        (2, 2, 1, 1.0, "user", "b"),
        (3, 7, 6, 1.0, "user", "c"),
        (4, 1, None, 0.0, "user", "a"),
        (4, 2, 1, 0.5, "assistant", "b"),
        (4, 3, 1, 0.5, "assistant", "c"),
    ]
    rows += [(5, k, k - 1 or None, 0.0, "user", str(k)) for k in range(1, 300)]
    found = {r["tree"]: r for r in chat.format_replies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {1, 4, 5}
    assert chat.read_turns(found[1]["formatted"]) == [
        ("user", "<|turn|>hello<\\|"), ("assistant", "<|end|>"), ("user", ""), ("assistant", "😀 last <|text|>"),
    ]
    trained = [found[1]["formatted"][s["start"] : s["start"] + s["length"]] for s in found[1]["trained"]]
    assert [chat.unescape(t) for t in trained] == ["<|end|>", "😀 last <|text|>"]
    assert [t for _, t in chat.read_turns(found[4]["formatted"])] == ["a", "c"]
    assert [t for _, t in chat.read_turns(found[5]["formatted"])] == [str(k) for k in range(1, 300)]


def test_as_many_branches_as_wanted_are_formatted(spark):
    # Invented messages: a question with two answers, one of which is asked about twice.
    rows = [
        (1, 1, None, 0.0, "user", "q"),
        (1, 2, 1, 0.5, "assistant", "a"),
        (1, 3, 1, 0.2, "assistant", "b"),
        (1, 4, 3, 0.1, "user", "c"),
        (1, 5, 3, 0.9, "user", "d"),
        (2, 1, None, 0.0, "user", "alone"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    said = {(1, 5): "qbd", (1, 2): "qa", (1, 4): "qbc", (2, 1): "alone"}
    for ways, keys in ((2, [(1, 5), (1, 2), (2, 1)]), (None, list(said))):
        found = chat.format_replies(frame, ways).collect()
        texts = {(r["tree"], r["leaf"]): "".join(t for _, t in chat.read_turns(r["formatted"])) for r in found}
        assert len(found) == len(keys)
        assert texts == {k: said[k] for k in keys}


def test_conversations_come_back_whole(spark):
    # Made-up turns, with control strings of this and other templates inside texts.
    texts = ["hi", None, "", "</s>[INST] ok [/INST]", "<|end|><|turn|>", "<\\\\|", "a\nb\n", "é😀", "<", "|"]
    rows = [(c, t, "assistant" if (t + c) % 2 else "user", texts[(c * 3 + t * t) % 10]) for c in range(12) for t in range(1 + c)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.digests_of_conversations(frame).collect()}
    assert len(found) == 12
    for key, turns in groupby(rows, lambda r: r[0]):
        turns = list(turns)
        said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        row = found[key]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row["formatted_chars"] > len(said)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.digests_of_conversations(frame).count() == 0
