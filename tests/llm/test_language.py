"""Held-out accuracy of language identification."""

from __future__ import annotations

import random

from cairn.llm import language


def make_texts(count: int) -> list[tuple]:
    """Made-up words with the letters and endings of four languages, two of them related."""
    rng = random.Random(3)
    parts = {
        "en": "the th ing tion er on an re he in ed nd ou sh wh ly".split(),
        "de": "sch ein ung der ich en er ge und ß ü ä ch te ver zu".split(),
        "fr": "eau tion que é è les ou aient eux re la ç oi un de".split(),
        "es": "ción ñ os as el la que ar ado ente es de un y á".split(),
    }
    rows = []
    for k in range(count):
        lang = rng.choice(list(parts))
        words = ("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80)))
        rows.append((k, " ".join(words), lang))
    return rows


def test_held_out_texts_get_their_language(spark, tmp_path):
    rows = make_texts(600) + [(900, None, "en"), (901, "12 -- 3!", "de"), (902, "", None), (903, "the thing " * 90000, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in language.languages_of_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    asked = [(found[k]["lang_pred"], lang) for k, _, lang in rows[:600] if found[k]["held_out"]]
    assert len(asked) > 100
    assert sum(a == b for a, b in asked) > 0.97 * len(asked)
    assert [found[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_to_learn_from(spark, empty_dir):
    assert language.languages_of_documents(spark, empty_dir).count() == 0
    frame = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert language.identify(frame, None).first()["lang_pred"] == "und"


def test_missing_languages_are_filled_in(spark):
    # Every fifth text has lost its language.
    rows = make_texts(400)
    given = [(k, text, lang if k % 5 else None) for k, text, lang in rows] + [(900, "12 -- 3!", "de"), (901, None, None)]
    frame = spark.createDataFrame(given, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in language.drop_unreadable(spark, frame, "").collect()}
    assert found.keys() == set(range(400))
    assert all(found[k] == lang for k, _, lang in rows if k % 5)
    assert sum(found[k] == lang for k, _, lang in rows if k % 5 == 0) > 75


def test_texts_stay_if_no_language_is_given(spark):
    frame = spark.createDataFrame([(1, "words", None), (2, "--", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.drop_unreadable(spark, frame, "").collect()] == [(1, "words", None)]


def test_copies_are_learned_from_once(spark, monkeypatch):
    # Made-up texts: most German rows are copies of one of two texts.
    rows = [(f"der die {k}", "de") for k in range(15)] + [("und ich", "de"), ("und du", "de")] * 300
    rows += [(f"the {k}", "en") for k in range(15)]
    labels = []
    monkeypatch.setattr(language, "fit", lambda features, found: labels.extend(found))
    language.learn(spark.createDataFrame(rows, "text string, lang string"), limit=20)
    assert (labels.count("de"), labels.count("en")) == (17, 15)
