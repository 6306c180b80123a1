"""Documents with every odd kind of row, and the rules that several tests apply to them."""

from __future__ import annotations

import random
import re

import pytest

# White space that parts words.
GAP = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, part string, size string, target string"


def words_of(text: str | None) -> list[str]:
    """Words with A-Z in lower case; other letters stay."""
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in GAP.findall(text or "")]


def make_documents() -> list[tuple]:
    """Invented texts: plain ones, copies, near copies, shared passages and lines, null, empty, blank and very long ones."""
    rng = random.Random(5)
    # Made-up words in place of real prose.
    vocabulary = ["".join(rng.choices("abdeiklmnorstuvéßñ", k=rng.randint(2, 9))) for _ in range(900)]

    def prose(count: int) -> str:
        return " ".join(w.title() if rng.random() < 0.1 else w for w in rng.choices(vocabulary, k=count))

    texts: list[str | None] = [prose(rng.randint(1, 220)) for _ in range(60)]
    passage, line = prose(60), "  A line that MANY pages hold \t"
    texts += [f"{prose(30)}\n{line}\n{passage} {prose(20)}" for _ in range(6)]
    texts += [f"{line.lower()}\n{prose(12)}\n{line}\n\n{prose(9)}\n", f"{passage[7:]}\n{passage}", passage * 3]
    texts += [texts[3]] * 5 + [texts[7].upper()] * 2
    for _ in range(12):
        near = texts[9].split(" ") + ["end"] * 150
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [None, None, "", "", " \t\n\x0b\f\r ", "\n\n", "one", "one two", "ONE two", "123 456 --", "▁ odd space 　wide", "x" * 5000]
    texts += ["again and again " * 300, prose(30000), "a\x00b 😀 é é   line", "short\nshort\nshort\nshort line here\nshort line here"]
    texts += [prose(n) for n in range(1, 12)]
    sources = ["src0"] * 8 + ["src1", "src2", None, ""]
    return [
        (k, text, rng.choice(["en", "de", None]), rng.choice(sources), len(text or ""), "r", None, "s", "t")
        for k, text in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def documents() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def documents_dir(spark, documents, tmp_path_factory) -> str:
    """A folder whose ``documents`` table holds these rows in several files, with columns that clash with the operators' own."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A folder whose ``documents`` table has no rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder
