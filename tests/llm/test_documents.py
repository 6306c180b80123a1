"""Operators on documents against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cairn.llm import digests, lines, mixing, passages, repetition, similar
from tests.llm.conftest import GAP, words_of

QUERIES = [
    digests.copies_in_documents,
    lines.repeated_lines_of_documents,
    passages.passages_of_documents,
    similar.similar_documents,
    repetition.repetition_of_documents,
    mixing.mix_of_documents,
]


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def result(query, spark, folder, *names: str) -> dict[int, tuple]:
    rows = query(spark, folder).collect()
    found = {r["doc_id"]: tuple(r[n] for n in names) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_an_empty_table_gives_no_rows(query, spark, empty_dir):
    assert query(spark, empty_dir).count() == 0


def test_exact_copies(spark, documents, documents_dir):
    groups = defaultdict(list)
    for key, text, *_ in documents:
        groups[text or ""].append(key)
    expected = {
        k: (max(keys), len(keys), k == max(keys), sha(text)) for text, keys in groups.items() for k in keys
    }
    found = result(digests.copies_in_documents, spark, documents_dir, "keep_id", "group_size", "kept", "text_sha256")
    assert found == expected


def test_a_later_batch_keeps_what_the_index_holds(spark):
    index = digests.new_index(spark)
    first = spark.createDataFrame([(5, "a"), (9, "a"), (6, None)], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a"), (2, "b"), (3, "")], "doc_id long, text string")
    assert digests.find_copies(first, index).where("kept").count() == 2
    # The same files under another name, as a later session finds them.
    again = digests.DigestIndex(spark, index.name + "_again", index.path)
    assert [r["doc_id"] for r in digests.find_copies(later, again).where("kept").collect()] == [2]
    assert again.groups().count() == 3


def test_repeated_lines(spark, documents, documents_dir):
    def key(line: str) -> str:
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\f\r"))

    holders = defaultdict(set)
    for k, text, *_ in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    expected = {}
    for k, text, *_ in documents:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == k]
        expected[k] = len(own), len(own) - len(kept), sha("\n".join(kept))
    assert sum(n for _, n, _ in expected.values()) > 8
    assert result(lines.repeated_lines_of_documents, spark, documents_dir, "n_lines", "n_dropped", "kept_sha256") == expected


def test_repeated_passages(spark, documents, documents_dir):
    texts = {k: (text or "").encode() for k, text, *_ in documents}
    starts = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    expected = {}
    for k, text in texts.items():
        gone = np.zeros(len(text) + 2, int)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = 1
        kept = bytes(b for b, x in zip(text, gone[1:-1], strict=True) if not x)
        expected[k] = len(text), int(gone.sum()), int((np.diff(gone) == 1).sum()), sha(kept)
    assert sum(n > 0 for _, n, _, _ in expected.values()) > 20
    names = "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert result(passages.passages_of_documents, spark, documents_dir, *names) == expected


@pytest.mark.parametrize("data", [b"", b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaaaaa", b"ab" * 40 + b"\x00\x00\xff" * 9])
def test_suffixes_are_sorted_and_compared(data):
    array = np.frombuffer(data, np.uint8)
    order = passages.sort_suffixes(array)
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == expected
    shared = passages.common_prefixes(array, order)
    for place in range(1, len(data)):
        a, b = data[order[place - 1] :], data[order[place] :]
        n = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared[place] == n


def test_similar_documents(spark, documents, documents_dir):
    sets = {}
    for k, text, *_ in documents:
        words = tuple(words_of(text))
        sets[k] = {words[i : i + 3] for i in range(len(words) - 2)} if len(words) >= 3 else {words} - {()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) < len(group) - 15
    expected = {k: (len(s), group[k]) for k, s in sets.items()}
    assert result(similar.similar_documents, spark, documents_dir, "n_shingles", "component_id") == expected


def test_repetition_counts(spark, documents, documents_dir):
    expected = {}
    for k, text, *_ in documents:
        text = text or ""
        words = GAP.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        own = [x for x in text.split("\n") if GAP.search(x)]
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[k] = len(words), sum(map(len, words)), symbols, len(own) - len(set(own)), len(inside), failed
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    assert result(repetition.repetition_of_documents, spark, documents_dir, *names) == expected
    kept = result(repetition.repetition_of_documents, spark, documents_dir, "kept", "base_failed", "n_repeat_words")
    assert not any(kept and failed for kept, failed, _ in kept.values())
    assert all(kept for kept, failed, again in kept.values() if not failed and not again)


def test_mix_meets_its_targets(spark, documents, documents_dir):
    names = "size", "source_size", "target", "taken"
    found = result(mixing.mix_of_documents, spark, documents_dir, *names)
    assert found == result(mixing.mix_of_documents, spark, documents_dir, *names)
    own, by_source = {}, defaultdict(list)
    for k, text, _, source, *_ in documents:
        assert found[k][0] == len(GAP.findall(text or ""))
        own[k] = source
        by_source[source].append(k)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    sizes = {s: sum(found[k][0] for k in by_source[s]) for s in order}
    # Reshare what is above three times a source's size until nothing is.
    fixed, left = {}, sum(sizes.values())
    while free := [s for s in order if s not in fixed]:
        share = left / sum(weights[s] for s in free)
        full = [s for s in free if share * weights[s] > 3 * sizes[s]]
        if not full:
            fixed |= {s: share * weights[s] for s in free}
        for s in full:
            fixed[s] = 3 * sizes[s]
            left -= fixed[s]
    for s in order:
        rows = [found[k] for k in by_source[s]]
        assert {r[1] for r in rows} == {sizes[s]}
        assert rows[0][2] == pytest.approx(fixed[s])
        assert abs(sum(r[3] for r in rows) - fixed[s]) <= 1
        assert all(0 <= r[3] <= 3 * r[0] for r in rows)
