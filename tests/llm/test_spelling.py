"""Spelling variants against all pairs of words, on words made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from roadlake.llm import spelling


def _edits_once(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _plain(docs):
    """The same result, one pair of words after the other."""
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    n = {word: k for word, k in counts.items() if len(word) >= 7 and k >= 2}
    near = {word: [other for other in n if _edits_once(word, other)] for word in n}
    best = {word: min(others, key=lambda w: (-n[w], w), default=None) for word, others in near.items()}
    form = {word: other if other and n[other] >= 10 * n[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, form[word] or "", root(word), n[word], len(near[word]), n.get(form[word], 0)) for word in n)


def _found(frame):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(frame).collect())


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # once with room for all words, once cut into blocks
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(6, 9))) for _ in range(120)] + ["aaaaaaa", "aaaaaaaa", "Straßen", "x" * 3000, "ÀLLÉÉSS"]
    chain = ["kilometers"] * 300 + ["kilometres"] * 0 + ["kilometer"] * 25 + ["kilomeer"] * 2
    docs = [(k, " ".join(pick.choices(words, weights=[1 + 40 * (j % 9 == 0) for j in range(len(words))], k=80))) for k in range(60)]
    docs += [(100, ", ".join(chain)), (100, ", ".join(chain)), (None, "straßen Straßen STRAßEN 漢字abcdeabx abcdeabx"), (101, None), (102, ""), (103, "퟿word")]
    frame = spark.createDataFrame([(*row, "mine") for row in docs], "doc_id long, text string, n string").repartition(3)
    found = _found(frame)
    assert found == _plain(docs)
    assert any(form != root for _, form, root, *_ in found if form) and len(found) > 80


def test_no_words(spark):
    assert not _found(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"))
    assert not _found(spark.createDataFrame([], "doc_id long, text string"))
