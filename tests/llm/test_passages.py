"""Repeated passages against a plain search of all windows, on texts made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from roadlake.llm import passages

pick = random.Random(3)


def prose(words):
    return [pick.choice("abcdefgh") + str(pick.randint(0, 40)) for _ in range(words)]


def _plain(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), own in zip(rows, words):
        for k in range(len(own) - 49 if doc_id is not None else 0):
            window = tuple(own[k:k + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for (doc_id, _), own in zip(rows, words):
        gone = set()
        for k in range(len(own) - 49 if doc_id is not None else 0):
            if first[tuple(own[k:k + 50])] < doc_id:
                gone.update(range(k, k + 50))
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        out.append((str(doc_id), len(own), len(gone), sha256(kept.encode()).hexdigest()))
    return sorted(out)


def _rows():
    common, other = prose(120), prose(50)
    rows = [(k, " ".join(prose(pick.randint(0, 60)) + common[pick.randint(0, 40):pick.randint(60, 120)] + prose(30))) for k in range(60)]
    rows += [(100 + k, " ".join(prose(20) + other[:50 - k % 2] + prose(60))) for k in range(6)]
    base = prose(400)
    near = [[w if pick.random() > 0.01 else "new" for w in base] for _ in range(12)]
    rows += [(200 + k, "  ".join(words)) for k, words in enumerate([base, base, *near])]
    rows += [(300, " ".join(["la"] * 9000)), (301, " ".join(["la"] * 70)), (302, "\n".join(common)), (302, " ".join(common)), (302, "\t".join(common[:70])), (10, " ".join(common))]
    return rows + [(None, " ".join(common)), (400, None), (401, ""), (402, " \n"), (403, "é " * 50), (404, " é" * 49), (405, "é\n" * 55), (99, " ".join(prose(20000) + common))]


@pytest.mark.parametrize("words", [passages.TREE_WORDS, 1500])
def test_repeats_match_all_windows(spark, tmp, monkeypatch, words):
    monkeypatch.setattr(passages, "TREE_WORDS", words)  # once with trees alone, once with groups too large for one
    rows = _rows()
    frame = spark.createDataFrame([(*row, "mine", 1) for row in rows], "doc_id long, text string, prefix string, first int").repartition(3)
    frame.write.parquet(f"{tmp}/documents.parquet")
    found = passages.documents_without_repeats(spark, tmp).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in found) == _plain(rows)


def test_kept_text(spark):
    passage = prose(50)
    rows = [(1, " ".join(passage)), (2, " ".join(["before", *passage, "after"]))]
    kept = {r.doc_id: (r.kept, r.n_removed) for r in passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (None, 0), 2: ("before after", 50)}
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
