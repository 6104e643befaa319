"""Scores of texts against the same n-gram models in plain Python. All texts are made up for the tests."""

from collections import Counter
from math import log2

import pytest

from roadlake.llm import language_model as lm

TEXTS = ["the truck left the yard", "the truck left", None, "", "卡车今天早上离开了停车场", "司机正在休息喝茶", "雨下得很大路面湿滑",
         "the truck left the yard", "a\0b\0", "é😀 ü", "na " * 3000]


def brute(texts: list[str], target: list[str]) -> list[tuple[int, float, float]]:
    def grams(text: str) -> list[bytes]:
        data = bytes(5) + text.encode() + b"\0"
        return [data[k - 5:k + 1] for k in range(5, len(data))]

    def chances(part: list[str]):
        counts = {order: Counter(g[-order:] for text in part for g in grams(text)) for order in (2, 4, 6)}
        begun = {order: Counter() for order in counts}
        for order, found in counts.items():
            for gram, n in found.items():
                begun[order][gram[:-1]] += n

        def chance(gram: bytes, order: int) -> float:
            if not order:
                return 1 / 256
            end = gram[-order:]
            return (counts[order][end] + 4 * chance(gram, order - 2)) / (begun[order][end[:-1]] + 4)
        return chance

    models = chances(target), chances(texts)
    return [(len(grams(text)), *[sum(-log2(model(g, 6)) for g in grams(text)) / len(grams(text)) for model in models]) for text in texts]


@pytest.mark.parametrize("share", [1 << 21, 200, 1])
def test_scores_equal_plain_models(spark, monkeypatch, share):
    """Whether n-grams are sent to the tasks or joined makes no difference, nor does the size of a block."""
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    frame = spark.createDataFrame([(k, text, "mine") for k, text in enumerate(TEXTS)], "doc_id long, text string, gram string").repartition(3)
    found = sorted(lm.score_documents(frame, frame.where("doc_id in (0, 4)")).collect())
    plain = brute([text or "" for text in TEXTS], [TEXTS[0], TEXTS[4]])
    assert [row.doc_id for row in found] == list(range(len(TEXTS)))
    for row, (n, target, background) in zip(found, plain, strict=True):
        assert row.n_tokens == n
        assert (row.target_loss, row.background_loss, row.difference) == pytest.approx((target, background, target - background), abs=1e-4)
    assert found[4].difference < min(found[5].difference, found[6].difference) and found[5].difference != found[6].difference


def test_blocks_do_not_change_the_ngrams(monkeypatch):
    texts = [b"", b"abcdefghijkl" * 5, b"x", b"yz" * 40]

    def found():
        return [(int(a), int(b)) for places, grams in lm.ngrams(texts) for a, b in zip(places, grams, strict=True)]
    whole = found()
    monkeypatch.setattr(lm, "_BLOCK", 7)
    assert found() == whole and len(whole) == sum(map(len, texts)) + len(texts)


def test_rows_that_share_an_id_and_missing_targets(spark):
    rows = [(1, "one text"), (1, "another"), (None, "one text"), (1, "one text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score_documents(frame, frame.where("false")).collect()
    assert sorted((row.n_tokens, row.doc_id or 0) for row in found) == [(8, 1), (9, 0), (9, 1), (9, 1)]
    assert all(row.target_loss == pytest.approx(8) for row in found)
