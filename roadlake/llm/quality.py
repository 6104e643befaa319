"""A quality classifier learned without labels, from rules of thumb that overlap.

Each rule votes for or against a text or abstains. Expectation-maximisation over
the corpus's vote patterns estimates how reliable each rule is, and thereby how
likely a text with some votes is good. A linear scorer over hashed features then
learns these likelihoods and rates all texts, also where the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import mix, text_bytes
from roadlake.llm.shingle_join import word_hashes
from roadlake.sources.tables import read_table

#: Texts, at most, that the scorer is fitted on.
TRAINING_ROWS = 4000
FEATURES = 2048

#: Measure, and the value from which on it speaks against a text. Below, the rule abstains: that a text lacks one
#: fault says little about others.
RULES = {
    "symbols": 0.08,    # share of #, $, %, &, *, |, ! and the like in all but white space
    "endings": 0.20,    # share of words that end in such a symbol
    "capitals": 0.50,   # share of capitals in letters A-Z
    "wordless": 0.15,   # share of words without a letter
    "repeated": 0.15,   # share of words equal to the one before
    "same pairs": 0.5,  # share of neighbouring words that occurred together before, in stretches of 200 words
}
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*|!<>=@^~_{}[]\\/+`", np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_SMALL = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_LETTER = _CAPITAL | _SMALL | (np.arange(256) >= 128)


def measures(text: bytes) -> list[float]:
    """The measures of RULES, in order; all are 0 for a text without words."""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(RULES)
    data = np.frombuffer(text, np.uint8)
    counts = np.bincount(data, minlength=256)
    space = _SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True))
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    letters = np.add.reduceat(_LETTER[data].astype(np.int32), starts)  # up to the next word; white space has none
    capitals, small = counts[_CAPITAL].sum(), counts[_SMALL].sum()
    pairs = mix(words[:-1]) + words[1:]
    distinct = sum(len(np.unique(pairs[k:k + 200])) for k in range(0, len(pairs), 200))
    return [counts[_SYMBOL].sum() / counts[~_SPACE].sum(), np.mean(_SYMBOL[data[ends]]), capitals / max(capitals + small, 20),
            np.mean(letters == 0), np.sum(words[1:] == words[:-1]) / max(len(words), 5), (len(pairs) - distinct) / max(len(pairs), 1)]


def _pattern(text: bytes) -> int:
    """The rules that speak against ``text``, as bits."""
    return sum((value >= limit) << k for k, (value, limit) in enumerate(zip(measures(text), RULES.values(), strict=True)))


def fit_votes(against: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a text is good, for each vote pattern, by expectation-maximisation.

    ``against`` has a row for each pattern that says which rules object,
    ``counts`` its texts. Starts from texts without objections as the good ones
    and learns how often each rule objects to good and to bad texts.
    """
    good = np.where(against.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        objects = (weight @ against + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = np.log(prior)[:, None] + np.log(objects) @ against.T + np.log(1 - objects) @ (1 - against.T)
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return good


def features(text: bytes) -> np.ndarray:
    """Hashed counts of byte trigrams, and of words equal to the one before, as square roots of shares."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    found = np.zeros(FEATURES)
    for start in range(0, max(len(data) - 2, 0), 1 << 20):
        part = data[start:start + (1 << 20) + 2].astype(np.uint32)
        found += np.bincount(((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    words = word_hashes(text)
    repeats = np.sum(words[1:] == words[:-1])
    place = int(mix(np.array([FEATURES], np.uint64))[0] % np.uint64(FEATURES))
    found = found / max(found.sum(), 1)
    found[place] += repeats / max(len(words), 1)
    return np.sqrt(found).astype(np.float32)


def fit_scorer(rows: np.ndarray, good: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is constant."""
    weights = ahead = np.zeros(rows.shape[1] + 1)
    for k in range(rounds):
        wrong = 1 / (1 + np.exp(-(rows @ ahead[:-1].astype(np.float32) + ahead[-1]))) - good
        slope = np.append(wrong.astype(np.float32) @ rows, wrong.sum()) / len(rows)
        before, weights = weights, ahead - 4 * (slope + 1e-5 * ahead)
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def training_texts(docs: DataFrame, rows: int) -> DataFrame:
    """About TRAINING_ROWS texts of ``docs``, which has ``rows`` rows, picked by a hash; all if it has no more."""
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    return docs.where(place < int(min(1.0, TRAINING_ROWS / rows) * (1 << 62))).select("text").limit(TRAINING_ROWS)


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer for ``docs``.

    The votes of all texts are counted. The scorer is fitted on at most
    TRAINING_ROWS texts, picked by a hash.
    """
    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_pattern(text) for text in text_bytes(batch.column(0))], pa.int64())], ["pattern"])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(map(_pattern, texts), pa.int64()), pa.array([features(text).tobytes() for text in texts])],
                                             ["pattern", "features"])

    counted = docs.select("text").mapInArrow(patterns, "pattern long").groupBy("pattern").count().toPandas().sort_values("pattern")
    if not len(counted):
        return np.zeros(FEATURES + 1)
    numbers = counted["pattern"].to_numpy()
    good = fit_votes((numbers[:, None] >> np.arange(len(RULES)) & 1), counted["count"].to_numpy())
    sample = training_texts(docs, int(counted["count"].sum())).mapInArrow(described, "pattern long, features binary").toPandas()
    if not len(sample):  # a few rows, repeated very often, can all be passed over
        first = docs.orderBy(F.xxhash64("doc_id", "text")).select("text").limit(TRAINING_ROWS)
        sample = first.mapInArrow(described, "pattern long, features binary").toPandas()
    rows = np.stack([np.frombuffer(row, np.float32) for row in sample["features"]])
    return fit_scorer(rows, good[np.searchsorted(numbers, sample["pattern"])])


def rate(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``_quality``, the chance that the text is good; null for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [1 / (1 + np.exp(-float(features(text) @ weights[:-1] + weights[-1]))) if text.strip() else None
                      for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "_quality"])

    schema = docs.select("*", F.lit(None).cast("double").alias("_quality")).schema
    return docs.mapInArrow(run, schema)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is more likely good than not; texts without words go."""
    return rate(docs, train(docs)).where("_quality >= 0.5").select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, quality, kept) of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return rate(docs, train(docs)).select("doc_id", F.col("_quality").alias("quality"), F.coalesce(F.col("_quality") >= 0.5, F.lit(False)).alias("kept"))
