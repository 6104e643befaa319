"""Finding secrets in texts: a wide search for candidates, and a random forest that removes false findings.

The forest looks at a candidate's length, how its characters follow each other,
how much of it is made of frequent words, the path it stands in and the words
around it. It is trained on labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import FrequentValues, stored
from roadlake.sources.tables import read_table

#: Anything long without a gap, of characters that keys and tokens are made of; ``=`` only fills up a value's end.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{16,}(?:={1,2}(?![A-Za-z0-9_+/=-]))?")
#: Words of at least four letters that make up more than one in so many; they form the dictionary.
DICTIONARY_SHARE = 5000
#: Labelled findings, at most, that the forest is trained on.
TRAINING_ROWS = 20_000

#: Formats that issuers publish for their keys.
ISSUED = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35}")
#: A name that tells its value is secret, and the value: all between quotes, or all up to a gap.
NAMED = re.compile(r"""(?:token|secret|passw(?:or)?d|api_?key|private_?key)["']?\s*[:=]\s*"""
                   r"""(?:(?P<quote>["'])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)|["']?(?P<bare>[^\s"']\S*))""", re.I)
#: What may as well be a word of prose, as in "the secret: patience".
_WORD = re.compile(r"[^\W\d_]{1,15}[.!?)]*")
_KINDS = str.maketrans({c: k for k, cs in {"a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}.items() for c in cs})
#: Runs of letters and of digits follow each other in these ways.
STEPS = ("aa", "aA", "a0", "Aa", "AA", "A0", "0a", "0A", "00")
#: Hashed words around a candidate, and of its path.
AROUND, PATH = 16, 4


def frequent_words(docs: DataFrame) -> list[str]:
    """Lower-case words of four letters or more with over 1/DICTIONARY_SHARE of all such words, at most DICTIONARY_SHARE of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, total = FrequentValues(2 * DICTIONARY_SHARE), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                words = pc.list_flatten(pc.utf8_split_whitespace(pc.ascii_lower(batch.column(0).slice(k, 1000))))
                words = pc.utf8_trim(words, ".,;:!?()\"'")
                counted = words.filter(pc.greater_equal(pc.utf8_length(words), 4)).value_counts()
                total += pc.sum(counted.field("counts")).as_py() or 0
                summary.add(*_sorted(counted))
        values = [None] if summary.values is None else [None, *summary.values]
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array([total, *summary.counts], pa.int64())], ["word", "n"])

    counts = stored(docs.select(F.coalesce("text", F.lit(""))).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.where("word is null").select("n").first()
    frequent = counts.where(F.col("word").isNotNull() & (F.col("n") > (total.n if total else 0) / DICTIONARY_SHARE))
    return sorted(row.word for row in frequent.select("word").collect())


def _sorted(counted: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    order = pc.array_sort_indices(counted.field("values"))
    return (np.array(counted.field("values").take(order).to_pylist(), dtype=object), counted.field("counts").take(order).to_numpy())


def _hashed(words: list[str], size: int) -> list[float]:
    counts = [0.0] * size
    for word in words:
        counts[sum(k * b for k, b in enumerate(word.lower().encode(), 7)) % size] = 1.0
    return counts


def describe(value: str, before: str, after: str, path: str, dictionary: set[str]) -> list[float]:
    """What the forest knows of a candidate."""
    shape = value.translate(_KINDS)
    steps = Counter(a + b for a, b in pairwise(shape))
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    known, place, lower = 0, 0, value.lower()
    while place < len(lower):
        length = next((n for n in range(12, 3, -1) if lower[place:place + n] in dictionary), 0)
        known += length
        place += length or 1
    near = re.findall(r"[^\W\d_]+|[=:\"'<>@]", before)[-3:] + re.findall(r"[^\W\d_]+|[\"'<>@]", after)[:1]
    return [min(len(value), 200), entropy, known / len(value), *(steps[s] / len(value) for s in STEPS),
            *_hashed(near, AROUND), *_hashed(re.findall(r"[A-Za-z]+", path), PATH)]


def spans(text: str) -> list[tuple[int, int, bool, bool | None]]:
    """(start, end, issued, named) of every candidate in ``text``, in order.

    These are keys in an issuer's format, also inside longer runs, values of
    telling names, of any length, and long runs in what is left. ``named`` is
    None for a value that may be a word of prose.
    """
    found: dict[tuple[int, int], tuple[bool, bool | None]] = {}
    for match in NAMED.finditer(text):
        a, b = match.span("quoted" if match["quoted"] else "bare")
        if match["bare"]:
            b = a + len(match["bare"].rstrip(",;"))
        if a < b:
            found[a, b] = (False, None if match["bare"] and _WORD.fullmatch(text, a, b) else True)
    for match in ISSUED.finditer(text):
        a, b = match.span()
        if not (a and text[a - 1].isalnum() or text[b:b + 1].isalnum()):
            found[a, b] = (True, found.get((a, b), (True, False))[1])
    place = 0
    for a, b in [*sorted(found), (len(text), len(text))]:
        if a > place:
            found |= {match.span(): (False, False) for match in CANDIDATE.finditer(text, place, a)}
        place = max(place, b)
    return [(*span, *found[span]) for span in sorted(found)]


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """(doc_id, start, end, value, issued, named, features) of every candidate in every text, positions in code points.

    A null text has none. ``source`` of ``docs`` serves as the path.
    """
    words = docs.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set(words.value)
        for batch in batches:
            found: list[tuple] = []
            for doc_id, text, path in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for a, b, issued, named in spans(text):
                    found.append((doc_id, a, b, text[a:b], issued, named,
                                  describe(text[a:b], text[max(a - 40, 0):a], text[b:b + 20], path, known)))
            if found:
                doc_ids, starts, ends, values, issued, named, features = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (doc_ids, starts, ends, values, issued)), pa.array(named, pa.bool_()), pa.array(features)],
                                                 ["doc_id", "start", "end", "value", "issued", "named", "features"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")), F.coalesce("source", F.lit("")))
    return texts.mapInArrow(run, "doc_id long, start long, end long, value string, issued boolean, named boolean, features array<double>")


def label_findings(found: DataFrame) -> DataFrame:
    """``found`` with a ``label`` where it is beyond doubt, for corpora without reviewed findings.

    1: an issuer's format, or a value given to a name like token or password.
    0: letters of one case only, or digits only, without such a name.
    A value that ``named`` leaves open has no label.
    """
    plain = F.col("value").rlike("^(?:[A-Z]?[a-z_/=+-]+|[A-Z_/=+-]+|[0-9_/=+-]+)$")
    return found.withColumn("label", F.when(F.col("issued") | F.col("named"), 1.0).when(plain & ~F.col("named"), 0.0)).where("label is not null")


def keep_likely_secrets(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, start, end, value, probability, is_secret) of every candidate, rated by a forest trained on ``labelled``.

    Each label gets at most half of TRAINING_ROWS, picked by a hash. When one of
    the two labels is missing there is nothing to learn, and the probability is
    the share of secrets among the labelled, or null without any.
    """
    counts = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    columns = ["doc_id", "start", "end", "value"]
    if len(counts) < 2:
        rated = found.select(*columns, F.lit(next(iter(counts), None)).cast("double").alias("probability"))
    else:
        spread = F.pmod(F.xxhash64("value", "doc_id", "start"), F.lit(1_000_000)) / 1_000_000
        share = F.when(F.col("label") == 1, TRAINING_ROWS / 2 / counts[1.0]).otherwise(TRAINING_ROWS / 2 / counts[0.0])
        sample = stored(labelled.where(spread < share).select("label", "features").limit(TRAINING_ROWS), "findings")
        forest = RandomForestClassifier(featuresCol="x", numTrees=30, maxDepth=7, seed=7).fit(
            sample.select("label", array_to_vector("features").alias("x")))
        rated = forest.transform(found.withColumn("x", array_to_vector("features"))).select(
            *columns, vector_to_array("probability")[1].alias("probability"))
    return rated.withColumn("is_secret", F.col("probability") >= 0.5)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in ``documents`` with the chance that it is a secret. Values are given as digests only."""
    docs = read_table(spark, folder, "documents")
    found = stored(candidates(docs, frequent_words(docs)), "candidates")
    rated = keep_likely_secrets(found, label_findings(found))
    return rated.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
