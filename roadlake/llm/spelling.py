"""Spelling variants: words one edit apart, found by products of letter counts.

One edit changes the counts of at most two letters, so the squared distance of
two near words' letter counts is at most two. Matrix products of blocks of
letter counts give these distances for many pairs at once; the few pairs that
are close enough are compared letter by letter. To keep the blocks small as the
vocabulary grows, letters are dealt into classes: of the classes of two near
words, at most two differ, so words only meet where the others are equal.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import stored
from roadlake.sources.tables import read_table

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: One in so many words of a document is taken with one letter missing.
GARBLED = 31
#: A word counts as a misspelling of a near one that occurs at least so many times as often.
MORE_FREQUENT = 10
#: Letter classes, and the subsets of them that two near words may have in common.
CLASSES = ["".join(c for c in LETTERS if ord(c) % 4 == k) for k in range(4)]
SUBSETS = list(combinations(range(len(CLASSES)), len(CLASSES) - 2))
#: Words of one subset's content that go to one task at most; more are cut into blocks, compared two at a time.
BLOCK = 20_000
_ROWS, _LETTERS = 512, 1 << 22
_WORD = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LENGTH)
_WAITING = 1_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            # In Latin-1 each letter is one byte, and lower() changes A-Z alone.
            found = Counter(_WORD.findall(text.encode("latin-1", "replace").lower()))
            start = zlib.crc32(b"%s:" % (b"" if doc_id is None else b"%d" % doc_id))
            for word, n in found.items():
                place = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                if place % GARBLED == 0:
                    place %= len(word)
                    word = word[:place] + word[place + 1:]
                    if len(word) < LEAST_LENGTH:
                        continue
                counts[word] += n
            if len(counts) > _WAITING:
                yield flush()
                counts.clear()
    yield flush()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): words of LEAST_LENGTH letters or more and how often all texts have them, if LEAST_COUNT times or more.

    Every text is read whole, with A-Z in lower case. A null text has no words;
    a missing doc_id counts as an empty one where it decides which words are garbled.
    """
    counted = docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """A row for each word (in Latin-1) with how often it has each of LETTERS."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    columns = np.zeros(256, np.int64)
    columns[np.frombuffer(LETTERS.encode("latin-1"), np.uint8)] = np.arange(len(LETTERS))
    places = np.repeat(np.arange(len(words)), lengths) * len(LETTERS) + columns[letters]
    return np.bincount(places, minlength=len(words) * len(LETTERS)).reshape(len(words), -1).astype(np.float32)


def one_edit(words: list[bytes], lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter turns the word at ``a`` into the other one at ``b``, for each pair.

    It does if the letters that both share at the start and at the end are all but one of the longer word's.
    """
    longer = np.maximum(lengths[a], lengths[b])
    near = np.zeros(len(a), bool)
    for width in (32, lengths.max()):  # so that a very long word doesn't widen all others
        pairs = np.flatnonzero((longer > 32) == (width > 32))
        for k in range(0, len(pairs), max(1, _LETTERS // width)):
            part = pairs[k:k + max(1, _LETTERS // width)]
            used, place = np.unique(np.concatenate([a[part], b[part]]), return_inverse=True)
            same = np.zeros(len(part), np.int64)
            for way in (1, -1):
                letters = np.array([words[row][::way] for row in used], f"S{width}").view(np.uint8).reshape(-1, width)
                same += (letters[place[:len(part)]] != letters[place[len(part):]]).argmax(axis=1)
            near[part] = same >= longer[part] - 1
        if width <= 32 and (longer <= 32).all():
            break
    return near


def near_pairs(words: list[bytes], group: np.ndarray, subset: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (a, b) of near words of one group; rows are sorted by group and length.

    Each block of rows is multiplied with the rows of its groups that are at most
    one letter longer. A pair that meets in several subsets of classes counts in the first.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = letter_counts(words)
    squares = np.einsum("ij,ij->i", counts, counts)
    order = group * (lengths.max() + 2) + lengths
    of_class = np.array([[c in letters for letters in CLASSES] for c in LETTERS], np.float32)
    first = np.array([next((s for s, kept in enumerate(SUBSETS) if not any(bits >> c & 1 for c in kept)), -1) for bits in range(1 << len(CLASSES))])
    for start in range(0, len(words), _ROWS):
        end = min(start + _ROWS, len(words))
        reach = np.searchsorted(order, order[end - 1] + 1, "right")
        distance = squares[start:end, None] + squares[start:reach] - 2 * (counts[start:end] @ counts[start:reach].T)
        close = (distance <= 2) & (order[start:reach] <= order[start:end, None] + 1) & (group[start:reach] == group[start:end, None])
        a, b = np.nonzero(np.triu(close, 1))
        a, b = a + start, b + start
        differ = (np.abs(counts[a] - counts[b]) @ of_class > 0) @ (1 << np.arange(len(CLASSES)))
        kept = first[differ] == subset[a]
        a, b = a[kept], b[kept]
        kept = one_edit(words, lengths, a, b)
        yield a[kept], b[kept]


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, form_n, form) of the words with near ones in these rows: how many, and the most frequent."""
    rows = rows.assign(length=rows["word"].str.len()).sort_values(["content", "subset", "length"])
    words = [word.encode("latin-1") for word in rows["word"]]
    group = rows.groupby(["content", "subset"], sort=False).ngroup().to_numpy()
    n, own, across = (rows[c].to_numpy() for c in ("n", "own", "across"))
    # Place of each row by n, then by word: the smaller, the better as a form.
    by_rank = np.lexsort((np.array(words, object), -n))
    rank = np.empty(len(rows), np.int64)
    rank[by_rank] = np.arange(len(rows))
    found, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    for a, b in near_pairs(words, group, rows["subset"].to_numpy()):
        apart = ~across[a] | (own[a] != own[b])  # pairs within a block are found in the block's own task
        for x, y in ((a[apart], b[apart]), (b[apart], a[apart])):
            np.add.at(found, x, 1)
            np.minimum.at(best, x, rank[y])
    near = np.flatnonzero(found)
    form = by_rank[best[near]]
    names = rows["word"].to_numpy()
    return pd.DataFrame({"word": names[near], "n_near": found[near], "form_n": n[form], "form": names[form]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of every word of ``words`` (word, n) that has near ones."""
    contents = [F.array_join(F.array_sort(F.regexp_extract_all("word", F.lit(f"[{letters}]"), F.lit(0))), "") for letters in CLASSES]
    keys = F.array(*[F.struct(F.lit(s).alias("subset"), F.xxhash64(*[contents[c] for c in kept]).alias("content"))
                     for s, kept in enumerate(SUBSETS)])
    placed = words.select("word", "n", F.explode(keys).alias("key")).select("word", "n", "key.*")
    full = (placed.groupBy("subset", "content").count().where(F.col("count") > BLOCK)
            .select("subset", "content", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    tasks = words.count() * len(SUBSETS) // BLOCK + 1
    dealt = placed.join(full, ["subset", "content"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    task = F.when(F.col("blocks") == 1, F.pmod("content", F.lit(tasks))).otherwise(F.col("content"))
    met = dealt.select("word", "n", "subset", "content", own.alias("own"), task.alias("task"), F.explode(pairs).alias("pair"))
    partial = (met.withColumn("across", F.expr("pair.low <> pair.high")).groupBy("task", "pair")
               .applyInPandas(_near, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each chain of forms. Each round doubles the steps taken."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(chains.join(further, "root", "left").select("word", "root", "next"), "forms")
        chains = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next is not null").isEmpty():
            return chains


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that the texts have often enough.

    ``form`` is the most frequent near word if it is MORE_FREQUENT times as
    frequent (ties: the first in code-point order), else null. ``root`` follows
    the forms to the last one, and is the word itself if it has none.
    """
    words = stored(word_counts(docs), "words")
    known = words.join(near_words(words), "word", "left")
    often = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(often, F.col("form")).alias("form"), F.when(often, F.col("form_n")).alias("form_n")), "near-words")
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of the words of ``documents``."""
    return spelling_variants(read_table(spark, folder, "documents"))
