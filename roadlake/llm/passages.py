"""Passages that repeat across documents, found by suffix trees over words.

A text's suffixes, one for each word, meet in groups that are named by a
prefix: the run of PREFIX words with the smallest hash among their first WINDOW
words. Neighbouring suffixes mostly share it and travel as one piece of text.
Each group that fits a task becomes a suffix tree, whose nodes at a depth of
WINDOW words with suffixes of several documents are the repeats. A group that is
too large is split by longer prefixes: all WINDOW words of a suffix then name
its node, and only the smallest document of each node is gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import GOLDEN, mix, stored, text_bytes
from roadlake.sources.tables import read_table

#: Words in a row that must be the same, and words in a prefix that names a group.
WINDOW, PREFIX = 50, 8
#: Words that one task makes a suffix tree of, on average; a group with more gets longer prefixes.
TREE_WORDS = 200_000
#: Suffixes, at most, that travel as one piece.
PIECE = 4096
_SEGMENT = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``; long texts are split a segment at a time."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + _SEGMENT)
        end = cut.start() if cut else len(text)
        if words := text[start:end].split():
            yield words
        start = end


def _codes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes, from those of half the length."""
    width = 1
    while width < length and len(codes):
        step = min(width, length - width)
        codes, width = mix(codes[:-step] * GOLDEN + codes[step:]), width + step
    return codes


def prefixes(codes: np.ndarray) -> np.ndarray:
    """For every window of WINDOW words, the smallest hash of PREFIX words in it."""
    if len(codes) < WINDOW:
        return np.zeros(0, np.uint64)
    least, width, runs = hashes(codes, PREFIX), 1, WINDOW - PREFIX + 1
    while width < runs:
        step = min(width, runs - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text the number and digest of its words, joined by one space, and its prefixes."""
    for batch in batches:
        sizes, digests, found = [], [], []
        for text in text_bytes(batch.column("text")):
            digest, parts = sha256(), []
            for words in words_of(text):
                digest.update(b" " * bool(parts) + b" ".join(words))
                parts.append(_codes(words))
            codes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            sizes.append(len(codes))
            digests.append(digest.hexdigest())
            found.append(np.unique(prefixes(codes)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_words", "words_sha256", "prefixes"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose suffixes belong to one of its ``prefixes``."""
    for batch in batches:
        for doc_id, key, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text", "prefixes")), strict=True):
            codes = np.concatenate([_codes(words) for words in words_of(text.cast(pa.binary()).as_py())])
            own = prefixes(codes)
            cuts = np.unique(np.concatenate([[0, len(own)], np.flatnonzero(own[1:] != own[:-1]) + 1, np.arange(0, len(own), PIECE)]))
            shared = np.isin(own[cuts[:-1]], np.array(wanted.as_py(), np.int64).view(np.uint64))
            starts, ends = cuts[:-1][shared], cuts[1:][shared]
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()] * n, pa.int64()), pa.array([key.as_py()] * n, pa.int64()), pa.array(own[starts].view(np.int64)), pa.array(starts),
                 pa.array([codes[a:b + WINDOW - 1].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "text_key", "prefix", "start", "words"])


def deep_nodes(codes: np.ndarray) -> np.ndarray:
    """The node of the suffix tree over ``codes`` that each suffix passes at a depth of WINDOW words.

    Suffixes are sorted by their first word, then by twice as many words in each
    round; equal ones are at the same node. The last suffixes are too short and left out.
    """
    nodes, width = np.unique(codes, return_inverse=True)[1], 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        nodes, width = np.unique(nodes[:-step] * len(codes) + nodes[step:], return_inverse=True)[1], width + step
    return nodes


def _repeats(pieces: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, text_key, first, last): stretches of suffixes that start a window which a smaller document has too."""
    codes = [np.frombuffer(words, np.uint64) for words in pieces["words"]]
    sizes = np.array([len(part) for part in codes])
    row = np.repeat(np.arange(len(codes)), sizes - WINDOW + 1)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes - WINDOW + 1) - sizes + WINDOW - 1, sizes - WINDOW + 1)
    nodes = deep_nodes(np.concatenate(codes))[(np.cumsum(sizes) - sizes)[row] + place]
    doc_ids = pieces["doc_id"].to_numpy()[row]
    smallest = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, nodes, doc_ids)
    found = np.flatnonzero(doc_ids > smallest[nodes])
    row, place = row[found], place[found] + pieces["start"].to_numpy()[row[found]]
    new = np.append(True, (np.diff(row) != 0) | (np.diff(place) != 1))[:len(found)]
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(found)])
    return pd.DataFrame({"doc_id": doc_ids[found][first], "text_key": pieces["text_key"].to_numpy()[row[first]], "first": place[first], "last": place[last]})


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the pieces by itself, named by two hashes of its first WINDOW words."""
    for batch in batches:
        for doc_id, key, start, words in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "start", "words")), strict=True):
            codes = np.frombuffer(words, np.uint64)
            names = [hashes(part, WINDOW).view(np.int64) for part in (codes, mix(codes + GOLDEN))]
            n = len(names[0])
            yield pa.RecordBatch.from_arrays([*(pa.array(np.full(n, x)) for x in (doc_id, key)), pa.array(np.arange(start, start + n)), *map(pa.array, names)],
                                             ["doc_id", "text_key", "first", "name", "other"])


def repeated_windows(pieces: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, last) of the windows in ``pieces`` that documents with a smaller id have too."""
    weight = F.sum(F.length("words") / 8)
    sizes = stored(pieces.groupBy("prefix").agg(weight.alias("size")), "group-sizes")
    trees = int((sizes.agg(F.sum("size")).first()[0] or 0) // TREE_WORDS) + 1
    large = sizes.where(F.col("size") > TREE_WORDS).select("prefix")
    small = pieces.join(large, "prefix", "left_anti").withColumn("tree", F.pmod(F.xxhash64("prefix"), F.lit(trees)))
    runs = small.groupBy("tree").applyInPandas(_repeats, "doc_id long, text_key long, first long, last long")

    single = stored(pieces.join(large, "prefix", "left_semi").select("doc_id", "text_key", "start", "words")
                    .mapInArrow(_suffixes, "doc_id long, text_key long, first long, name long, other long"), "suffixes")
    # Both are written out by themselves, so that a node with very many suffixes can be split where they meet its row.
    nodes = stored(single.groupBy("name", "other").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
                   .where("largest > smallest"), "shared-nodes")
    later = stored(single.join(nodes, ["name", "other"]).where("doc_id > smallest").select("doc_id", "text_key", "first"), "later-suffixes")
    return runs.union(later.select("doc_id", "text_key", "first", F.col("first").alias("last")))


def _trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, size, runs in zip(text_bytes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("n_words", "runs")), strict=True):
            change = np.zeros(size + 1, np.int64)
            np.add.at(change, [run["first"] for run in runs], 1)
            np.add.at(change, [run["last"] + WINDOW for run in runs], -1)
            stays, place, left = np.cumsum(change)[:-1] == 0, 0, []
            for words in words_of(text):
                left.append(b" ".join(compress(words, stays[place:place + len(words)])))
                place += len(words)
            removed.append(int(size - stays.sum()))
            kept.append(b" ".join(filter(None, left)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "text_key", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, words_sha256) of every row of ``docs``.

    A word goes if it is in a window of WINDOW words that also starts in a
    document with a smaller doc_id. ``kept`` is what is left, joined by one
    space, or null where nothing was removed; ``words_sha256`` is the digest of
    all words, joined likewise. Texts with the same words are searched once.
    Null texts have no words. Rows without a doc_id keep all words, and rows
    that share one take nothing from each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    described = stored(texts.mapInArrow(_described, "doc_id long, text_key long, n_words long, words_sha256 string, prefixes array<long>"), "described")
    long = described.where((F.col("n_words") >= WINDOW) & F.col("doc_id").isNotNull())
    first = stored(long.groupBy("words_sha256").agg(F.min(F.struct("doc_id", "text_key")).alias("first")), "first-of-each-text")

    held = long.join(first.select("first.*"), ["doc_id", "text_key"], "left_semi").select("doc_id", "text_key", F.explode("prefixes").alias("prefix"))
    shared = held.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("high > low").select("prefix")
    wanted = held.join(shared, "prefix").groupBy("doc_id", "text_key").agg(F.collect_set("prefix").alias("prefixes"))
    searched = stored(texts.join(wanted, ["doc_id", "text_key"]), "searched-texts")
    pieces = stored(searched.mapInArrow(_pieces, "doc_id long, text_key long, prefix long, start long, words binary"), "pieces")

    runs = repeated_windows(pieces).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    sizes = long.select("doc_id", "text_key", "n_words").distinct()
    cut = searched.select("doc_id", "text_key", "text").join(runs.join(sizes, ["doc_id", "text_key"]), ["doc_id", "text_key"])
    trimmed = stored(cut.mapInArrow(_trimmed, "doc_id long, text_key long, n_removed long, kept string"), "trimmed").dropDuplicates(["doc_id", "text_key"])

    copy = F.coalesce(F.col("doc_id") > F.col("first.doc_id"), F.lit(False))
    return (described.drop("prefixes").join(first, "words_sha256", "left").join(trimmed, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, "").otherwise(F.col("kept")).alias("kept"), "words_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without passages that earlier ones have."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.coalesce(F.sha2("kept", 256), "words_sha256").alias("kept_sha256"))
