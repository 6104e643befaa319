"""Scoring documents by cross-entropy difference between a target and a background model.

Both are n-gram models over the bytes of UTF-8, so they share one vocabulary in
which no character of any script is unknown. The n-grams of all texts are
counted in a table that grows with the corpus. A low difference means that a
text reads more like the target texts than like the corpus at large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.common import stored, text_bytes, text_or_empty
from roadlake.sources.tables import read_table

#: Bytes in an n-gram, from the shortest model to the longest. Six hold two characters of most Asian scripts.
ORDERS = (2, 4, 6)
LONGEST = ORDERS[-1]
#: Weight of the shorter n-gram in each interpolation, in counts.
SMOOTHING = 4.0
#: An n-gram is frequent if it makes up more than one in so many of all. No more than this many can be, at 16 bytes each.
FREQUENT_SHARE = 1 << 23
MODELS = ("target", "background")
_BLOCK = 1 << 20


def ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place of the text, n-gram) for each byte of all texts and for each text's end, a block at a time.

    An n-gram is a number made of a byte and those before it, with zeros before the text and at its end.
    """
    def joined(pieces: list[bytes], places: list[int]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        grams = np.zeros(len(data) - LONGEST + 1, np.int64)
        for k in range(LONGEST):
            grams = grams << 8 | data[k:len(grams) + k]
        lengths = np.array([len(piece) - LONGEST + 1 for piece in pieces])
        # n-grams that reach from one piece into the next are passed over
        kept = np.arange(lengths.sum()) + np.repeat(np.arange(len(pieces)) * (LONGEST - 1), lengths)
        return np.repeat(places, lengths), grams[kept]

    pieces, places, size = [], [], 0
    for place, text in enumerate(texts):
        whole = bytes(LONGEST - 1) + text + b"\0"
        for start in range(0, len(text) + 1, _BLOCK):
            pieces.append(whole[start:start + _BLOCK + LONGEST - 1])
            places.append(place)
            size += len(pieces[-1])
            if size >= _BLOCK:
                yield joined(pieces, places)
                pieces, places, size = [], [], 0
    if pieces:
        yield joined(pieces, places)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's n-grams, handed on whenever there are very many different ones."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])

    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for texts in batches:
        for _, found in ngrams(text_bytes(texts.column(0))):
            new, times = np.unique(found, return_counts=True)
            both, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
            grams, counts = both, np.bincount(place, np.concatenate([counts, times]), len(both)).astype(np.int64)
            if len(grams) > 4 * _BLOCK:
                yield batch()
                grams, counts = grams[:0], counts[:0]
    yield batch()


def ngram_counts(target: DataFrame, background: DataFrame) -> DataFrame:
    """(gram, target, background): how often each n-gram of the longest order occurs in either set of texts."""
    parts = [texts.select("text").mapInArrow(_counted, "gram long, n long")
             .select("gram", *[(F.col("n") if m == model else F.lit(0).cast("long")).alias(m) for m in MODELS])
             for model, texts in zip(MODELS, (target, background), strict=True)]
    return parts[0].union(parts[1]).groupBy("gram").agg(*[F.sum(m).alias(m) for m in MODELS])


def losses(counts: DataFrame) -> DataFrame:
    """(gram, target_loss, background_loss): -log2 of the last byte's chance after the others, in either model.

    Each order leans on the one two bytes shorter, the shortest on equal chances. No key of
    these joins and windows is hot: 65,536 n-grams at most end alike, and 256 begin alike.
    """
    def ending(order: int) -> F.Column:
        return F.col("gram").bitwiseAND((1 << 8 * order) - 1)

    chances = None
    for order in ORDERS:
        found = counts.groupBy(ending(order).alias("gram")).agg(*[F.sum(m).alias(m) for m in MODELS])
        if chances is None:
            found = found.select("*", *[F.lit(1 / 256).alias(f"{m}_shorter") for m in MODELS])
        else:
            shorter = chances.select(F.col("gram").alias("ending"), *[F.col(f"{m}_chance").alias(f"{m}_shorter") for m in MODELS])
            found = found.withColumn("ending", ending(order - 2)).join(shorter, "ending")
        alike = Window.partitionBy(F.shiftright("gram", 8))
        chances = found.select("gram", *[
            ((F.col(m) + SMOOTHING * F.col(f"{m}_shorter")) / (F.sum(m).over(alike) + SMOOTHING)).alias(f"{m}_chance") for m in MODELS])
    return chances.select("gram", *[(-F.log2(f"{m}_chance")).alias(f"{m}_loss") for m in MODELS])


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, difference) in bits per byte, for every row of ``docs``.

    The background model counts all of ``docs``, the target model the texts of
    ``target``. A text's end counts as a token, so empty and null texts have a
    score too. Repeated rows, also those that share an id, are scored one by one.
    Without target texts, the target model knows nothing and rates all bytes alike.

    Losses of frequent n-grams are sent to every task, which adds them up where
    the texts are read. All others are joined to the table of losses.
    """
    texts = text_or_empty(docs)
    counts = stored(ngram_counts(text_or_empty(target), texts), "ngram-counts")
    table = stored(losses(counts), "ngram-losses")
    total = counts.agg(F.sum("background")).first()[0] or 0
    frequent = table.join(counts.where(F.col("background") > total / FREQUENT_SHARE), "gram", "left_semi").toPandas().sort_values("gram")
    shared = docs.sparkSession.sparkContext.broadcast((
        frequent["gram"].to_numpy(np.int64), frequent[[f"{m}_loss" for m in MODELS]].to_numpy(np.float32)))
    schema = "row long, doc_id long, gram long, n_tokens long, target_loss double, background_loss double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, loss = shared.value
        names = [part.split()[0] for part in schema.split(", ")]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            size = batch.num_rows
            n, sums = np.zeros(size, np.int64), np.zeros((2, size))
            for owner, grams in ngrams(text_bytes(batch.column("text"))):
                n += np.bincount(owner, minlength=size)
                place = np.searchsorted(known, grams)
                place[place == len(known)] = 0
                found = known[place] == grams if len(known) else np.zeros(len(grams), bool)
                for k in range(2):
                    sums[k] += np.bincount(owner[found], loss[place[found], k], size)
                rare = pa.array(grams[~found])
                none = pa.nulls(len(rare))
                yield pa.RecordBatch.from_arrays([pa.array(row + owner[~found]), none.cast(pa.int64()), rare, none.cast(pa.int64()),
                                                  none.cast(pa.float64()), none.cast(pa.float64())], names)
            yield pa.RecordBatch.from_arrays([pa.array(row + np.arange(size)), batch.column("doc_id").cast(pa.int64()),
                                              pa.nulls(size, pa.int64()), pa.array(n), *map(pa.array, sums)], names)
            row += size

    parts = stored(texts.mapInArrow(run, schema), "text-losses")
    rare = parts.where("gram is not null").select("row", "doc_id", "gram", "n_tokens").join(table, "gram").drop("gram")
    sums = parts.where("gram is null").drop("gram").unionByName(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "target_loss", "background_loss")])
    per_token = [(F.col(f"{m}_loss") / F.col("n_tokens")).alias(f"{m}_loss") for m in MODELS]
    return sums.select("doc_id", "n_tokens", *per_token).withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the rows of ``docs`` whose doc_id is in ``ids``, brought together by id at every size."""
    return docs.select("doc_id", "text").join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the documents labelled as good than like all of them."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, with_ids(docs, read_table(spark, folder, "labels").where("quality = 1")))
