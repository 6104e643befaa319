"""Exact de-duplication that settles frequent texts before the shuffle.

Misra-Gries summaries find the few texts that may fill a sizeable share of the
rows. Their copies are counted exactly, and the winners, at most ``2 * SHARE``
rows, are broadcast to drop the copies where they are read. All other texts
have small groups and go through an ordinary shuffle by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.common import FrequentValues, frequent_candidates, stored
from roadlake.sources.tables import read_table

#: A text is frequent if it makes up more than one in so many rows.
SHARE = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = FrequentValues(2 * SHARE)
    for batch in batches:
        counted = batch.column(0).value_counts()
        values = np.array(counted.field("values").to_pylist(), dtype=object)
        order = np.argsort(values)
        summary.add(values[order], counted.field("counts").to_numpy()[order])
    if summary.values is not None:
        yield pa.RecordBatch.from_arrays([pa.array(summary.values, pa.binary()), pa.array(summary.counts)], ["value", "at_least"])


def frequent_texts(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of every text with over 1/SHARE of the rows, counted exactly."""
    total = digests.count()
    summaries = digests.select("digest").mapInArrow(_summaries, "value binary, at_least long")
    candidates = F.broadcast(frequent_candidates(summaries, total, SHARE).withColumnRenamed("value", "digest"))
    counted = digests.join(candidates, "digest").groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return counted.where(F.col("group_size") > total / SHARE)


def copy_decisions(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest), one row per row of ``docs``.

    Of equal texts the smallest doc_id stays; a missing id loses to any other,
    and a group without ids has a null keep_id and keeps its rows. Only id and
    digest are shuffled; the texts are read once.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    winners = stored(frequent_texts(digests), "frequent-texts")
    tagged = digests.join(F.broadcast(winners), "digest", "left")
    settled = tagged.where("group_size is not null")
    same_text = Window.partitionBy("digest")
    rest = (tagged.where("group_size is null")
            .withColumn("keep_id", F.min("doc_id").over(same_text))
            .withColumn("group_size", F.count("*").over(same_text)))
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each text, all columns unchanged.

    Copies of frequent texts are dropped where they are read. Rows that repeat
    both id and text leave one row too.
    """
    digest = "_text_digest"
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    winners = stored(frequent_texts(digests), "frequent-texts").select(
        F.col("digest").alias(digest), F.col("keep_id").alias("_keep_id"), F.lit(True).alias("_frequent"))
    marked = docs.withColumn(digest, text_digest(F.col("text"))).join(F.broadcast(winners), digest, "left")
    left = marked.where(F.col("_frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("_keep_id")))
    first = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each text of ``documents``, for every document."""
    decisions = copy_decisions(read_table(spark, folder, "documents"))
    return decisions.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
