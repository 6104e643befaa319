"""Helpers shared by the corpus operators: work tables, text bytes, frequent values, linked groups."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import new_work_dir

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    Cuts the lineage: later stages, and retries after a lost executor, read the
    files instead of computing the frame again.
    """
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, label)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every document, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text in an Arrow column; null gives empty bytes."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(31))) * GOLDEN
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class FrequentValues:
    """Misra-Gries summary: at most ``counters`` values with lower bounds of their counts.

    After ``n`` values, each bound is short by at most ``n / (counters + 1)``, so a
    value that makes up a larger share is always among those kept.
    """

    def __init__(self, counters: int) -> None:
        self.counters = counters
        self.values: np.ndarray | None = None
        self.counts = np.zeros(0, np.int64)

    def add(self, values: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            values, counts = np.unique(values, return_counts=True)
        if self.values is not None:
            values = np.concatenate([self.values, values])
            values, place = np.unique(values, return_inverse=True)
            counts = np.bincount(place, np.concatenate([self.counts, counts]), len(values)).astype(np.int64)
        if len(values) > self.counters:
            cut = np.partition(counts, -self.counters - 1)[-self.counters - 1]
            values, counts = values[counts > cut], counts[counts > cut] - cut
        self.values, self.counts = values, counts


def frequent_candidates(summaries: DataFrame, total: int, share: int) -> DataFrame:
    """Values that may make up over 1/``share`` of ``total`` rows: at most 2 * ``share`` of them.

    ``summaries`` has (value, at_least) rows of Misra-Gries summaries with
    2 * ``share`` counters each, which together miss at most half the threshold.
    """
    bounds = summaries.groupBy("value").agg(F.sum("at_least").alias("at_least"))
    return bounds.where(F.col("at_least") > total / (2 * share)).select("value")


def _same_edges(frame: DataFrame) -> tuple:
    return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root): connected groups of the undirected ``links`` (a, b), root their smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Edges never
    multiply, the number of rounds grows with the logarithm of the longest
    chain, and minima combine before the shuffle, so a node with very many
    links is not gathered in one place. Nodes without links have no row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    state = _same_edges(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = wide.groupBy("u").agg(F.min("v").alias("m"))
        narrow = wide.join(smallest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(narrow.select("e.u", "e.v").where("u <> v").distinct(), "links")
        before, state = state, _same_edges(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())


def arrow_batches(columns: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches from tuples of column values; empty ones are left out."""
    for values in columns:
        batch = pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema, strict=True)], schema=schema)
        if batch.num_rows:
            yield batch


def frame_of(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small frame from rows that the caller has bounded."""
    return spark.createDataFrame(rows, schema)
