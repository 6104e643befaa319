"""Near-duplicate embeddings by Euclidean p-stable hashing with an exact cosine check.

Unit vectors are projected on random directions, and the projections are cut
into cells of equal width. Vectors that fall into the same cells in one of
several tables are compared, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import GOLDEN, linked_groups, mix, stored
from roadlake.sources.tables import read_table

COSINE = 0.93
#: Chance at which a pair with exactly that cosine meets in some table; closer pairs meet more surely.
RECALL = 0.99
#: Width of a cell. Two vectors at a distance fall into one cell with the chance that _same_cell gives.
CELL = 2.0
#: Vectors of one cell that are compared at once; fuller cells are cut into blocks of this size, on average.
BLOCK = 1000
#: Vectors, on average, of small cells that go to one task together.
TOGETHER = 5000


def _same_cell(distance: float) -> float:
    ratio = CELL / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def hash_sizes(vectors: int) -> tuple[int, int]:
    """Projections in a table, and tables, for so many vectors.

    There are as many projections as keep the unrelated vectors (at right
    angles) that share a vector's cells at about one, and as many tables as
    RECALL then needs.
    """
    near, far = _same_cell(math.sqrt(2 - 2 * COSINE)), _same_cell(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(vectors, 2)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - RECALL) / math.log1p(-(near ** projections)))


def _cells(projections: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            nodes, seeds = (batch.column(name).to_numpy() for name in ("node", "seed"))
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            for size in np.unique(sizes):
                if size not in directions:
                    random = np.random.default_rng(int(size))
                    directions[size] = random.normal(size=(size, projections * tables)), random.uniform(0, CELL, projections * tables)
                along, shift = directions[size]
                rows = flat[np.repeat(sizes == size, sizes)].reshape(-1, size)
                for k in range(0, len(rows), 1000):
                    unit = rows[k:k + 1000] / np.linalg.norm(rows[k:k + 1000], axis=1, keepdims=True)
                    cell = np.floor((unit @ along + shift) / CELL).astype(np.int64).view(np.uint64)
                    cell = cell.reshape(len(unit), tables, projections)
                    key = seeds[sizes == size][k:k + 1000].view(np.uint64)[:, None] + np.arange(tables, dtype=np.uint64) + np.uint64(size << 20)
                    for j in range(projections):
                        key = mix(key * GOLDEN + cell[:, :, j])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[sizes == size][k:k + 1000]), pa.array(list(key.view(np.int64)), pa.list_(pa.int64()))],
                        ["node", "cells"])
    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected with by the pairs (a, b)."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, root[side], low)
        root = root[root]
    while (root != root[root]).any():
        root = root[root]
    return root


def _close(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, root, others) of vectors with links: a node they connect to, and how many vectors they link with.

    A pair that shares several cells counts in the first of them only.
    """
    rows = rows.sort_values("cell")
    cell, node, members, own, across = (rows[c].to_numpy() for c in ("cell", "node", "members", "own", "across"))
    embeddings, cells = rows["embedding"].to_numpy(), rows["cells"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(rows)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        vectors = np.stack(embeddings[start:end]).astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        linked = np.triu(vectors @ vectors.T / norms / norms[:, None] >= COSINE, 1)
        if across[start]:
            linked &= own[start:end, None] != own[start:end]
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        keys = np.stack(cells[start:end])
        first = np.concatenate([keys[a[k:k + 10_000], (keys[a[k:k + 10_000]] == keys[b[k:k + 10_000]]).argmax(axis=1)]
                                for k in range(0, len(a), 10_000)])
        a, b = a[first == cell[start]], b[first == cell[start]]
        weight, n = members[start:end], end - start
        others = (np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)).astype(np.int64)
        nodes, root = node[start:end], _roots(n, a, b)
        found.append(np.stack([nodes, nodes[root], others], axis=1)[others > 0])
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=["node", "root", "others"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row: cosine of 0.93 or more between vectors of one label.

    Equal vectors of a label form one class and are compared once; a class's
    copies still count in ``n_links``. Pairs are counted where they are found
    and never written out. ``component_id`` is the
    smallest vec_id reachable by links. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, and those without label, link with nothing. Vectors of
    different length don't link.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = stored(vectors.withColumn("node", F.when(usable, F.xxhash64("label", "embedding"))), "vectors")
    classes = stored(vectors.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("lowest"), F.count("*").alias("members")), "vector-classes")

    projections, tables = hash_sizes(n := classes.count())
    signed = stored(classes.select("node", F.xxhash64("label").alias("seed"), "embedding")
                    .mapInArrow(_cells(projections, tables), "node long, cells array<long>"), "cells")
    placed = signed.select("node", F.explode("cells").alias("cell"))
    shared = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    met = placed.join(shared, "cell").select("node", "cell", "blocks", own.alias("own"), F.explode(pairs).alias("pair"))
    task = F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(n * tables // TOGETHER + 1))).otherwise(F.col("cell"))
    links = stored(met.join(classes.select("node", "members", "embedding"), "node").join(signed, "node")
                   .select("node", "cell", "own", "members", "embedding", "cells", "pair", task.alias("task"),
                           F.expr("pair.low <> pair.high").alias("across"))
                   .groupBy("task", "pair").applyInPandas(_close, "node long, root long, others long"), "vector-links")

    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    groups = linked_groups(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = (rooted.join(linked, "node", "left").join(lowest, "root")
             .select("node", "component_id", (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    return vectors.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
