"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Digests move through the tree as messages to labelled nodes, in the order of the
labels (time-forward processing): up from children to parents, then in reverse
order down again, where each node passes on what its children need to prove
themselves. Spark's sorted shuffles carry the messages between blocks of the
tree; inside a block a priority queue does.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.common import stored
from roadlake.sources.tables import read_table

#: Consecutive nodes that share a parent, and the levels of the tree that one task works on.
RUN, LEVELS = 2, 12
BLOCK = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One in so many documents is altered to see that its proof fails.
ALTERED = 7


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of values one after the other, each as its length in UTF-8 bytes, a colon and itself; null as a dash."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in their ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are sorted in ranges, so a tree with most rows is spread over many tasks.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "sorted")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        "tree", "_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("size"))
    return ranges.join(counts, ["tree", "_range"]).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")


def sweep(digests: list[str], levels: int) -> list[tuple[int, int, str]]:
    """(level, place, digest) of all nodes over ``digests``, in the order of their labels; the last is the top.

    It ends where one node is left, after ``levels`` levels at the earliest.
    """
    queue, nodes = [(0, place, digest) for place, digest in enumerate(digests)], []
    while True:
        run = [heapq.heappop(queue)]
        level, place, _ = run[0]
        if not queue and level >= levels:
            return nodes + run
        while len(run) < RUN and queue and queue[0][0] == level:
            run.append(heapq.heappop(queue))
        nodes += run
        heapq.heappush(queue, (level + 1, place // RUN, sha256("".join(digest for *_, digest in run).encode()).hexdigest()))


def proofs(nodes: list[tuple[int, int, str]], above: tuple) -> list[tuple]:
    """A proof for each node of level 0, from all nodes in label order and the top node's own proof.

    A proof is (digests before, digests after, the parent's proof): parts are shared, not copied.
    """
    runs: dict[tuple[int, int], list[str]] = {}
    for level, place, digest in nodes:
        runs.setdefault((level, place // RUN), []).append(digest)
    known = {nodes[-1][:2]: above}
    for level, place, _ in reversed(nodes):
        if (level, place) not in known:
            run, own = runs[level, place // RUN], place % RUN
            known[level, place] = ("".join(run[:own]), "".join(run[own + 1:]), known[level + 1, place // RUN])
    return [known[0, place] for place in range(sum(level == 0 for level, *_ in nodes))]


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    top = sweep(rows.sort_values("place")["leaf"].tolist(), rows["levels"].iloc[0])[-1][2]
    return rows[["tree", "block", "size"]].iloc[:1].assign(leaf=top)


def _hand_down(rows: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
    rows, top = rows.sort_values("place"), tops.iloc[0]
    above: tuple = ()
    for before, after in zip(reversed(top["before"]), reversed(top["after"])):
        above = (before, after, above)
    before, after = [], []
    for proof in proofs(sweep(rows["leaf"].tolist(), rows["levels"].iloc[0]), above):
        before.append([])
        after.append([])
        while proof:
            before[-1].append(proof[0])
            after[-1].append(proof[1])
            proof = proof[2]
    return rows.drop(columns=["block", "levels"]).assign(roots=[top["roots"]] * len(rows), before=before, after=after)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the block of each, and the levels that lie below the next block: none above a tree's last."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("levels", F.when(F.col("size") > BLOCK, LEVELS).otherwise(0))


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at every LEVELS-th level of each tree, from ``leaves`` (tree, leaf, place, size) to the tops."""
    nodes = [leaves]
    while len(nodes) == 1 or not nodes[-1].where("size > 1").isEmpty():
        below = _blocks(nodes[-1].select("tree", "leaf", "place", "size"))
        tops = below.groupBy("tree", "block").applyInPandas(_fold, "tree string, block long, size long, leaf string")
        nodes.append(stored(tops.select("tree", "leaf", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size")), "tree-nodes"))
    return nodes


def deliver(nodes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves (``nodes[0]``) with their proofs, from the proofs of ``tops`` (tree, place, roots, before, after)."""
    for level in reversed(nodes[:-1]):
        schema = level.select("*", F.array().cast("array<string>").alias("roots"), F.array().cast("array<string>").alias("before"),
                              F.array().cast("array<string>").alias("after")).schema
        rows = _blocks(level).groupBy("tree", "block")
        tops = rows.cogroup(tops.select("tree", "place", "roots", "before", "after").groupBy("tree", "place")).applyInPandas(_hand_down, schema)
    return tops


def with_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, leaf and others) with ``subroot``, ``root``, and a proof in ``before`` and ``after``.

    The rows of each ``lang`` form a tree, by doc_id (repeated ids: by digest),
    and the trees' tops, by lang with null first, form another. Going up, each
    node's digest is put between ``before`` and ``after`` of its level to give
    the parent's digest. An empty table has no trees and no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    below = climb(numbered(leaves.withColumn("tree", tree), "doc_id", "leaf"))
    subroots = below[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("own"), "leaf")
    above = climb(numbered(subroots, "own"))
    none = F.array().cast("array<string>")
    roots = deliver(above, above[-1].select("tree", "place", F.array("leaf").alias("roots"), none.alias("before"), none.alias("after")))
    tops = stored(roots.select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"),
                               F.concat("roots", F.array("leaf")).alias("roots"), "before", "after"), "subroots")
    return deliver(below, tops).select(*leaves.columns, F.col("roots")[1].alias("subroot"), F.col("roots")[0].alias("root"), "before", "after")


def fold(leaf: Column) -> Column:
    """The root that ``leaf`` leads to by the proof beside it."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest and proof, and whether the proof holds after some documents have been altered."""
    docs = read_table(spark, folder, "documents")
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % ALTERED == 0
    altered = [F.when(chosen, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in FIELDS]
    leaf = row_digest([F.col(c) for c in FIELDS])
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(chosen, row_digest(altered)).otherwise(leaf).alias("offered"))
    siblings = F.transform(F.arrays_zip("before", "after"), lambda level: F.concat(level["before"], level["after"]))
    return with_proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), fold(F.col("offered")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
