"""Near-duplicate documents by an exact Jaccard join over word shingles (PartEnum signatures).

The feature domain is cut into parts by hash, as many as a set's size band
needs, and every small subset of parts gives one signature: a hash of the
features that fall into it. Two sets that differ in few features leave some
subsets untouched and so share signatures. Only documents that share one are
compared, by their whole shingle sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.common import (GOLDEN, FrequentValues, frequent_candidates, linked_groups, mix, stored,
                                 text_bytes)
from roadlake.sources.tables import read_table

WORDS_PER_SHINGLE = 5
#: Two documents link when this many hundredths of their shingles are common to both.
SIMILARITY = 75
#: Signatures that a pair just similar enough shares on average; none is shared with a chance of exp(-18).
EXPECTED_SHARED = 18
#: A shingle is common if it makes up more than one in so many of all shingles.
COMMON_SHARE = 50_000
#: Parts in a group of the domain, and how many of them a signature covers.
PARTS, SUBSET = 2, 1
#: Shingles in a block of documents that are compared in one task, on average.
BLOCK_SHINGLES = 1_000_000
_SEGMENT = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; long texts are split a segment at a time."""
    found, start = [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + _SEGMENT)
        end = cut.start() if cut else len(text)
        words = text[start:end].lower().split()
        if words:
            found.append(pd.util.hash_array(np.array(words, dtype=object), categorize=False))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """64-bit hashes of every run of five words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    length = min(len(words), WORDS_PER_SHINGLE)
    if not length:
        return words
    out = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        out = mix(out * GOLDEN + words[k:len(words) - length + 1 + k])
    return out


@cache
def _groups(band: int) -> int:
    """Groups of PARTS parts for sets of up to 2 ** (band + 1) features.

    A pair that just links differs in 2/7 of a set's size. The count is the
    least for which such a pair still shares EXPECTED_SHARED untouched parts
    with a feature in them, even if half of either text is common shingles.
    It is 0 for small sets, which have too few features for that.
    """
    def shared(parts: int, size: float) -> float:
        return parts * np.exp(-size * 2 / 7 / parts) * -np.expm1(-size * 5 / 14 / parts)

    for groups in range(4, 1 << band + 3, 4):
        if all(shared(groups * PARTS, size) >= EXPECTED_SHARED for size in (2 ** band, 2 ** (band + 1))):
            return groups
    return 0


def signatures(features: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Signatures of a set of shingles; ``common`` (sorted) holds shingles that very many texts have.

    Common shingles are left out of the parts, else texts with the same
    boilerplate would meet there. Sets made up mostly of them get a second
    family of signatures over all features. Sets near the top of their size
    band also get those of the next band, where a larger partner may lie.
    In small sets every feature is a signature of its own: two that link have
    one in common for certain.
    """
    size = len(features)
    if not size:
        return features
    if len(common):
        rare = features[common[np.minimum(np.searchsorted(common, features), len(common) - 1)] != features]
    else:
        rare = features
    band = size.bit_length() - 1
    bands = [band] + [band + 1] * (size * 100 >= SIMILARITY * 2 ** (band + 1))
    found = []
    for family, kept in enumerate([rare] if 2 * len(rare) >= size else [rare, features]):
        scattered = mix(kept + np.uint64(family))
        if not _groups(band):
            found.append(mix(scattered))
        for b in filter(_groups, bands):
            groups = _groups(b)
            place = (scattered % np.uint64(groups * PARTS)).astype(np.int64)
            sums = np.zeros(groups * PARTS, np.uint64)
            np.add.at(sums, place, scattered)
            sums = sums.reshape(groups, PARTS)
            for k, subset in enumerate(combinations(range(PARTS), SUBSET)):
                content = sums[:, subset].sum(axis=1, dtype=np.uint64)
                label = np.arange(groups, dtype=np.uint64) * np.uint64(1000) + np.uint64(k * 100 + b * 2 + family)
                found.append(mix(content + mix(label))[content != 0])
    return np.concatenate(found)


def _common_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, waiting, n = FrequentValues(2 * COMMON_SHARE), [], 0
    for batch in batches:
        for text in text_bytes(batch.column(0)):
            waiting.append(shingles(text))
            n += len(waiting[-1])
            if n > 1_000_000:
                summary.add(np.concatenate(waiting))
                waiting, n = [], 0
    if waiting:
        summary.add(np.concatenate(waiting))
    if summary.values is not None:
        # A value seen once in a whole task cannot add up to a common one.
        kept = summary.counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(summary.values[kept].view(np.int64)), pa.array(summary.counts[kept])], ["value", "at_least"])


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that may fill over 1/COMMON_SHARE of the corpus, at most 2 * COMMON_SHARE of them, sorted."""
    summaries = docs.select("text").mapInArrow(_common_in, "value long, at_least long")
    found = frequent_candidates(summaries, words, COMMON_SHARE).toPandas()["value"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _sets(common: np.ndarray):
    """For each document its set's size and hash; a set's signatures once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, signed = [], [], []
            for text in text_bytes(batch.column("text")):
                features = np.unique(shingles(text))
                node = int(mix(mix(features).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(features))).view(np.int64)[0])
                sizes.append(len(features))
                nodes.append(node if len(features) else None)
                signed.append(None if node in seen else signatures(features, common).view(np.int64))
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signed, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "node", "signatures"])
    return run


def links_among(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that link and connect all sets that links connect, but no more pairs than needed.

    Each set is held against all others at once by counting, over its features,
    the sets that have them. Sets that have already joined the first one's group
    by then are passed over: their links to sets outside it show up from there.
    """
    sizes = np.array([len(features) for features in sets])
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    group, found = np.arange(len(sets)), []
    for k, features in enumerate(sets):
        if k and group[k] == group[0]:
            continue
        low, high = np.searchsorted(values, features), np.searchsorted(values, features, "right")
        # The places from low to high of every feature, one after the other.
        steps = np.ones((high - low).sum(), np.int64)
        steps[np.cumsum((high - low)[:-1])] = low[1:] - high[:-1] + 1
        steps[0] = low[0]
        shared = np.bincount(owners[np.cumsum(steps)], minlength=len(sets))
        linked = np.flatnonzero(100 * shared >= SIMILARITY * (sizes + sizes[k] - shared))
        for other in linked[group[linked] != group[k]]:
            if group[other] != group[k]:
                found.append((k, int(other)))
                group[group == group[other]] = group[k]
    return found


def _links(blocks: pd.DataFrame) -> pd.DataFrame:
    sets = [np.unique(shingles(text.encode())) for text in blocks["text"]]
    nodes = blocks["node"].to_numpy()
    return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links_among(sets)], columns=["a", "b"], dtype=np.int64)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document, linked by a Jaccard similarity of 0.75 or more.

    ``component_id`` is the smallest doc_id reachable by links. Texts with equal
    sets count as one node, so copies are compared once. Nodes that share a
    signature meet in the company of the smallest node with it. A company with
    many shingles is cut into blocks, and every two blocks are compared in a
    task of their own, which returns no more links than connect its nodes.
    Documents without words link with nothing; rows without a doc_id are
    returned without a component.
    """
    return _grouped_texts(docs).drop("text_key")


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """The result of near_duplicate_groups with ``text_key``, which tells apart rows that share a doc_id."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    n_words = keyed.select(F.sum(F.length("text"))).first()[0] or 0
    common = common_shingles(keyed, n_words // 6)
    sets = stored(keyed.mapInArrow(_sets(common), "doc_id long, text_key long, n_shingles long, node long, signatures array<long>"),
                  "shingle-sets")
    members = sets.select("doc_id", "text_key", "n_shingles", "node")

    placed = sets.where("node is not null").select("node", F.explode("signatures").alias("signature")).distinct()
    bucket = Window.partitionBy("signature")
    met = stored(placed.withColumn("first", F.min("node").over(bucket.orderBy("node")))
                 .withColumn("size", F.count("*").over(bucket)).where("size > 1"), "shared-signatures")

    wanted = sets.join(met.select("node").distinct(), "node").where("doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("r")).select("node", "r.*")
    texts = stored(keyed.join(wanted, ["doc_id", "text_key"]).select("node", "text").dropDuplicates(["node"]), "compared-texts")

    company = met.select(F.col("first").alias("company"), "node").distinct().join(
        sets.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size")), "node")
    blocks = company.groupBy("company").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = company.join(blocks, "company").select("company", "node", F.explode(pairs).alias("pair"))
    links = stored(placed.join(texts, "node").select("company", "pair", "node", "text")
                   .groupBy("company", "pair").applyInPandas(_links, "a long, b long"), "similar")

    groups = linked_groups(links)
    rooted = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the row of the smallest doc_id left of each near-duplicate group, all columns unchanged.

    Rows without a doc_id stay, and so does a row that only shares its doc_id with a near copy.
    """
    copies = _grouped_texts(docs).where("doc_id <> component_id").select("doc_id", "text_key")
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == copies["text_key"]
    return docs.join(copies, (docs["doc_id"] == copies["doc_id"]) & same_text, "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
