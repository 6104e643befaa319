"""Merkle proofs against a plain tree, on rows made up for the tests."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadlake.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, place long, root string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The top and, for each node, the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            paths[k].append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
        at = [place // 2 for place in at]
        nodes = [_hash(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def _plain(rows):
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(((row[0] is not None, row[0] or 0, _leaf(row[:5]), row) for row in rows if row[2] == lang), key=lambda r: r[:3])
        trees[lang] = own, *_tree([leaf for *_, leaf, _ in own])
    root, above = _tree([trees[lang][1] for lang in langs])
    out = []
    for lang, more in zip(langs, above):
        own, subroot, paths = trees[lang]
        for (*_, leaf, row), path in zip(own, paths):
            values = list(row[:5])
            if zlib.crc32(("" if row[0] is None else str(row[0])).encode()) % 7 == 0 and row[3] is not None:
                values[3] += 1
            folded = _leaf(values)
            for before, after in path + more:
                folded = _hash(before, folded, after)
            out.append((str(row[0]), leaf, subroot, root, _hash(*(a + b for a, b in path + more)), folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_match_a_plain_tree(spark, tmp, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # once in one block, once in blocks of four nodes
    monkeypatch.setattr(manifest, "BLOCK", 2 ** levels)
    rows = [(k, None if k % 5 else "src", ("en", "en", "de", "é", None)[k % 5], None if k % 4 == 0 else k, f"text é {k}", 1, "x") for k in range(0, 130)]
    rows += [(500, "a", "fr", 3, None, 1, "x"), (501, "a", "", 3, "", 1, "x"), (7, "a", "en", 3, "other", 1, "x"), rows[3], (None, "a", "en", 3, "no id", 1, "x")]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp}/documents.parquet")
    found = manifest.document_proofs(spark, tmp).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in found) == _plain(rows)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark, tmp):
    one = spark.createDataFrame([(1, "s", "en", 4, "text", 1, "x")], COLUMNS)
    one.write.parquet(f"{tmp}/one/documents.parquet")
    one.where("false").write.parquet(f"{tmp}/none/documents.parquet")
    row = manifest.document_proofs(spark, f"{tmp}/one").first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == _hash()
    assert manifest.document_proofs(spark, f"{tmp}/none").isEmpty()


def test_a_proof_names_its_siblings(spark):
    leaves = spark.createDataFrame([(k, "en", str(k)) for k in range(3)], "doc_id long, lang string, leaf string")
    proofs = {r.doc_id: (r.before, r.after) for r in manifest.with_proofs(leaves).collect()}
    assert proofs == {0: (["", ""], ["1", _hash("2")]), 1: (["0", ""], ["", _hash("2")]), 2: (["", _hash("0", "1")], ["", ""])}
    folded = manifest.with_proofs(leaves).select(F.countDistinct(manifest.fold(F.col("leaf")))).first()[0]
    assert folded == 1
