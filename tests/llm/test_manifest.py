"""The manifest against hash trees built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidelog.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each leaf its siblings from the bottom up."""
    siblings, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    siblings[leaf] += [nodes[other] for other in run if other != k]
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [_hash(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 9, 21])
def test_appended_witnesses_lead_to_the_root(count):
    leaves = [_hash(str(k)) for k in range(count)]
    root, siblings = _tree(leaves)
    appended, witnesses = manifest.append_leaves(leaves)
    assert appended == root
    for leaf, witness, others in zip(leaves, witnesses, siblings, strict=True):
        assert manifest.fold_witness(leaf, witness) == root
        assert "".join(c for c in witness if c not in "<>-") == "".join(others)


def test_manifest_over_many_blocks(spark):
    rows = [(k, ("en", None, "", "én")[k % 7 % 4], None if k % 5 == 0 else "téxt" * k) for k in range(60)]
    rows += [rows[3], (None, "en", "no id"), (None, None, None), (90, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("another column"))

    def leaf(row):
        return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([digest for _, digest in sorted(groups[lang])]) for lang in order]
    root, above = _tree([subroot for subroot, _ in trees])
    want = [
        (digest, subroot, root, _hash(*siblings, *upper), root, True)
        for lang, (subroot, paths), upper in zip(order, trees, above, strict=True)
        for (_, digest), siblings in zip(sorted(groups[lang]), paths, strict=True)
    ]
    found = manifest.dataset_manifest(docs, COLUMNS, "lang", "doc_id", block_levels=2)
    got = manifest.verify(found, F.col("leaf")).select("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_changed_rows_fail(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    text = F.when(F.col("doc_id") == 4, F.lit("changed")).otherwise(F.col("text"))
    now = manifest.row_digest([F.col("doc_id"), F.col("lang"), text])
    found = manifest.verify(manifest.dataset_manifest(docs, COLUMNS, "lang", "doc_id", {"now": now}), F.col("now"))
    assert [row.doc_id for row in found.where("not verified").collect()] == [4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.dataset_manifest(docs, COLUMNS, "lang", "doc_id").count() == 0
