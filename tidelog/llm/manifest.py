"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are the leaves of one hash tree per group, and the groups' roots those of
a last tree.  Leaves are appended in order to aligned blocks.  An append
completes subtrees; each completed sibling extends the partial witnesses of the
leaves in the subtree next to it.  The roots of full blocks are appended in the
same way one level up, until one root is left, so no task holds more than a
block.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.workspace import run_folder

#: A block has 2 to this power leaves.
BLOCK_LEVELS = 10
_ROW_BITS = 33  # of monotonically_increasing_id(), below the partition's number

# A witness is a text of steps from leaf to root: where the sibling stands, then its digest.
_LEFT, _RIGHT, _ALONE = "<", ">", "-"


def _join(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_leaves(digests: list[str], levels: int | None = None) -> tuple[str, list[str]]:
    """Root of a tree to which `digests` are appended one by one, and the witness of each.

    The tree ends as soon as one node is left, or after exactly `levels` levels.
    """
    witnesses: list[list[str]] = [[] for _ in digests]
    open_subtrees: list[tuple[int, str, int]] = []  # level, root and first leaf, from large to small

    def complete(end: int) -> None:
        """Join the last two subtrees, and extend the witnesses of both by the other."""
        (level, left, first), (_, right, middle) = open_subtrees[-2:]
        for leaf in range(first, end):
            witnesses[leaf].append(_RIGHT + right if leaf < middle else _LEFT + left)
        open_subtrees[-2:] = [(level + 1, _join(left, right), first)]

    def lift(end: int) -> None:
        """Raise the last subtree one level without a sibling."""
        level, root, first = open_subtrees[-1]
        for leaf in range(first, end):
            witnesses[leaf].append(_ALONE)
        open_subtrees[-1] = (level + 1, _join(root), first)

    for place, digest in enumerate(digests):
        open_subtrees.append((0, digest, place))
        while len(open_subtrees) > 1 and open_subtrees[-1][0] == open_subtrees[-2][0]:
            complete(place + 1)
    while len(open_subtrees) > 1:
        while open_subtrees[-1][0] < open_subtrees[-2][0]:
            lift(len(digests))
        complete(len(digests))
    while levels is not None and open_subtrees[0][0] < levels:
        lift(len(digests))
    return open_subtrees[0][1], ["".join(steps) for steps in witnesses]


def fold_witness(leaf: str, witness: str) -> str:
    """The root that a leaf and its witness lead to."""
    place = 0
    while place < len(witness):
        side, sibling = witness[place], witness[place + 1 : place + 65]
        if side == _ALONE:
            leaf, place = _join(leaf), place + 1
        else:
            leaf, place = _join(leaf, sibling) if side == _RIGHT else _join(sibling, leaf), place + 65
    return leaf


def _placed(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """`leaves` with `place`, their 0-based position in their tree, and `leaves`, the tree's size."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    stored = leaves.sparkSession.read.parquet(f"{folder}/sorted").withColumn("_run", F.shiftright("_row", _ROW_BITS))
    runs = stored.groupBy("tree", "_run").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    tree = Window.partitionBy("tree")
    before = F.sum("_count").over(tree.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "_run", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_count").over(tree).alias("leaves")
    )
    return stored.join(runs, ["tree", "_run"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_run", "_shift")


def hash_trees(leaves: DataFrame, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """`leaves` (tree, digest and others) with the `root` of their tree and their `witness`.

    The leaves of each tree are appended in `order`.
    """
    spark = leaves.sparkSession
    folder = run_folder(spark, "hash_trees")
    size = 1 << block_levels

    def append(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        alone = block["leaves"].iloc[0] <= size
        root, block["witness"] = append_leaves(block["digest"].tolist(), None if alone else block_levels)
        return block[["tree", "place", "leaves", "witness"]].assign(root=root)

    placed = _placed(leaves, order, folder)
    nodes, levels = placed.select("tree", "place", "leaves", "digest"), []
    while not levels or not nodes.isEmpty():
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / size)).applyInPandas(
            append, "tree string, place long, leaves long, witness string, root string"
        )
        blocks.write.parquet(f"{folder}/level={len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level={len(levels)}"))
        # The root of each block, once, where its tree has several.
        nodes = levels[-1].where((F.col("leaves") > size) & (F.col("place") % size == 0)).select(
            "tree", (F.col("place") / size).cast("long").alias("place"), F.ceil(F.col("leaves") / size).alias("leaves"), F.col("root").alias("digest")
        )
    above = levels.pop()
    while levels:
        upper = above.select("tree", F.col("place").alias("_block"), F.col("witness").alias("_rest"), F.col("root").alias("_top"))
        lower = levels.pop().withColumn("_block", F.floor(F.col("place") / size))
        above = lower.join(upper, ["tree", "_block"], "left").select(
            "tree", "place", F.concat("witness", F.coalesce("_rest", F.lit(""))).alias("witness"), F.coalesce("_top", "root").alias("root")
        )
    return placed.drop("leaves").join(above.select("tree", "place", "witness", "root"), ["tree", "place"]).drop("place")


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the lengths and values of a row; null is told apart from any value."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def dataset_manifest(
    rows: DataFrame,
    columns: list[str],
    group: str,
    order: str,
    keep: dict[str, Column] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digest, proof and roots for each of `rows`.

    `columns` enter the digest.  Rows are ordered by `order`, equal ones by
    their digest, inside trees by `group`, and the trees by its value, null
    first.  Returns `order`, leaf, subroot (of the group), root (of everything)
    and witness, the steps from the leaf to the root, and the columns `keep`,
    such as a later digest of the row to hold against the proof.  Nulls count as values,
    equal rows are leaves of their own, and an empty table gives no rows.
    Columns that aren't named are ignored.
    """
    folder, keep = run_folder(rows.sparkSession, "manifest"), keep or {}
    # A letter before the group keeps null apart from the empty text and first in order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    digest = row_digest([F.col(name) for name in columns]).alias("digest")
    leaves = rows.select(tree.alias("tree"), F.col(order), digest, *(column.alias(name) for name, column in keep.items()))
    leaves.write.parquet(f"{folder}/leaves")
    leaves = hash_trees(rows.sparkSession.read.parquet(f"{folder}/leaves"), [order, "digest"], block_levels)
    leaves.write.parquet(f"{folder}/groups")
    leaves = rows.sparkSession.read.parquet(f"{folder}/groups")
    groups = leaves.select(F.col("tree").alias("name"), F.col("root").alias("digest")).distinct().withColumn("tree", F.lit(""))
    top = hash_trees(groups, ["name"], block_levels).select(
        F.col("name").alias("tree"), F.col("root").alias("_top"), F.col("witness").alias("_rest")
    )
    return leaves.join(top, "tree").select(
        order,
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("_top").alias("root"),
        F.concat("witness", "_rest").alias("witness"),
        *keep,
    )


def verify(manifest: DataFrame, digest: Column) -> DataFrame:
    """`manifest` with proof_sha256 (of the siblings on the way), folded_root and verified, for rows whose digest is now `digest`."""

    @F.pandas_udf("proof_sha256 string, folded_root string")
    def fold(leaves: pd.Series, witnesses: pd.Series) -> pd.DataFrame:
        siblings = witnesses.str.replace(f"[{_LEFT}{_RIGHT}{_ALONE}]", "", regex=True)
        roots = [fold_witness(leaf, witness) for leaf, witness in zip(leaves, witnesses, strict=True)]
        return pd.DataFrame({"proof_sha256": siblings.map(_join), "folded_root": roots})

    folded = manifest.withColumn("_folded", fold(digest, F.col("witness")))
    folded = folded.withColumns({name: F.col(f"_folded.{name}") for name in ("proof_sha256", "folded_root")}).drop("_folded")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
