"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its distinct five-word shingles.  Texts with equal sets
form one class.  Each of several independent trees sends a class down the path
of its minwise tokens, so that similar sets tend to stay together.  First, each
class in a tree node is held against one other class of the node, which links
most of a large group without comparing all its pairs.  Nodes that still hold
unlinked classes are branched by further tokens until they are small, and then
compared exhaustively.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.list_blocks import paired_blocks
from tidelog.llm.words import blocks, hash_words, mix
from tidelog.workspace import run_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: A pair at the least similarity stays together with 3/4 chance on each level of a tree, so that
#: one in a million is missed on the second level of all trees.
TREES = 16
LEVELS = 4
FIRST_LEVEL = 2
SMALL_NODE = 64
#: Classes of a leaf that one task compares with as many others; more go to several tasks.
LEAF_BLOCK = 256
_COLUMNS = 4096
_TOKENS = TREES * LEVELS
_SKETCH_WORDS = _TOKENS // 16
_SKETCH = [f"s{k}" for k in range(_SKETCH_WORDS)]
#: Of 64 four-bit samples, pairs at the least similarity agree in 49 on average, with a deviation of 3.4.
MIN_AGREEING = 35


def shingle_sets(texts: list[str], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; texts with fewer words have one, empty texts none."""
    block = hash_words(texts, lower=True)
    value, at = block.windows(words)
    edges = np.searchsorted(block.owner[at], np.arange(len(texts) + 1))
    bounds = np.searchsorted(block.owner, np.arange(len(texts) + 1))
    sets = []
    for k in range(len(texts)):
        if edges[k + 1] > edges[k]:
            sets.append(np.unique(value[edges[k] : edges[k + 1]]))
        elif bounds[k + 1] > bounds[k]:
            short = np.uint64(bounds[k + 1] - bounds[k])
            for word in block.hashes[bounds[k] : bounds[k + 1]]:
                short = mix(np.array([short ^ word]) * np.uint64(0x9E3779B97F4A7C15))[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, minwise tokens and sketch of each text's set."""
    seeds = mix(np.arange(1, _TOKENS + 1, dtype=np.uint64))
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    for batch in batches:
        for first, texts in blocks(batch.column("text").to_pylist()):
            sets = shingle_sets(texts)
            sizes = np.array([len(found) for found in sets])
            held = np.flatnonzero(sizes)
            tokens = np.zeros((len(texts), _TOKENS), np.uint64)
            if len(held):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[held]
                for k, seed in enumerate(seeds):
                    tokens[held, k] = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)), starts)
            tokens = mix(tokens)
            sketch = ((tokens & np.uint64(15)).reshape(-1, _SKETCH_WORDS, 16) << shifts).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(found.tobytes()) for found in sets], pa.binary()),
                    pa.array(list((tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.list_(pa.int32())),
                    *(pa.array(sketch[:, k].view(np.int64)) for k in range(_SKETCH_WORDS)),
                ],
                names=["doc_id", "n_shingles", "set_id", "tokens", *_SKETCH],
            )


def _agreeing(left: str, right: str) -> Column:
    """In how many four-bit samples two sketches agree."""
    count = F.lit(0)
    for k in range(_SKETCH_WORDS):
        x = F.col(f"{left}s{k}").bitwiseXOR(F.col(f"{right}s{k}"))
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftright(x, shift))
        count += 16 - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return count


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column("text").to_pylist()):
            sets = [found.tobytes() for found in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, len(texts)), pa.array(sets, pa.binary())], names=["id", "shingles"]
            )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Those of `pairs` (a, b) whose full sets (id, shingles) are similar enough, written to `folder`."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    both.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long").write.parquet(folder)
    return pairs.sparkSession.read.parquet(folder)


def _with_components(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Nodes that still hold classes not linked to each other, with each class's component so far."""
    if links is None:
        return nodes.withColumn("component", F.col("id"))
    nodes = nodes.join(connected_components(links), "id", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "id"))
    spread = nodes.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return nodes.join(spread.where("low < high").select("node"), "node", "left_semi")


def _star_pairs(nodes: DataFrame, rank: Column, folder: str) -> DataFrame:
    """Each class with the one of lowest `rank` in its node, on every level, if unlinked and alike in sketch.

    The chosen ones are written to `folder` first: only a join of two stored
    sides lets Spark split a crowded node over several tasks.
    """
    path, keys = F.col("path"), [F.col("node")]
    for level in range(FIRST_LEVEL, LEVELS):
        keys.append(F.xxhash64(keys[-1], path[level]))
    nodes = nodes.select(F.explode(F.array(keys)).alias("node"), "id", "component", *_SKETCH)
    values = ["id", "component", *_SKETCH]
    centers = nodes.groupBy("node").agg(F.min(F.struct(rank.alias("rank"), *values)).alias("c"), F.count("*").alias("size"))
    centers = centers.where("size > 1").select("node", *(F.col(f"c.{name}").alias(f"c_{name}") for name in values))
    centers.write.parquet(folder)
    centers = nodes.sparkSession.read.parquet(folder)
    unlinked = (F.col("component") != F.col("c_component")) & (_agreeing("", "c_") >= MIN_AGREEING)
    pairs = nodes.join(centers, "node").where(unlinked)
    return pairs.select(F.least("id", "c_id").alias("a"), F.greatest("id", "c_id").alias("b")).distinct()


def _leaves(nodes: DataFrame) -> DataFrame:
    """Small nodes as they are, and larger ones branched by their classes' further tokens."""
    leaves = None
    for level in range(FIRST_LEVEL, LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"))
        sized = nodes.join(sizes, "node")
        leaf = sized.where(F.col("size") <= SMALL_NODE) if level < LEVELS else sized
        leaf = leaf.select("node", "id", "component", *_SKETCH)
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        if level < LEVELS:
            nodes = sized.where(F.col("size") > SMALL_NODE).drop("size")
            nodes = nodes.withColumn("node", F.xxhash64("node", F.col("path")[level]))
    return leaves


def compare_sets(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between unlinked classes of one group (id, component, shingles), each to the least class it is joined to."""
    rows = rows.sort_values("id", ignore_index=True)
    sets = [np.frombuffer(found, np.uint64) for found in rows["shingles"]]
    sizes = np.array([len(found) for found in sets])
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.cumsum(held > 1) - 1  # only shingles of several sets count
    owner, shingle = owner[held[shingle] > 1], common[shingle[held[shingle] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    for first in range(0, int(common[-1]) + 1, _COLUMNS):
        inside = slice(*np.searchsorted(shingle, (first, first + _COLUMNS)))
        present = np.zeros((len(sets), _COLUMNS), np.float32)
        present[owner[inside], shingle[inside] - first] = 1
        shared += present @ present.T
    component = rows["component"].to_numpy()
    alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    at, other = np.nonzero(np.triu(alike & (component[:, None] != component[None, :]), 1))
    group, before = np.arange(len(sets)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, at, before[other])
        np.minimum.at(group, other, before[at])
    ids = rows["id"].to_numpy()
    joined = np.flatnonzero(group != np.arange(len(sets)))
    return pd.DataFrame({"a": ids[group[joined]], "b": ids[joined]})


def _leaf_links(leaves: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between unlinked classes of the same leaf, written to `folder`.

    Leaves are cut into groups of bounded size, in which every two classes of a
    leaf meet.  Classes alike in sketch to an unlinked one of their group are
    compared on the full sets, and only links are returned.
    """
    groups = ["node", "low", "high"]
    dealt = paired_blocks(leaves, ["node"], LEAF_BLOCK)
    left, right = dealt.alias("l"), dealt.alias("r")
    unlinked = F.col("l.component") != F.col("r.component")
    for name in groups:
        unlinked &= F.col(f"l.{name}") == F.col(f"r.{name}")
    active = left.join(right, unlinked & (_agreeing("l.", "r.") >= MIN_AGREEING), "left_semi")
    members = active.select(*groups, "id", "component").distinct().join(sets, "id")
    members.groupBy(*groups).applyInPandas(
        lambda rows: compare_sets(rows, percent), "a long, b long"
    ).write.parquet(folder)
    return leaves.sparkSession.read.parquet(folder)


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of texts linked by similar shingle sets, from `docs` (doc_id, text).

    Two texts are linked if their sets' intersection is at least `percent`
    percent of their union (75 or more).  Returns one row per input row:
    doc_id, n_shingles, component_id (the least doc_id reachable by links) and
    kept (whether that is the text itself).  Null and empty texts are linked
    with nothing.  Rows without a doc_id are linked with nothing, have no
    component_id and are kept.  Rows of one doc_id are taken for one document.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    layout = "doc_id long, n_shingles long, set_id binary, tokens array<int>"
    layout += "".join(f", {name} long" for name in _SKETCH)
    profiles = stored(docs.select("doc_id", "text").mapInArrow(_profiles, layout), "profiles")
    linkable = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = linkable.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), *(F.any_value(name).alias(name) for name in ["tokens", *_SKETCH])
    )
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    paths = F.transform(trees, lambda tree: F.struct(tree.alias("tree"), F.slice("tokens", tree * LEVELS + 1, LEVELS).alias("path")))
    nodes = classes.select("id", *_SKETCH, F.explode(paths).alias("p")).select(
        F.xxhash64("p.tree", *(F.col("p.path")[k] for k in range(FIRST_LEVEL))).alias("node"), "id", "p.path", *_SKETCH
    )
    shared = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1").select("node")
    nodes = stored(nodes.join(shared, "node", "left_semi"), "nodes")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        nodes.select("id").distinct(), "id", "left_semi"
    )
    sets = stored(texts.mapInArrow(_to_sets, "id long, shingles binary"), "sets").dropDuplicates(["id"])

    links = _confirm(_star_pairs(_with_components(nodes, None), F.col("id"), f"{folder}/centers"), sets, percent, f"{folder}/stars")
    pairs = _star_pairs(_with_components(nodes, links), F.xxhash64("node", "id"), f"{folder}/more_centers")
    links = links.unionByName(_confirm(pairs, sets, percent, f"{folder}/more_stars"))
    leaves = stored(_leaves(stored(_with_components(nodes, links), "unlinked")), "small_nodes")
    links = links.unionByName(_leaf_links(leaves, sets, percent, f"{folder}/leaves"))

    least = linkable.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    groups = least.join(connected_components(links), "id", "left")
    groups = groups.select("set_id", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        profiles.select("doc_id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
