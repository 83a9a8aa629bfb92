"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), in order.
Similar vectors have most of these in common.  An inverted list per label and
pivot holds the vectors near it; pairs that share enough pivots and are similar
enough are links.  Pivots lie far apart, so that a large group of near copies has one of
them in common instead of many that its members rank by chance.  Equal vectors
are indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.list_blocks import paired_blocks
from tidelog.workspace import run_folder

MIN_COSINE = 0.93
NEAREST = 6
#: Pivots that a pair must have in common: 99.7 % of pairs at cosine 0.95 do, among vectors of 64 dimensions.
MIN_SHARED = 2
#: As many pivots as the square root of the vectors, within these bounds, so that lists grow slowly.
MIN_PIVOTS, MAX_PIVOTS = 64, 4096
#: Pivots are chosen among so many times as many vectors, and none is as close to another as PIVOT_COSINE.
CANDIDATES = 4
PIVOT_COSINE = 0.9
LIST_BLOCK = 1024


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors scaled to length 1 in double precision; null for the others."""
    for batch in batches:
        units, keys = [], []
        for values, label in zip(batch.column("embedding").to_pylist(), batch.column("label"), strict=True):
            vector = np.array(values if values and None not in values else [], float)
            norm = np.linalg.norm(vector / (np.abs(vector).max() or 1)) if len(vector) and np.isfinite(vector).all() else 0
            usable = norm > 0 and label.is_valid
            units.append((vector / np.abs(vector).max() / norm).tobytes() if usable else None)
            keys.append(xxhash.xxh3_128_digest(vector.tobytes()) if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").cast(pa.int64()), batch.column("label").cast(pa.int64())]
            + [pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
            names=["vec_id", "label", "same", "unit"],
        )


def _matrix(units: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def spread_pivots(units: np.ndarray, wanted: int) -> np.ndarray:
    """Up to `wanted` of `units`, each the one farthest from those before it."""
    chosen, closest = [0], units @ units[0]
    while len(chosen) < wanted and closest.min() < PIVOT_COSINE:
        chosen.append(int(closest.argmin()))
        np.maximum(closest, units @ units[chosen[-1]], out=closest)
    return units[chosen]


def compare_list(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one block of an inverted list: per vector its links found here and the least id it is joined to.

    A pair may stand in several lists and counts only in that of the last pivot, by number, that it shares.
    """
    pivot, first, second = rows[["pivot", "low", "high"]].iloc[0]
    rows = rows.sort_values("id", ignore_index=True)
    left = np.flatnonzero(rows["block"] == first)
    right = np.flatnonzero(rows["block"] == second)
    unit, near = _matrix(rows["unit"]), np.stack(rows["near"])
    at, other = np.nonzero(unit[left] @ unit[right].T >= min_cosine)
    at, other = left[at], right[other]
    if first == second:
        at, other = at[at < other], other[at < other]
    shared = (near[at][:, :, None] == near[other][:, None, :]).any(axis=2)
    counted = shared.sum(axis=1) >= min(MIN_SHARED, near.shape[1])
    counted &= np.where(shared, near[at], -1).max(axis=1) == pivot
    at, other = at[counted], other[counted]
    copies = rows["copies"].to_numpy()
    links = np.bincount(at, copies[other], len(rows)) + np.bincount(other, copies[at], len(rows))
    group, before = np.arange(len(rows)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, at, before[other])
        np.minimum.at(group, other, before[at])
    ids, linked = rows["id"].to_numpy(), np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "joined": ids[group[linked]]})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between similar `vectors` (vec_id, embedding, label) of the same label.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the least vec_id reachable) and kept (whether that
    is the vector itself).  Vectors that are null, zero, or hold null or
    non-finite components, and those without a label or vec_id, are linked
    with nothing.  Vectors of different lengths are never alike.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near_vectors")
    layout = "vec_id long, label long, same binary, unit binary"
    vectors.select("vec_id", "embedding", "label").mapInArrow(_unit_rows, layout).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    usable = units.where(F.col("unit").isNotNull() & F.col("vec_id").isNotNull()).withColumn("size", F.length("unit"))
    classes = usable.groupBy("label", "size", "same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")
    )

    wanted = min(MAX_PIVOTS, max(MIN_PIVOTS, math.isqrt(units.count())))
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CANDIDATES * wanted).select("unit").collect()
    candidates: dict[int, list[bytes]] = {}
    for (unit,) in rows:
        candidates.setdefault(len(unit), []).append(unit)
    pivots = {size: spread_pivots(_matrix(found), math.ceil(len(found) / CANDIDATES)) for size, found in candidates.items()}

    def nearest(unit: pd.Series) -> pd.Series:
        """The nearest pivots of each vector, nearest first; of other lengths than all pivots: one shared list."""
        found = pd.Series([[0]] * len(unit), index=unit.index, dtype=object)
        for size, places in unit.groupby(unit.map(len)).groups.items():
            if size in pivots:
                close = _matrix(unit[places]) @ pivots[size].T
                top = np.argsort(-close, axis=1, kind="stable")[:, :NEAREST]
                found[places] = pd.Series(list(top.astype(np.int32)), index=places)
        return found

    classes.withColumn("near", F.pandas_udf(nearest, "array<int>")("unit")).write.parquet(f"{folder}/index")
    # By number, the last pivot that a pair shares is never a vector's lowest, so that one needs no list.
    listed = F.slice(F.sort_array("near", asc=False), 1, F.greatest(F.size("near") - (MIN_SHARED - 1), F.lit(1)))
    index = spark.read.parquet(f"{folder}/index").withColumn("pivot", F.explode(listed)).drop("same")
    key = ["label", "size", "pivot"]
    placed = paired_blocks(index, key, LIST_BLOCK)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_list(rows, min_cosine)

    placed.select(*key, "low", "high", "block", "id", "copies", "unit", "near").groupBy(*key, "low", "high").applyInPandas(
        links_of, "id long, links long, joined long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    groups = (
        classes.select("label", "size", "same", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    own_id = F.col("vec_id")
    linked = own_id.isNotNull() & F.col("component_id").isNotNull()
    return (
        units.select("vec_id", "label", "same")
        .join(groups, ["label", "same"], "left")
        .select(
            "vec_id",
            F.when(linked, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
            F.when(linked, F.col("component_id")).otherwise(own_id).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(own_id == F.col("component_id"), F.lit(True)))
    )
