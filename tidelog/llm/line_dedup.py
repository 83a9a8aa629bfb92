"""Remove passages that an earlier document already holds, line by line.

A passage is a run of consecutive lines with enough words.  From each line on,
and up to each line, the shortest such run gets a hash.  Any longer passage
that two documents share is made up of runs that both hold, so a line belongs
to a repeated passage exactly if one of its runs also stands in an earlier
document.  No two documents are compared, and where a passage stands, how
often, and in which order with others makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.workspace import run_folder

MIN_BLOCK_WORDS = 25
#: Runs are hashed as polynomials of their lines' hashes, so that a run of any length takes one step.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F


def shortest_runs(text: str, min_words: int) -> list[tuple[bytes, int, int]]:
    """Hash, first line and end (exclusive) of the shortest runs with `min_words` words from and up to each line."""
    lines = [line.strip(" ") for line in text.split("\n")]
    words = np.cumsum([0, *(sum(map(bool, line.split(" "))) for line in lines)])
    if words[-1] < min_words:
        return []
    ends = np.searchsorted(words, words[:-1] + min_words).tolist()
    starts = (np.searchsorted(words, words[1:] - min_words, side="right") - 1).tolist()
    runs = {(first, end) for first, end in enumerate(ends) if end <= len(lines)}
    runs |= {(first, end) for end, first in enumerate(starts, 1) if first >= 0}
    powers = [1]
    for _ in range(max((end - first for first, end in runs), default=0)):
        powers.append(powers[-1] * _BASE % _PRIME)
    sums = [0]
    for line in lines:
        sums.append((sums[-1] * _BASE + xxhash.xxh3_128_intdigest(line.encode("utf-8", "surrogatepass"))) % _PRIME)
    return [
        (((sums[end] - sums[first] * powers[end - first]) % _PRIME).to_bytes(16, "big"), first, end)
        for first, end in sorted(runs)
    ]


def repeated_runs(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Runs of lines to delete from `docs` (doc_id, text): id, digest of the text, and runs (first, end).

    Documents that keep all lines are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shortest_runs(text.as_py(), min_block_words) for text in batch.column("text")]
            owner = pa.array(np.repeat(np.arange(len(found)), np.array([len(runs) for runs in found], int)))
            run, first, end = zip(*(run for runs in found for run in runs), strict=True) if len(owner) else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(run, pa.binary()), batch.column("id").take(owner), batch.column("digest").take(owner)]
                + [pa.array(first, pa.int32()), pa.array(end, pa.int32())],
                names=["run", "id", "digest", "first", "end"],
            )

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest"), "text"
    )
    texts.mapInArrow(find, "run binary, id long, digest long, first int, end int").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    holders = runs.groupBy("run").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    # Stored, so that the join below can split a run that very many documents hold.
    holders.where("earliest < latest").select("run", "earliest").write.parquet(f"{folder}/shared")
    repeated = runs.join(spark.read.parquet(f"{folder}/shared"), "run").where("id > earliest")
    return repeated.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "end")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """`docs` without the passages that a document with a smaller doc_id already holds.

    Needs doc_id and text, keeps all other columns and rows, and adds
    n_removed_lines.  The first copy of a passage always stays.  Exact copies
    of a document end up with an empty text.  Shorter common blocks than
    `min_block_words`, rows without doc_id or text, and repetitions within one
    document stay as they are.  Rows of one doc_id are taken for one document.
    """
    removed = repeated_runs(docs, min_block_words).select(
        F.col("id").alias("_removed_id"), F.col("digest").alias("_digest"), F.col("runs").alias("_removed_runs")
    )
    same = (docs["doc_id"] == F.col("_removed_id")) & (F.xxhash64(docs["text"]) == F.col("_digest"))
    joined = docs.join(removed, same, "left")
    place = docs.columns.index("text")
    names = [name for name in docs.columns if name != "n_removed_lines"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, runs in zip(batch.column(place), batch.column("_removed_runs").to_pylist(), strict=True):
                text, gone = text.as_py(), {k for run in runs or () for k in range(run["first"], run["end"])}
                if gone:
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
                counts.append(len(gone))
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*names, "n_removed_lines"])

    fields = [docs.schema[name] for name in names] + [T.StructField("n_removed_lines", T.LongType())]
    return joined.select(*(docs[name] for name in docs.columns), "_removed_runs").mapInArrow(cut, T.StructType(fields))
