"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces, with the shorter
remainder first.  Remainders and short documents are placed by the
sum-of-squares rule: each goes where the squared numbers of open sequences per
remaining gap, summed over all gaps, come out smallest.  That keeps open
sequences with every gap at hand, so that later documents fit exactly.  Long
pieces come first, and a new sequence is begun only for one that fits nowhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tokens import shared_encoder
from tidelog.workspace import run_folder

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces that one task packs.  More pieces leave fewer sequences part-filled.
PIECES_PER_TASK = 200_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode each text, append `end_id` and cut it into pieces of at most `capacity` ids."""
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                count = len(ids) // 4
                edges = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, each shorter than `capacity`, in order of arrival; returns bins and offsets there."""
    counts = np.zeros(capacity + 1, dtype=np.int64)  # open bins by gap; entry 0 stays 0
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for item, length in enumerate(lengths.tolist()):
        # Filling a gap g changes the sum by 2 (counts[g - length] - counts[g] + 1), an exact fit by one less.
        change = 2 * (counts[: capacity - length] - counts[length:capacity]) + 2
        change[:1] -= 1
        change[counts[length:capacity] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + length
        if counts[gap]:
            target = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            gap, target = capacity, used
            used += 1
        bins[item], offsets[item] = target, capacity - gap
        if gap > length:
            open_bins[gap - length].append(target)
            counts[gap - length] += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of at most `capacity` ids.

    Returns one row per piece: doc_id, piece, start (ids of its document before
    it), length, ids_crc32, sequence_id and offset (its place there).  Null and
    empty texts consist of the end id alone.  Rows with equal or null doc_id are
    packed one by one like any other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    cut_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    tasks = -(-pieces.where(F.col("length") < capacity).count() // pieces_per_task) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [batch for batch in batches if len(batch)]
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            bins, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 33) + bins, offset=offsets)

    layout = f"{_PIECES}, sequence_id long, offset long"
    short = (
        pieces.where(F.col("length") < capacity)
        .repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInPandas(pack, layout)
    )
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return short.unionByName(full)
