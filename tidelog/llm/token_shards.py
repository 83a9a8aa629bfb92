"""Token ids in seekable compressed files.

A shard is a series of independent zstandard frames, each holding the ids of
some documents as little-endian unsigned 32-bit integers.  A skippable frame
with a directory of the documents follows, and at the end the seek table of
the seekable zstandard format: compressed size, size and checksum of each
frame.  A reader takes the tables from the end of the file and decompresses
only the frames that hold the documents asked for.  Ordinary zstandard tools
decompress a shard as a whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tokens import shared_encoder

END_ID = 0
FRAME_BYTES = 1 << 18
SHARD_BYTES = 1 << 25
_SKIPPABLE_DIRECTORY, _SKIPPABLE_SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_NO_ID = -(1 << 63)  # stands for a null doc_id in the directory


def build_shard(order: int, documents: list[tuple[int | None, bytes]], frame_bytes: int = FRAME_BYTES) -> bytes:
    """One shard of (doc_id, ids) in the order given; `order` ranks it among the shards."""
    compressor = zstandard.ZstdCompressor(level=3)
    frames, table, frame, directory = [], [], [], []
    size = 0
    for position, (doc_id, ids) in enumerate(documents):
        directory.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4, len(frames)))
        frame.append(ids)
        size += len(ids)
        if size >= frame_bytes or position == len(documents) - 1:
            data = b"".join(frame)
            frames.append(compressor.compress(data))
            table.append(struct.pack("<III", len(frames[-1]), size, xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            frame, size = [], 0
    listing = struct.pack("<q", order) + np.array(directory, "<i8").tobytes()
    seek = b"".join([*table, struct.pack("<IBI", len(frames), _HAS_CHECKSUMS, _SEEKABLE)])
    return b"".join(
        [*frames, struct.pack("<II", _SKIPPABLE_DIRECTORY, len(listing)), listing]
        + [struct.pack("<II", _SKIPPABLE_SEEK_TABLE, len(seek)), seek]
    )


def read_directory(shard: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard's rank, its documents (doc_id, ids, frame) and its frames (compressed size, size, checksum)."""
    count, flags, magic = struct.unpack_from("<IBI", shard, len(shard) - 9)
    if magic != _SEEKABLE or flags != _HAS_CHECKSUMS:
        raise ValueError("not a token shard: it doesn't end in a seek table")
    frames = np.frombuffer(shard, "<u4", 3 * count, len(shard) - 9 - 12 * count).reshape(count, 3).astype(np.int64)
    begin = int(frames[:, 0].sum())
    magic, size = struct.unpack_from("<II", shard, begin)
    if magic != _SKIPPABLE_DIRECTORY:
        raise ValueError("not a token shard: its directory is missing")
    (order,) = struct.unpack_from("<q", shard, begin + 8)
    return order, np.frombuffer(shard, "<i8", (size - 8) // 8, begin + 16).reshape(-1, 3), frames


def read_shard(shard: bytes, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids of the shard before it, its ids) of the wanted documents, or of all.

    Frames without a wanted document are skipped.  A frame whose checksum
    doesn't hold raises ValueError.
    """
    _, documents, frames = read_directory(shard)
    decompressor = zstandard.ZstdDecompressor()
    begins = np.cumsum(frames[:, 0]) - frames[:, 0]
    starts = np.cumsum(documents[:, 1]) - documents[:, 1]
    chosen = np.ones(len(documents), bool) if wanted is None else np.isin(documents[:, 0], list(wanted))
    for number in np.unique(documents[chosen, 2]).tolist():
        compressed, size, check = frames[number].tolist()
        data = decompressor.decompress(shard[begins[number] : begins[number] + compressed], max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} is damaged")
        inside = np.flatnonzero(documents[:, 2] == number)
        for at in inside[chosen[inside]].tolist():
            doc_id, length, _ = documents[at].tolist()
            first = 4 * int(starts[at] - starts[inside[0]])
            yield None if doc_id == _NO_ID else doc_id, int(starts[at]), data[first : first + 4 * length]


def write_token_shards(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES
) -> None:
    """Encode `docs` (doc_id, text), append `end_id` to each and write shards in ascending doc_id order.

    Null texts count as empty; null doc_ids come first.  Shards hold about
    `shard_bytes` of ids.  Spark's writer commits the files, so tasks can fail
    and run again.
    """
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, documents, size = shared_encoder(tokenizer_file), [], 0
        order = TaskContext.get().partitionId() << 32

        def shard() -> pa.RecordBatch:
            # The writer ends each file with the last four bytes of the format.
            return pa.RecordBatch.from_arrays([pa.array([build_shard(order, documents)[:-4]], pa.binary())], names=["shard"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                documents.append((doc_id, ids))
                size += len(ids)
                if size >= shard_bytes:
                    yield shard()
                    documents, size, order = [], 0, order + 1
        if documents:
            yield shard()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(shards, "shard binary")
        .select(F.col("shard").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", struct.pack("<I", _SEEKABLE).decode("latin-1"))
        .text(folder)
    )


def read_token_shards(spark: SparkSession, folder: str, wanted: Collection[int] | None = None) -> DataFrame:
    """Documents of all shards in `folder`: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    With `wanted`, only the frames of these documents are decompressed.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                order, documents, _ = read_directory(content.as_py())
                yield pa.RecordBatch.from_pydict({"order": [order], "ids": [int(documents[:, 1].sum())]})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = content.as_py()
                order = read_directory(shard)[0]
                found = [(order, d, start, len(ids) // 4, zlib.crc32(ids)) for d, start, ids in read_shard(shard, wanted)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["order", "doc_id", "start", "n_tokens", "ids_crc32"]
    # One row per shard: small enough to be ordered in one task.
    before = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(totals, "order long, ids long").select(
        "order", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")
    )
    documents = files.mapInArrow(rows, ", ".join(f"{name} long" for name in names))
    return documents.join(offsets, "order").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
