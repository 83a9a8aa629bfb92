"""Byte-level BPE over texts of any length, encoded in parallel chunks.

Long texts are cut into overlapping chunks.  Each chunk is split into
pre-tokens on its own, beginning at a place that may lie inside one.  Where
two neighbours find the same pre-token boundary in their overlap, they agree
from there on, so the text can be cut at that place.  The pieces between these
cuts are encoded separately, and their ids are strung together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.workspace import run_folder

#: How texts are split into pre-tokens before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A rank file (base-64 token and rank on each line) without special tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_points(text: str, first: int, start: int, stop: int) -> list[int]:
    """Pre-token boundaries of `text` in [start, stop) after a character that isn't white space, counted from `first`.

    Only there can a text be cut without changing how white space before the cut is split.
    """
    found = []
    for match in regex.finditer(SPLIT_PATTERN, text):
        end = match.end()
        if end >= stop:
            break
        if end >= start and not text[end - 1].isspace():
            found.append(first + end)
    return found


def _encode(texts: DataFrame, ranks_file: str) -> DataFrame:
    """Adds `ids` for `text` and drops the text."""
    keys = [name for name in texts.columns if name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [encoding.encode_ordinary(text.as_py() or "") for text in part.column("text")]
                columns = [part.column(name) for name in keys]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))], names=[*keys, "ids"])

    fields = texts.drop("text").schema.add("ids", T.ArrayType(T.IntegerType()))
    return texts.select(*keys, "text").mapInArrow(encode, fields)


def _chunks(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks of long texts with the cut points of both overlaps: `head` with the one before, `tail` with the next."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                rows = []
                for number, first in enumerate(range(0, len(text), chunk)):
                    part = text[first : first + chunk + overlap]
                    head = cut_points(part, first, 0, overlap) if number else []
                    tail = cut_points(part, first, chunk, chunk + overlap) if len(text) > first + chunk else []
                    rows.append((row, doc_id, number, first, part[:chunk], head, tail))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds
                )

    places = pa.list_(pa.int64())
    kinds = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("chunk", pa.int64()), ("first", pa.int64())]
        + [("text", pa.string()), ("head", places), ("tail", places)]
    )
    return docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "row long, doc_id long, chunk long, first long, text string, head array<long>, tail array<long>"
    )


def _pieces(chunks: DataFrame) -> DataFrame:
    """Cut chunks where neighbours agree and join what lies between two cuts.

    If neighbours never agree (one pre-token fills the overlap), nothing after
    that place is cut, and the rest of the text is one piece.
    """
    order = Window.partitionBy("row").orderBy("chunk")
    cut = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cuts = chunks.withColumn("cut", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(cut))
    agreed = F.min(F.col("cut").isNotNull()).over(order.rowsBetween(Window.unboundedPreceding, 0))
    cuts = cuts.withColumn("cut", F.when(agreed, F.col("cut"))).withColumn(
        "piece", F.count("cut").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    before = F.when(F.col("cut").isNull(), F.length("text")).otherwise(F.greatest(F.col("cut") - F.col("first"), F.lit(0)))

    def part(piece: Column, text: Column) -> Column:
        return F.struct(piece.alias("piece"), text.alias("text"))

    own = F.col("piece")
    earlier = F.when(F.col("cut").isNull(), own).otherwise(own - 1)
    parts = F.array(
        part(earlier, F.substring("text", F.lit(1), before.cast("int"))),
        part(own, F.substring("text", (before + 1).cast("int"), F.length("text"))),
    )
    return (
        cuts.select("row", "doc_id", "chunk", F.posexplode(parts).alias("side", "part"))
        .where(F.length("part.text") > 0)
        .groupBy("row", "doc_id", "part.piece")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "side", "part.text"))).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text"))
    )


def encode_texts(
    docs: DataFrame, ranks_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """Token ids of each text of `docs` (doc_id, text), as the `tiktoken` library gives them.

    Returns one row per input row: doc_id and ids (array of int).  Null and
    empty texts have no ids.  Repeated rows are encoded each.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be shorter than a chunk")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = run_folder(spark, "chunked_bpe")
    _chunks(texts.where(is_long), chunk_chars, overlap_chars).write.parquet(folder)
    long_texts = (
        _encode(_pieces(spark.read.parquet(folder)), ranks_file)
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
        .select("doc_id", F.flatten("pieces.ids").alias("ids"))
    )
    return _encode(texts.where(~is_long), ranks_file).unionByName(long_texts)


def decode_ids(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Replaces `ids` by `data`, the bytes that they stand for; null ids give no bytes."""
    keys = [name for name in rows.columns if name != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            data = [encoding.decode_bytes(ids.as_py() or []) for ids in batch.column("ids")]
            columns = [batch.column(name) for name in keys]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], names=[*keys, "data"])

    return rows.select(*keys, "ids").mapInArrow(decode, rows.drop("ids").schema.add("data", T.BinaryType()))
