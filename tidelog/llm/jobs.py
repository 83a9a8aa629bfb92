"""The operators applied to a folder of corpus tables.

Each job takes a session and the folder holding `documents.parquet`,
`labels.parquet`, `pages.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import (
    chunked_bpe,
    line_dedup,
    manifest,
    near_text,
    near_vectors,
    packing,
    quality,
    quality_model,
    secret_scan,
    spelling,
    token_shards,
    toxicity,
    warc,
)
from tidelog.llm.tokens import vocabulary_file
from tidelog.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like a language, with the counts behind each verdict."""
    return quality.quality_rules(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.where(~held_out & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0] or 0.5
    chosen = F.broadcast(toxicity.choose_examples(known))  # of bounded size
    examples = documents.select("doc_id", "text").join(chosen, "doc_id")
    scores = toxicity.score_toxicity(documents, toxicity.train(examples, share))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "offending")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words."""
    return near_text.near_duplicates(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again, and digest both results."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = chunked_bpe.encode_texts(_table(spark, folder, "documents"), ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chunked_bpe.load_encoding(ranks)
        decimal = [str(k) for k in range(encoding.n_vocab)].__getitem__
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids = ids.as_py() or []
                texts = " ".join(map(decimal, ids)).encode(), encoding.decode_bytes(ids)
                rows.append((doc_id, len(ids), *(hashlib.sha256(text).hexdigest() for text in texts)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the captures as read back."""
    output = run_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), output)
    return warc.read_archives(spark, output)


def sharded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and list them as read back."""
    output = run_folder(spark, "token_shards")
    token_shards.write_token_shards(
        _table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), output
    )
    return token_shards.read_token_shards(spark, output)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings of the same label."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it is a variant of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def _checksum(column: Column) -> Column:
    """CRC-32 of the decimal text of an id."""
    return F.crc32(column.cast("string").cast("binary"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside a held-out fifth."""
    held_out = F.coalesce(_checksum(F.col("doc_id")) % 5 == 0, F.lit(False))
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    chosen = F.broadcast(quality_model.choose_examples(labels.where(~held_out)))  # of bounded size
    examples = documents.select("doc_id", "text").join(chosen, "doc_id")
    scores = quality_model.score_quality(documents, quality_model.train(examples))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes and proofs of all documents; one of seven is held against its proof with another length than it had."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.coalesce(_checksum(F.col("doc_id")) % 7 == 0, F.lit(False))
    length = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    now = manifest.row_digest([length if name == "n_chars" else F.col(name) for name in columns])
    proofs = manifest.dataset_manifest(_table(spark, folder, "documents"), columns, "lang", "doc_id", {"now": now})
    return manifest.verify(proofs, F.col("now")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
