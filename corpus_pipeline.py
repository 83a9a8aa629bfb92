"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import line_dedup, near_text, packing, quality, secret_scan
from tidelog.llm.tokens import vocabulary_file
from tidelog.workspace import run_folder


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is among `ids`."""
    return docs.join(ids.select(F.col("doc_id").alias("_kept_id")), docs["doc_id"].eqNullSafe(F.col("_kept_id")), "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like a language."""
    return _only(docs, quality.quality_rules(docs).where("kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that earlier documents hold, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.where((F.trim("text") != "") | (F.col("n_removed_lines") == 0)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _only(docs, near_text.near_duplicates(docs).where("kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near dedup", keep_one_of_each_group),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{output}/{number}")
        docs = spark.read.parquet(f"{output}/{number}")
    return docs
