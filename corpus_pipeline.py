"""Prepares documents for training a language model.

Low-quality documents go, then exact copies, near copies and documents that hold benchmark passages; what stays is
encoded as token ids.  Every stage takes (spark, docs, data folder) and returns a DataFrame; all but the last return
documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import bpe, decontaminate, exact_dedup, quality, simhash
from forumlens.llm.corpus import read_corpus, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs, read_corpus(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the bytes that they decode to."""
    tokens = bpe.decoded(bpe.encoded(docs.select("doc_id", "text")))
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written and read again before the next one."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline")
    return docs
