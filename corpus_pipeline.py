"""From raw documents to packed training sequences.

Every stage works on all that its predecessor kept.  The stages before the
last filter documents and keep their columns; the last one returns the pieces
of the remaining documents with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.decontaminate import drop_contaminated
from ledgerframe.llm.exact_dedup import drop_copies
from ledgerframe.llm.packing import pack, tokenize_pieces
from ledgerframe.llm.quality import fit_quality, score_quality
from ledgerframe.llm.similarity_join import drop_near_duplicates
from ledgerframe.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours call good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels)).where("quality_score >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that differ in white space at most."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by three quarters of shared five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=75)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1024 tokens."""
    pieces = tokenize_pieces(docs, capacity=1024)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity=1024)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
