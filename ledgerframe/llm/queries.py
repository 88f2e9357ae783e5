"""The operators of this package applied to a folder of tables.

Every function takes ``(spark, tables_dir)``, reads the whole tables it needs
and returns digests of the operator's output: identifiers, counts and hashes
instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.decontaminate import find_passages
from ledgerframe.llm.exact_dedup import mark_copies
from ledgerframe.llm.filter_audit import audit_orders, count_failures
from ledgerframe.llm.item_search import rank_documents
from ledgerframe.llm.packing import pack, tokenize_pieces
from ledgerframe.llm.quality import fit_quality, score_quality
from ledgerframe.llm.repeats import remove_repeats
from ledgerframe.llm.secrets import describe_spans, find_secrets
from ledgerframe.llm.similarity_join import near_duplicates
from ledgerframe.llm.token_files import read_token_files, write_token_files
from ledgerframe.llm.toxicity import fit_toxicity, score_toxicity
from ledgerframe.llm.wrappers import extract_text
from ledgerframe.session import run_folder


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose texts are equal but for white space, with the one of each group that stays."""
    return mark_copies(_documents(spark, tables_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    pieces = tokenize_pieces(_documents(spark, tables_dir), capacity=1024)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity=1024)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the words and benchmark items found in them by shared runs of ten words."""
    found = find_passages(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the number of words that passages repeated elsewhere cover, and a hash of the rest."""
    found = remove_repeats(_documents(spark, tables_dir), threshold=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the group they belong to by three quarters of shared five-word shingles."""
    return near_duplicates(_documents(spark, tables_dir), words=5, percent=75)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the credentials found in them: counts of the certain kinds and the places of all."""
    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(kinds))

    return find_secrets(_documents(spark, tables_dir)).select(
        "doc_id", *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(describe_spans(of(["assign", "access", "hex"])), 256).alias("base_sha256"), describe_spans(F.col("spans")).alias("spans"))


def _labels(spark: SparkSession, tables_dir: str, column: str, held_out: Column) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.where(~held_out).select("doc_id", F.col(column).alias("label"))


def _remainder(divisor: int) -> Column:
    """A document's fold: the checksum of its identifier as text, divided."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the probability of good quality, learned without the labels of one fold in three."""
    docs, held_out = _documents(spark, tables_dir), _remainder(3) == 1
    model = fit_quality(docs, _labels(spark, tables_dir, "quality", held_out))
    score = F.col("quality_score")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                             (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the probability of toxicity, learned without the labels of one fold in four."""
    docs, held_out = _documents(spark, tables_dir), _remainder(4) == 2
    model = fit_toxicity(docs, _labels(spark, tables_dir, "toxic", held_out))
    score = F.col("toxicity_score")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                              (score >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages with the text of their articles."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=10)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded into compressed files and read back from them."""
    folder = run_folder(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), folder)
    return read_token_files(spark, folder).select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                                                  F.crc32("token_ids").alias("ids_crc32"))


def filter_orders(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """What five filters remove from the documents of each language, in every order they could run in.

    The files present are streamed in ``batches`` micro-batches.
    """
    path = f"{tables_dir}/documents.parquet"
    documents = spark.read.parquet(path)
    files = -(-len(documents.inputFiles()) // batches)
    # Given as a pattern, the path may be a single file as well as a folder.
    arriving = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{tables_dir}/{{documents}}.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", F.expr("int(quality <=> 1)").alias("good"), F.expr("int(toxic <=> 1)").alias("toxic"))
    counters = count_failures(arriving.select("doc_id", "text", F.col("lang").alias("part")), labels, run_folder(spark, "filter-audit"))
    return audit_orders(counters)
