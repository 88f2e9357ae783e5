"""Exact deduplication by sorting texts.

Texts are compared with all white space removed.  Sampled splitters deal the
rows into ranges of (leading characters, fingerprint) of that normal form,
each range is sorted externally, and neighbours whose whole normal forms are
equal make one group.  The splitters see 32 characters and a number, so the
sample stays small however long the texts are.

A text that fills more than an average partition by itself is resolved
beforehand: its copies meet in a map-side aggregate, fewer such texts exist
than partitions, and that short list is broadcast.  Its rows are not sorted or
moved.  Which row stays follows from the rows' content alone, so it does not
matter how each read splits the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.frames import WHITE_SPACE, partitions, staged, text_of

MARKS = ["keep_id", "group_size", "kept", "text_sha256"]
_SPLITTER_CHARACTERS = 32


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with the row that stays for its text.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normal form, lowercase hexadecimal); input columns of these names are
    replaced.  Of equal texts the one with most characters stays, then the one
    with the smallest key.  Null texts count as empty; rows without a key come
    last; of rows repeated whole exactly one stays.
    """
    marked = _mark(docs, key, text)
    return marked.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in MARKS), *MARKS)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with the columns of the input."""
    return _mark(docs, key, text).where("kept").select("doc.*")


def _mark(docs: DataFrame, key: str, text: str) -> DataFrame:
    place = F.struct(-F.length(text_of(text)), F.col(key).isNull(), F.col(key).alias("key"))
    normal = F.regexp_replace(text_of(text), WHITE_SPACE, "")
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place"), F.sha2(normal, 256).alias("text_sha256"),
                       F.substring(normal, 1, _SPLITTER_CHARACTERS).alias("start"))

    ways = partitions(docs)
    copies = rows.groupBy("text_sha256").agg(F.min("place").alias("best"), F.count(F.lit(1)).alias("group_size"))
    crowded = F.broadcast(staged(copies.where(F.col("group_size") > docs.count() / ways)))

    equal = Window.partitionBy("start", "print", "normal")
    neighbours = (
        rows.join(crowded.select("text_sha256"), "text_sha256", "left_anti")
        .withColumn("print", F.xxhash64("text_sha256"))
        .repartitionByRange(ways, "start", "print")
        .withColumn("normal", F.regexp_replace(F.coalesce(F.col("doc")[text], F.lit("")), WHITE_SPACE, ""))
        .select("doc", "text_sha256", F.first("place").over(equal.orderBy("place")).alias("best"),
                F.count(F.lit(1)).over(equal).alias("group_size"),
                (F.row_number().over(equal.orderBy("place")) == 1).alias("kept"))
    )
    # Rows repeated whole tie for the best place; only these are compared, all within one read.
    frequent = rows.drop("start").join(crowded, "text_sha256")
    tied = frequent.where("place = best").withColumn("kept", F.row_number().over(Window.partitionBy("text_sha256").orderBy("place")) == 1)
    behind = frequent.where("place <> best").withColumn("kept", F.lit(False))
    found = neighbours.unionByName(tied.drop("place")).unionByName(behind.drop("place"))
    return found.select("doc", F.col("best.key").alias("keep_id"), "group_size", "kept", "text_sha256")
