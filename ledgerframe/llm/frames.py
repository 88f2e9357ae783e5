"""Small helpers the operators share: fixed layouts, partition counts and safe column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerframe.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions: how many parts large work is dealt into."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def staged(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there, so that no later step repeats the work.

    For narrow rows only: identifiers, counts and fingerprints, not texts.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_of(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply a function of one Arrow batch to every batch; None adds no rows."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out
        # The worker lives on and serves other tasks; what this one needed goes back to the system.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(over, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int, key: str, text: str) -> DataFrame:
    """``text`` and ``label`` of at most ``sample`` labelled keys, chosen by a hash and so the same in every run.

    ``labels`` has the columns of the key and ``label``; null labels are left out.
    """
    chosen = labels.select(F.col(key).alias("key"), "label").where("label is not null and key is not null")
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(sample)
    return docs.select(F.col(key).alias("key"), text_of(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "label")


def with_score(docs: DataFrame, score: Callable[[list[str]], list[float]], name: str, text: str) -> DataFrame:
    """All columns and the score of each text; an input column of that name is replaced."""
    rows = docs.select(F.struct("*").alias("row"))

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [value or "" for value in batch.column("row").field(text).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score(texts), pa.float64())], ["row", "score"])

    schema = StructType([rows.schema["row"], StructField("score", DoubleType())])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return map_batches(rows, add, schema).select(*kept, F.col("score").alias(name))
