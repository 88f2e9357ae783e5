"""How filters interact: what each removes, in every order they could run in.

Documents arrive as a stream of files, and every micro-batch adds to counters
per part and per set of failed filters.  Whether a text is a copy depends on
documents that may still arrive, so state keyed by text holds the document
with the smallest identifier.  When a smaller one arrives, the earlier document
becomes a copy: its count moves from one set of failed filters to the other.

The counters say everything about all orders, so documents are read once and
no order is ever run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ledgerframe.llm.frames import map_batches, partitions
from ledgerframe.streaming.sinks import CommittedBatches

#: short, repetitive, capitals, symbols, copy
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_SLICE = 1 << 20
_TOTALS = ["n", "good", "toxic"]
_COUNTERS = "part string, fails int, n long, good long, toxic long"
_ORDERS = json.dumps([
    {"filter_order": "".join(order), "step": step + 1, "own": 1 << FILTERS.index(order[step]),
     "earlier": sum(1 << FILTERS.index(letter) for letter in order[:step])}
    for order in permutations(FILTERS) for step in range(len(FILTERS))])


def failed_filters(text: str) -> int:
    """One bit for each of the first four filters that a text fails.

    Under 200 words; fewer than half of the words distinct; over 3% of the
    characters capitals A to Z; any of ``#$%&*|``.  Words end at ASCII white space.
    """
    data = text.encode()
    count, distinct, start = 0, set(), 0
    while start < len(data):
        end = min(start + _SLICE, len(data))  # long texts are split in parts that end behind a word
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = data[start:end].split()
        count += len(words)
        distinct.update(words)
        start = end
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    fails = [count < 200, 2 * len(distinct) < count, 100 * capitals > 3 * len(text), len(data.translate(None, _SYMBOLS)) < len(data)]
    return sum(failed << place for place, failed in enumerate(fails))


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [text or "" for text in batch.column("text").to_pylist()]
    prints = [blake2b(text.encode(), digest_size=16).digest() for text in texts]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("part"), pa.array(prints, pa.binary()), pa.array(map(failed_filters, texts), pa.int32())],
        ["doc_id", "part", "text", "fails"])


def _combine(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the later copies within a batch together, so that a frequent text is a few rows wherever it goes."""
    rows = batch.to_pandas().sort_values("doc_id", kind="stable")
    rows["later"] = rows.duplicated("text")
    keys = ["text", "later", "part", "fails"]
    return pa.RecordBatch.from_pandas(rows.groupby(keys, as_index=False, sort=False).agg(
        {"doc_id": "min", **dict.fromkeys(_TOTALS, "sum")})[batch.schema.names], schema=batch.schema, preserve_index=False)


def _retract(_: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that the arrived documents make; the state keeps the first document of every text."""
    new = pd.concat(arrived)
    new["known"] = False
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_pandas()
        rows = pd.concat([known.assign(known=True), new])
    else:
        rows = new
    rows = rows.sort_values("doc_id", kind="stable")
    later = rows.duplicated("text")

    first = pa.Table.from_pandas(rows[~later].drop(columns="known"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, first.schema) as stream:
        stream.write_table(first)
    state.update((sink.getvalue().to_pybytes(),))

    replaced = rows[later & rows["known"]]
    retracted = replaced.assign(**{total: -replaced[total] for total in _TOTALS})
    counted = rows[later | ~rows["known"]]
    counted = counted.assign(fails=counted["fails"] + _COPY * later[later | ~rows["known"]])
    changes = pd.concat([retracted, counted]).groupby(["part", "fails"], as_index=False)[_TOTALS].sum()
    yield changes


def count_failures(docs: DataFrame, labels: DataFrame, root: str, state_groups: int | None = None) -> DataFrame:
    """Counters of a stream of documents: ``part``, ``fails`` and the documents ``n``, ``good`` and ``toxic`` among them.

    ``docs`` is a streaming DataFrame with ``doc_id``, ``text`` and ``part``;
    ``labels`` has ``doc_id``, ``good`` and ``toxic`` as 0 or 1.  What has
    arrived is processed and the stream stops; state and counters stay under
    ``root``, and the next call with the same root goes on from there.  ``fails``
    has bit i set for filter i of :data:`FILTERS`.

    Null texts are empty, null parts are the empty string, documents without a
    label are neither good nor toxic, a repeated row counts as a later copy, and
    rows without an identifier come after all others.  Texts are kept as 128-bit
    fingerprints in ``state_groups`` groups, 4 for each shuffle partition unless
    stated; the number belongs to the root and can't change later.
    """
    spark = docs.sparkSession
    groups = state_groups or 4 * partitions(docs)
    rows = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.coalesce("part", F.lit("")).alias("part"), "text")
    described = map_batches(rows, _describe, "doc_id long, part string, text binary, fails int")
    marks = labels.groupBy("doc_id").agg(F.max("good").cast("long").alias("good"), F.max("toxic").cast("long").alias("toxic"))
    marked = described.join(marks, "doc_id", "left").select(
        "doc_id", "part", "text", "fails", F.lit(1).cast("long").alias("n"), *(F.coalesce(name, F.lit(0)).alias(name) for name in _TOTALS[1:]))
    keyed = map_batches(marked, _combine, marked.schema).withColumn("bucket", F.pmod(F.xxhash64("text"), F.lit(groups)))
    changes = keyed.groupBy("bucket").applyInPandasWithState(_retract, _COUNTERS, "texts binary", "update", GroupStateTimeout.NoTimeout)

    sink = CommittedBatches(root)
    totals = [F.sum(total).cast("long").alias(total) for total in _TOTALS]

    def add(batch: DataFrame, number: int) -> None:
        sink.write(number, {"changes": batch.groupBy("part", "fails").agg(*totals)})

    query = changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint").trigger(
        availableNow=True).foreachBatch(add).start()
    query.awaitTermination()
    counters = sink.read(spark, "changes", StructType.fromDDL(_COUNTERS))
    return counters.groupBy("part", "fails").agg(*totals).where("n <> 0")


def audit_orders(counters: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what the filter of that step removes there.

    Columns: ``part``, ``filter_order``, ``step``, ``kept`` after the step,
    ``removed``, ``redundant`` (fail the filter but were removed earlier),
    ``unique_fails`` (fail no other filter), ``good_lost``, ``toxic_lost`` and
    ``shapley``: what the filter removes, summed over all orders.
    """
    order_type = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    rows = counters.select("*", F.inline(F.from_json(F.lit(_ORDERS), order_type)))
    own, gone = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) != 0

    def total(which, of: str = "n"):
        return F.sum(F.when(which, F.col(of)).otherwise(0)).cast("long")

    steps = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(~own & ~gone).alias("kept"), total(own & ~gone).alias("removed"), total(own & gone).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), total(own & ~gone, "good").alias("good_lost"),
        total(own & ~gone, "toxic").alias("toxic_lost"))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
