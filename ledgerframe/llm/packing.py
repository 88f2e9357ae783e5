"""Packing token sequences of different lengths into training sequences of one capacity.

The plan is made from the histogram of lengths alone: best-fit decreasing runs
over counts, so its work and its size depend on the capacity and not on the
number of documents.  The plan is a list of intervals (length, first rank,
number of ranks, first sequence, offset).  Pieces then take their slots by a
join on their rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.frames import partitions, staged
from ledgerframe.llm.tokens import TokenEncoder, tokenizer_definition

_PLAN_SCHEMA = "length long, first_rank long, n_ranks long, first_sequence long, offset long"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, end_id: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's identifiers, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Only documents beyond the capacity are cut: into full pieces, the first of
    which takes what is left over.  Columns: the key, ``piece`` (from 0),
    ``start`` (the document's identifiers before it), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit numbers).  A null text is
    empty and so has the closing identifier alone; repeated rows are cut each by
    itself.  The tokenizer's file is read by the driver and sent to the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def cut(batch: pa.RecordBatch, encoder: TokenEncoder) -> pa.RecordBatch:
        keys, texts = batch.column(0), batch.column(1)
        rows, numbers, starts, lengths, pieces = [], [], [], [], []
        for row, ids in enumerate(encoder.encode_all(texts.to_pylist())):
            data = ids + end_id.to_bytes(4, "little")
            total = len(data) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row), numbers.append(number), starts.append(start), lengths.append(end - start)
                pieces.append(data[4 * start:4 * end])
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary())],
            ["key", "piece", "start", "length", "token_ids"])

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary.value)
        return (cut(batch, encoder) for batch in batches if batch.num_rows)

    key_type = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text)).mapInArrow(
        cut_all, f"key {key_type}, piece int, start long, length long, token_ids binary")
    return found.withColumnRenamed("key", key)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Open sequences with the same room are held as runs of consecutive numbers.
    The pieces of a length fill the runs with the least sufficient room first
    and open new sequences when none has room.  The number of intervals grows
    with the capacity only.
    """
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                # As many new sequences as the rest fills when each takes as many of this length as fit.
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            taken = min(left, number)
            plan.append((length, rank, taken, first, capacity - room))
            rank, left = rank + taken, left - taken
            leave(room - length, first, taken)
            leave(room, first + taken, number - taken)
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Give each row a place: ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    Rows of a length are interchangeable, so their ranks come from a hash of
    the row: the rows of a length that fills many partitions are ranked in
    buckets, and each bucket's ranks begin where the ones before it end.
    Input columns named as the added ones are replaced.  Lengths from 1 to the
    capacity are allowed; null or other lengths raise an error.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    checked = F.when(F.col(length).between(1, capacity), F.col(length)).otherwise(
        F.raise_error(F.concat(F.lit(f"a length outside 1 to {capacity}: "), F.coalesce(F.col(length).cast("string"), F.lit("null")))))
    place = F.xxhash64(*kept)
    rows = staged(pieces.select(F.struct(*kept).alias("row"), checked.cast("long").alias("length"), place.alias("place"),
                                F.pmod(place, F.lit(partitions(pieces))).alias("bucket")))

    sizes = rows.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begins"))
    ranked = rows.withColumn("at", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("place"))).join(
        begins, ["length", "bucket"]).withColumn("rank", F.col("begins") + F.col("at") - 1)

    counts = {row["length"]: row["n"] for row in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), _PLAN_SCHEMA)
    rank, first = F.col("rank"), F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length").where((rank >= first) & (rank < first + F.col("n_ranks")))
        .select("row.*", (F.col("first_sequence") + rank - first).alias("sequence_id"), "offset")
    )
