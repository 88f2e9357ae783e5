"""Streams over landed files: results equal the batch jobs, across a stop and restart."""

from __future__ import annotations
from ledgerframe.sources import landed


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_compacted_sink_reads_like_the_full_history(spark, scratch):
    from pyspark.sql import types as T

    from ledgerframe.streaming.sinks import CommittedBatches

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    sink = CommittedBatches(scratch)
    for b in range(7):
        updates = spark.createDataFrame([(k, b * 10 + k) for k in range(b % 3, 6, 2)], schema)
        sink.write(b, {"totals": updates})
        if b == 3:
            before = {r.k: r.v for r in sink.latest(spark, "totals", schema, ["k"]).collect()}
            sink.compact(spark, "totals", schema, ["k"], b)
            sink.compact(spark, "totals", schema, ["k"], b)  # a retried compaction adds nothing
            assert {r.k: r.v for r in sink.latest(spark, "totals", schema, ["k"]).collect()} == before
    want = {}
    for b in range(7):
        for k in range(b % 3, 6, 2):
            want[k] = b * 10 + k
    assert {r.k: r.v for r in sink.latest(spark, "totals", schema, ["k"]).collect()} == want
