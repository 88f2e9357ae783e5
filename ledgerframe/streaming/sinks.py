"""An exactly-once micro-batch sink built from plain Parquet writes.

``foreachBatch`` may run a batch again after a failure.  Each batch is
written to a fresh folder and then recorded in a commit log
(``<root>/_batches``); a batch already in the log is skipped, and readers
only open folders the log names.  A batch that died half way therefore
leaves an unnamed folder that nobody reads, and its retry writes a new one:
no output is lost or doubled, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("output", T.StringType()),
    T.StructField("path", T.StringType()),
])

BATCH_COLUMN = "batch_id"
# Suffix of the output that holds compacted snapshots of an update-mode output.
SNAPSHOT = "@snapshot"


class CommittedBatches:
    """Micro-batch outputs under ``root``, each output a named Parquet table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(_LOG).parquet(f"{self.root}/_batches")
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        log = self._log(spark)
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def next_batch_id(self, spark: SparkSession) -> int:
        """The number after the newest committed batch, for loads that number their own batches."""
        log = self._log(spark)
        newest = log.agg(F.max("batch_id").alias("b")).first()["b"] if log is not None else None
        return 0 if newest is None else newest + 1

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write every output of one micro-batch, then commit them together."""
        if not outputs:
            return
        spark = next(iter(outputs.values())).sparkSession
        if self.committed(spark, batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        rows = []
        for name, df in outputs.items():
            path = f"{self.root}/{name}/batch={batch_id}-{attempt}"
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.parquet(path)
            rows.append((batch_id, name, path))
        spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")

    def read(self, spark: SparkSession, name: str, schema: T.StructType, after: int | None = None) -> DataFrame:
        """All committed rows of one output, with their ``batch_id`` (only batches after ``after`` if given)."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        log = self._log(spark)
        paths = []
        if log is not None:
            chosen = log.where(F.col("output") == name)
            if after is not None:
                chosen = chosen.where(F.col("batch_id") > after)
            paths = [r["path"] for r in chosen.select("path").distinct().collect()]
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(*paths)

    def latest(self, spark: SparkSession, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
        """For update-mode outputs: each key's row from the newest batch that emitted it.

        Starts from the newest snapshot written by :meth:`compact`, if any, so
        only batches after it are read.
        """
        snapshot = self._newest_snapshot(spark, name)
        rows = self.read(spark, name, schema, after=snapshot)
        if snapshot is not None:
            rows = rows.unionByName(self.read(spark, name + SNAPSHOT, schema).where(F.col(BATCH_COLUMN) == snapshot))
        values = [c for c in schema.fieldNames() if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("__v"))
        return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, name: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
        """Write the current row of every key as a snapshot committed at ``batch_id``."""
        if self.committed_output(spark, batch_id, name + SNAPSHOT):
            return
        current = self.latest(spark, name, schema, keys)
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.root}/{name}{SNAPSHOT}/batch={batch_id}-{attempt}"
        current.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.parquet(path)
        spark.createDataFrame([(batch_id, name + SNAPSHOT, path)], _LOG).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_batches")

    def committed_output(self, spark: SparkSession, batch_id: int, name: str) -> bool:
        log = self._log(spark)
        return log is not None and log.where((F.col("batch_id") == batch_id) & (F.col("output") == name)) \
            .limit(1).count() > 0

    def _newest_snapshot(self, spark: SparkSession, name: str) -> int | None:
        log = self._log(spark)
        if log is None:
            return None
        top = log.where(F.col("output") == name + SNAPSHOT).agg(F.max("batch_id").alias("b")).first()
        return top["b"] if top else None
